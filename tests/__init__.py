"""Test suite for pickwise. Shared tables are read from the directory set in TEST_DATA_DIR."""
