"""Named queries. Each takes a SparkSession and a data directory, runs over full tables and returns a DataFrame.

Queries that wrap a job execute it, write its outputs to the session's scratch directory and return the written
data. `sql/<module>/<query>.sql` contains the equivalent plain SQL, which the tests use as a reference.
"""
