"""Operators that turn a web-scale text corpus into training data. Nothing else in pickwise imports them."""
