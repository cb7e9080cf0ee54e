"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` holds the reports that
apply them to whole stored tables. Nothing else in the library imports this
subpackage.
"""
