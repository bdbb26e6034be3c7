"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and column names and returns a DataFrame.
Nothing else in the library imports this subpackage.
"""
