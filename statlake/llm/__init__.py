"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions on DataFrames, and the query that
applies it to the tables of a folder.  Nothing else in the package imports this
sub-package.
"""
