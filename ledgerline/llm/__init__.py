"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` binds them to the
tables of a source folder with production parameters.
"""
