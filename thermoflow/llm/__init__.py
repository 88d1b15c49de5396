"""Operators that prepare text collections for training language models.

Every module holds one operator on DataFrames; ``reports`` applies them to the
tables of a data folder.
"""
