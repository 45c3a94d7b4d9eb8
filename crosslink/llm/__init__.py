"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to
a folder of tables. Nothing else in the library imports this package.
"""
