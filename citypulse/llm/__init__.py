"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames in, DataFrames
or files out) and the thin job of (spark, data_dir) that applies it to the stored
tables.  Nothing else in the library imports this package.
"""
