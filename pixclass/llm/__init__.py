"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and the job that applies it to a
table folder. Nothing outside this package depends on it.
"""
