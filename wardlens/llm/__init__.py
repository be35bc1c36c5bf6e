"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames; ``jobs`` binds the operators to
the tables of a data folder. Nothing outside this package imports it.
"""
