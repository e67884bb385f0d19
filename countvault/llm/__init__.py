"""Preparation of text corpora for language-model training, as Spark jobs.

Operators take and return DataFrames. Each names the columns it reads as
arguments and returns its own columns beside the row's key, so further columns
of the input, whatever they are called, never clash with its results.
"""
