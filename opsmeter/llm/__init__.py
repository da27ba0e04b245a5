"""Operators that prepare a text corpus for training language models.

Each module holds one operator.  They take DataFrames with any column names
(named through arguments), leave extra columns alone where they return the
input rows, and keep all per-row Python inside Arrow batches.
"""
