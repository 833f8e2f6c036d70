"""Operators that prepare text, page and embedding tables for model training.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame out) and, at its end, the job that applies it to a folder of
Parquet tables.
"""
