"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames with an id and a text column;
``jobs`` runs them over a folder of Parquet tables.
"""
