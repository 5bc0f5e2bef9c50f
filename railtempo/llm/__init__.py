"""Preparing text corpora for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Each operator takes DataFrames, and `queries` applies it to
the tables in a directory.
"""
