"""Operators that prepare text corpora for language-model training.

Each module holds one operator as plain functions from DataFrames to DataFrames, and
one job ``(spark, folder) -> DataFrame`` that applies it to the ``documents`` table."""
