"""Helpers shared by the text operators: row keys and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atmos.session import new_run_folder
from atmos.sources.files import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return read_table(spark, folder, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder on shared storage and read it back.

    What follows starts from files every executor can reach: nothing upstream runs
    again, and a lost executor costs only its own tasks."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the input, on the executors alone.

    Left to itself, Spark broadcasts a side that looks small in its files; the driver
    then holds all its rows, several times larger than there."""
    return left.join(right.hint("merge"), on, how)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))
