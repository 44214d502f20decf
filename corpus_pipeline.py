"""From raw documents to packed training sequences.

Poor texts go first, then repeated lines, then near-duplicates; what is left is mixed to
the sources' target weights and packed.  Every stage's result is written as Parquet and
read again as the next one's input, so a stage can be looked at, and a failure costs no
more than the stage it happens in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmos.llm.frames import documents, written
from atmos.llm.line_dedup import without_repeated_lines
from atmos.llm.mixing import mixed_documents
from atmos.llm.packing import packed
from atmos.llm.quality_classifier import keep_good
from atmos.llm.simhash import keep_one_of_each_group
from atmos.sources.files import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the ``labels`` table accepts."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that an earlier one holds."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces, each with its place in a training sequence."""
    return packed(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_duplicates),
    ("source mix", source_mix),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, writing each result to shared storage."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
