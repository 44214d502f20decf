"""Token counts by source, language and tokenizer version, kept up to date by deltas.

A change carries a sign: an inserted document adds its tokens, a deleted one takes them
away, and a revised count takes away the old number and adds the new one.  Changes are
summed before they are stored, so a batch is a few rows however many documents it holds,
and totals are the sum over batches.

Each attempt at a batch writes one file in a folder of its own, which appears whole or
not at all.  Totals read one attempt of each batch, so a batch delivered again, or retried
after a failure, counts once.

Defined results: a NULL or empty text is a document of zero tokens; NULL sources and
languages form groups of their own; repeated rows count each time; a table without
batches has no totals.  Columns other than those named are never read."""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmos.llm.packing import VOCABULARY, token_ids

GROUP = ["source", "lang", "tokenizer"]
BATCH_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, batch string, attempt string"


def token_counts(docs: DataFrame, tokenizer: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens); ``folder`` holds the vocabularies (default ``TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer)
    count = F.pandas_udf(lambda texts: pd.Series([len(token_ids(t, path)) for t in texts], dtype="int64"), "long")
    return docs.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), count("text").alias("tokens"))


def inserted(counts: DataFrame) -> DataFrame:
    """Signed changes for documents that were added."""
    return counts.select(*GROUP, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Signed changes for documents that were taken away, from the counts they had."""
    return counts.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Signed changes for documents whose text, labels or tokenizer changed."""
    return deleted(old).union(inserted(new))


def commit(changes: DataFrame, table: str, batch: str) -> None:
    """Add a batch of signed changes to the rollup at ``table``; committing one again changes no total."""
    summed = changes.groupBy(*GROUP).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").alias("tokens"))
    summed.coalesce(1).write.parquet(f"{table}/batch={batch}/attempt={uuid.uuid4().hex}")


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all batches."""
    rows = spark.read.schema(BATCH_SCHEMA).parquet(table)
    counted = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = rows.join(counted, ["batch", "attempt"]).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
