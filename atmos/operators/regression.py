"""Per-group least squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_slope(
    df: DataFrame, by, x: Column | str, y: Column | str, min_rows: int = 2, name: str = "slope"
) -> DataFrame:
    """Ordinary least-squares slope of ``y`` on ``x`` (with intercept) per group.

    One grouped aggregate with ``regr_slope``: rows where either side is NULL are
    skipped, a constant ``x`` gives NULL, and groups with fewer than ``min_rows``
    usable rows are omitted.  The aggregate keeps only running moments, so it is
    partially aggregated and never gathers a group's rows."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return (
        df.groupBy(*by)
        .agg(F.regr_slope(yc, xc).alias(name), F.regr_count(yc, xc).alias("_n"))
        .filter(F.col("_n") >= F.lit(min_rows))
        .drop("_n")
    )
