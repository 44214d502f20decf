"""The batch side as one run: a stored daily table, the ten reports made from it, and their collections.

The daily table is stored by year.  A backlog of exports rewrites only the years it touches,
and the reports that follow replace their collections.  ``figures`` puts every report into one
form, so that two refreshes can be compared figure by figure."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmos.plans import reports
from atmos.plans.cleaning import LANDING_ORDER, clean_daily, merge_cleaned
from atmos.schemas import DAILY_SCHEMA
from atmos.session import new_run_folder

REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sites_per_state": reports.sites_per_state,
    "global_mean_no2": reports.global_mean,
    "top_ozone_cities": reports.top_cities,
    "state_average_aqi": reports.state_average_aqi,
    "winter_combined_aqi": reports.winter_combined_aqi,
    "monthly_peak_trend": reports.monthly_peak_trend,
    "common_peak_hour": reports.common_peak_hour,
    "volatility_ranking": reports.volatility_ranking,
    "no2_trend_by_state": reports.aqi_trend,
    "seasonal_ranking": reports.seasonal_ranking,
}
REPORTS_AT_ONCE = 4

# Columns that say what a report's row is about, apart from its year.
PARTS = ("state", "county", "city", "month", "season")
FIGURE = ("report", "year", "part", "measure")

# Relative difference up to which two figures are the same; sums may run in another order.
TOLERANCE = 1e-9


def write_daily_table(daily: DataFrame, table: str) -> None:
    """Replace a stored daily table, one partition for each year (rows without a date have their own)."""
    daily.withColumn("year", F.year("date")).write.mode("overwrite").partitionBy("year").parquet(table)


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """A stored daily table, with its ``year``."""
    return spark.read.schema(T.StructType([*DAILY_SCHEMA, T.StructField("year", T.IntegerType())])).parquet(table)


def update_daily_table(table: str, landed: DataFrame) -> list[int | None]:
    """Merge newly landed raw rows into a stored daily table; returns the years rewritten.

    Other years keep their files.  Spark replaces a year when its new rows are complete, so a
    failed update leaves the table as it was, and can be run again."""
    spark = landed.sparkSession
    new = clean_daily(landed, keep=LANDING_ORDER).withColumn("year", F.year("date"))
    stored = new_run_folder(spark, "landed-rows")
    new.write.parquet(stored)
    new = spark.read.schema(new.schema).parquet(stored)
    years = sorted((r["year"] for r in new.select("year").distinct().collect()), key=lambda y: (y is not None, y))
    touched = F.col("year").isin([y for y in years if y is not None])
    old = read_daily_table(spark, table).where(touched | F.col("year").isNull() if None in years else touched)
    merged = merge_cleaned(old, new)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(table)
    return years


def refresh_reports(daily: DataFrame, save: Callable[[str, DataFrame], None], at_once: int = REPORTS_AT_ONCE) -> None:
    """Make every report from ``daily`` and hand it to ``save``, which replaces its collection.

    Most reports end in a few small tasks, so several are made at once."""
    with ThreadPoolExecutor(at_once) as pool:
        for done in [pool.submit(save, name, report(daily)) for name, report in REPORTS.items()]:
            done.result()


def _rank_of(measure: str, ranks: list[str]) -> Column:
    """The rank that belongs to a measure: that of its pollutant, or the only one."""
    own = [r for r in ranks if r.removeprefix("rank_") in measure.split("_")] or [r for r in ranks if r == "trend_rank"]
    return (F.col(own[0]) if own else F.lit(None)).cast("int")


def figures(name: str, report: DataFrame) -> DataFrame:
    """A report in long form: (report, year, part, measure, value, rank), one row per row and measure."""
    ranks = [c for c in report.columns if c.startswith("rank_") or c == "trend_rank"]
    measures = [c for c in report.columns if c not in (*PARTS, "year", *ranks)]
    part = next((F.col(c) for c in report.columns if c in PARTS), F.lit(None))
    year = F.col("year") if "year" in report.columns else F.lit(None)
    rows = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"), _rank_of(m, ranks).alias("rank")) for m in measures]
    return report.select(F.lit(name).alias("report"), year.cast("int").alias("year"), part.cast("string").alias("part"), F.inline(F.array(*rows)))


def all_figures(read: Callable[[str], DataFrame]) -> DataFrame:
    """The figures of every report's collection, which ``read`` opens by the report's name."""
    return reduce(DataFrame.union, [figures(name, read(name)) for name in REPORTS])


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """The figures that differ between two refreshes, and how: added, removed or changed."""
    cell = F.struct("value", "rank")
    sides = old.select(*FIGURE, cell.alias("old"), F.lit(None).cast("struct<value:double,rank:int>").alias("new")).union(
        new.select(*FIGURE, F.lit(None).cast("struct<value:double,rank:int>"), cell)
    )
    # Grouping, unlike a join, also brings figures with a NULL year or part together.
    met = sides.groupBy(*FIGURE).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    a, b = F.col("old.value"), F.col("new.value")
    close = F.coalesce(F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    same = F.col("old.rank").eqNullSafe(F.col("new.rank")) & (a.eqNullSafe(b) | (close & ~F.isnan(a) & ~F.isnan(b)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return (
        met.withColumn("change", change)
        .where("change is not null")
        .select(*FIGURE, "change", a.alias("old_value"), b.alias("new_value"), F.col("old.rank").alias("old_rank"), F.col("new.rank").alias("new_rank"))
    )
