"""Monitoring sites against the US 1-hour standards, by design value.

A site's yearly value is a high percentile of its daily maxima.  Its design value is the
average of three such years, which one bad day or one mild year hardly moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SITE = ("state", "county", "site_num")

# Pollutant: every how-manieth day may be higher than the yearly value (98th and 99th
# percentile), and the standard in ppb.
DESIGN_STANDARDS = {"NO2": (50, 100.0), "SO2": (100, 75.0)}


def site_design_values(daily: DataFrame) -> DataFrame:
    """Yearly and design value of every site, pollutant and year with data, and whether it meets the standard.

    A day counts once, by its largest reported maximum; NULL and NaN are ignored.  The
    verdict needs all three years."""
    usable = daily.dropna(subset=[*SITE, "date"])
    per_day = usable.groupBy(*SITE, "date").agg(*[F.max(F.nanvl(f"{p}_day_max", F.lit(None))).alias(p) for p in DESIGN_STANDARDS])
    values = F.array(*[F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("value"), F.lit(share).alias("share"), F.lit(limit).alias("limit")) for p, (share, limit) in DESIGN_STANDARDS.items()])
    # A year of one site has 366 days at most, so its values fit in a list.
    yearly = (
        per_day.select(*SITE, F.year("date").alias("year"), F.inline(values))
        .groupBy(*SITE, "pollutant", "year", "share", "limit")
        .agg(F.sort_array(F.collect_list("value"), asc=False).alias("values"))
        .withColumn("days", F.size("values").cast("long"))
        .where("days > 0")
        .withColumn("annual_value", F.get("values", (F.ceil(F.col("days") / F.col("share")) - 1).cast("int")))
    )
    three_years = Window.partitionBy(*SITE, "pollutant").orderBy("year").rangeBetween(-2, 0)
    return yearly.select(
        *SITE, "pollutant", "year", "days", "annual_value", F.count("*").over(three_years).cast("int").alias("years"), F.avg("annual_value").over(three_years).alias("design_value"), "limit"
    ).select("*", F.when(F.col("years") == 3, F.col("design_value") <= F.col("limit")).alias("meets_standard")).drop("limit")
