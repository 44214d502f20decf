"""Tomorrow's NO2 AQI at every monitoring site, from what was measured before.

A day's value is predicted by a linear model of the site's last report, its averages over the last
reports, the latest average of its state and the season.  The model is fitted to all years but the
latest, which is left to test it on."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SITE = ("state", "county", "site_num")
FEATURES = ("previous", "last_7", "last_30", "all_before", "state_before", "winter", "spring")

# How many days back the average of a site's state reaches.
STATE_DAYS = 30


def site_series(daily: DataFrame, measure: str) -> DataFrame:
    """(state, county, site_num, date, actual): one row per site and day with its average ``measure``.

    Rows with NULL in any of these columns, or NaN, are left out."""
    usable = daily.dropna(subset=[*SITE, "date", measure]).where(~F.isnan(measure))
    return usable.groupBy(*SITE, "date").agg(F.avg(measure).alias("actual"))


def with_history(series: DataFrame) -> DataFrame:
    """``series`` with what was known before each day: all of ``FEATURES``, NULL where there was nothing.

    Windows hold one row per day of a site or of a state, so the calendar bounds them."""
    by_date = Window.partitionBy(*SITE).orderBy("date")
    before = lambda rows: F.avg("actual").over(by_date.rowsBetween(-rows if rows else Window.unboundedPreceding, -1))
    day = F.unix_date("date")
    recent = Window.partitionBy("state").orderBy(day).rangeBetween(-STATE_DAYS, -1)
    states = series.groupBy("state", "date").agg(F.sum("actual").alias("total"), F.count("*").alias("n"))
    states = states.select("state", "date", (F.sum("total").over(recent) / F.sum("n").over(recent)).alias("state_before"))
    angle = F.dayofyear("date") * (2 * math.pi / 365.25)
    return (
        series.withColumns({"previous": F.lag("actual").over(by_date), "last_7": before(7), "last_30": before(30), "all_before": before(0)})
        .join(states, ["state", "date"])
        .withColumns({"winter": F.cos(angle), "spring": F.sin(angle)})
    )


def forecast_latest_year(daily: DataFrame, measure: str = "NO2_AQI") -> DataFrame:
    """Each site-day of the latest year: its ``actual`` value, the site's ``previous`` one and the ``predicted``.

    A site without history is predicted from its state, or else from the average of the earlier
    years.  Without earlier years there is no model: the site's average so far is the forecast."""
    series = site_series(daily, measure)
    years = {r["year"]: r for r in series.groupBy(F.year("date").alias("year")).agg(F.sum("actual").alias("total"), F.count("*").alias("n")).collect()}
    latest = max(years, default=0)
    earlier = [r for year, r in years.items() if year < latest]
    level = sum(r["total"] for r in earlier) / sum(r["n"] for r in earlier) if earlier else 0.0
    usual = F.coalesce("all_before", "state_before", F.lit(level))
    known = with_history(series).withColumns({f"{c}_known": F.coalesce(c, usual) for c in FEATURES})
    tested = F.year("date") == latest
    if earlier:
        known = VectorAssembler(inputCols=[f"{c}_known" for c in FEATURES], outputCol="features").transform(known)
        # A slight penalty keeps the fit defined where features follow from each other.
        model = LinearRegression(labelCol="actual", predictionCol="expected", solver="normal", regParam=0.01).fit(known.where(~tested))
        result = model.transform(known.where(tested))
    else:
        result = known.where(tested).withColumn("expected", usual)
    return result.select(*SITE, "date", "actual", "previous", F.greatest("expected", F.lit(0.0)).alias("predicted"))
