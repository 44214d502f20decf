"""Raw daily rows that lack nothing but an AQI, with the AQI that like concentrations were given.

The index is a step function of the day's maximum concentration, so the export itself tells which
AQI belongs to a maximum."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmos.functions.columns import to_number
from atmos.operators.windows import nearest_known
from atmos.plans.cleaning import typed_daily
from atmos.schemas import DAILY_COLUMNS, POLLUTANTS, RAW_MEASURE_COLUMNS, aqi, daily_measure, raw_measure


def aqi_by_maximum(raw: DataFrame, pollutant: str) -> DataFrame:
    """(maximum, known_aqi): for every daily maximum in ``raw``, the AQI most often reported with it.

    Ties go to the smaller AQI.  A maximum never reported with one takes that of the nearest smaller
    maximum, or of the smallest if there is none."""
    number = lambda suffix: F.nanvl(to_number(raw_measure(pollutant, suffix)), F.lit(None))
    counted = raw.select(number("1st_max_value").alias("maximum"), number("aqi").alias("known_aqi")).where("maximum is not null").groupBy("maximum", "known_aqi").agg(F.count("*").alias("n"))
    most = F.min(F.when(F.col("known_aqi").isNotNull(), F.struct(-F.col("n"), "known_aqi")))
    return nearest_known(counted.groupBy("maximum").agg(most["known_aqi"].alias("known_aqi")), "maximum", "known_aqi")


def recover_missing_aqi(raw: DataFrame) -> DataFrame:
    """The rows of ``raw`` that the cleaner drops only for a missing AQI, typed as it types them, and ``filled``.

    ``filled`` counts the AQIs that were found.  One that is present but no number stays NULL."""
    aqi_columns = [raw_measure(p, "aqi") for p in POLLUTANTS]
    lacking = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in aqi_columns])
    complete = raw.dropna(how="any", subset=[c for c in RAW_MEASURE_COLUMNS if c not in aqi_columns])
    rows = typed_daily(complete.where(lacking), keep=[F.col(raw_measure(p, "aqi")).isNull().alias(f"{p}_lacks") for p in POLLUTANTS]).withColumn("filled", F.lit(0))
    for p in POLLUTANTS:
        wanted = F.when(F.col(f"{p}_lacks"), F.col(daily_measure(p, "day_max")))
        rows = rows.join(aqi_by_maximum(raw, p), wanted == F.col("maximum"), "left")
        rows = rows.withColumns({aqi(p): F.coalesce(aqi(p), "known_aqi"), "filled": F.col("filled") + F.col("known_aqi").isNotNull().cast("int")}).drop("maximum", "known_aqi")
    return rows.select(*DAILY_COLUMNS, "filled")
