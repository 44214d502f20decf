"""Which weather goes with bad air: a least-squares fit of the AQI on all weather measures together.

Spark reduces each state's readings to their covariances in one pass.  The fit then takes one
measure after the other out of the small table of covariances that is left per state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmos.schemas import READING_COLUMNS

# Weather measure: name of its coefficient, in AQI points per unit.
EFFECTS = {"temperature": "per_degree", "humidity": "per_humidity_percent", "air_pressure": "per_hpa", "wind_speed": "per_metre_per_second"}

# A measure with no more than this share of its variance to itself follows from the others.
LEAST_OWN_VARIANCE = 1e-9


def weather_effect_on_aqi(readings: DataFrame) -> DataFrame:
    """One row per state: its complete readings, each effect with the other measures held still, and r2.

    Equal readings count once.  All effects are NULL where the readings don't determine them;
    r2 is also NULL where the AQI never varies."""
    names = [*EFFECTS, "aqi"]
    last = len(EFFECTS)
    complete = readings.select(*READING_COLUMNS).dropna(subset=["state", *names]).where(~F.isnan("wind_speed")).distinct()
    pairs = {f"c{i}{j}": F.covar_pop(names[i], names[j]) for i in range(last + 1) for j in range(i, last + 1)}
    left = complete.groupBy("state").agg(F.count("*").alias("readings"), *[c.alias(n) for n, c in pairs.items()])
    left = left.withColumns({f"own{i}": F.col(f"c{i}{i}") * LEAST_OWN_VARIANCE for i in range(last)} | {"total": F.col(f"c{last}{last}")})
    for k in range(last):
        # NULL from here on where nothing of the measure is left beside those before it.
        left = left.withColumn(f"c{k}{k}", F.when(F.col(f"c{k}{k}") > F.col(f"own{k}"), F.col(f"c{k}{k}")))
        left = left.withColumns(
            {f"c{i}{j}": F.col(f"c{i}{j}") - F.col(f"c{k}{i}") * F.col(f"c{k}{j}") / F.col(f"c{k}{k}") for i in range(k + 1, last + 1) for j in range(i, last + 1)}
        )
    for k in reversed(range(last)):
        known = sum((F.col(f"c{k}{j}") * F.col(f"effect{j}") for j in range(k + 1, last)), F.lit(0.0))
        left = left.withColumn(f"effect{k}", (F.col(f"c{k}{last}") - known) / F.col(f"c{k}{k}"))
    r2 = F.when(F.col("total") > 0, 1 - F.col(f"c{last}{last}") / F.col("total"))
    return left.select("state", "readings", *[F.col(f"effect{k}").alias(n) for k, n in enumerate(EFFECTS.values())], r2.alias("r2"))
