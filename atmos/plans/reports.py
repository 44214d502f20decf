"""The batch reports over the clean ``daily`` table.

Every report takes the daily DataFrame and returns the report's rows.  Parameters
default to the constants the reports have always used; the site and grouping keys
are parameters too, because a site number is unique only within its county and a
city or county name only within its state.  Defaults reproduce the historical
reports; pass the wider keys for the sound answer.

Repeated site-days are counted once where a report says so, keeping one whole,
deterministically chosen row (``operators.dedupe``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmos.functions.columns import combined, exact_mean, in_annual_range, season, valid_mean
from atmos.operators.aggregates import count_unique, dedupe, kept_value, most_frequent
from atmos.operators.filters import any_present, exclude
from atmos.operators.joins import outer_merge
from atmos.operators.regression import grouped_slope
from atmos.operators.windows import rank_overall, rank_within, rolling_stddev, top_k
from atmos.schemas import AQI_COLUMNS, NOT_IN_A_CITY, POLLUTANTS, aqi

# A site as the historical reports identify it, and as it is actually identified.
SITE_NUMBER = ("site_num",)
FULL_SITE = ("state", "county", "site_num")

# Northern winter as the winter report defines it: 21 December to 20 March.
WINTER_START = (12, 21)
WINTER_END = (3, 20)


def _nulls_first(cols) -> list[Column]:
    return [F.asc_nulls_first(c) for c in cols]


def _unique(cols) -> list[str]:
    return list(dict.fromkeys(cols))


def by_pollutant(df: DataFrame, ids, suffix: str, name: str) -> DataFrame:
    """Long form: one row per input row and pollutant, with the pollutant's
    ``<P>_<suffix>`` value under ``name`` (a single scan feeds all four)."""
    pairs = F.array(
        *[
            F.struct(F.lit(p).alias("pollutant"), F.col(f"{p}_{suffix}").alias(name))
            for p in POLLUTANTS
        ]
    )
    return df.select(*ids, F.inline(pairs))


def _in_a_city(df: DataFrame) -> DataFrame:
    """Rows of sites inside a city (NULL and the export's no-city value dropped)."""
    return exclude(df, "city", NOT_IN_A_CITY)


def sites_per_state(daily: DataFrame, site_key=SITE_NUMBER) -> DataFrame:
    """Distinct monitoring sites per state (NULL counting as a value), by state.

    With the default key a site number shared by two counties of a state counts
    once; ``site_key=("county", "site_num")`` counts real sites."""
    site_key = [c for c in site_key if c != "state"]
    return count_unique(daily, ["state"], site_key, "unique_sites").orderBy(
        F.asc_nulls_first("state")
    )


def global_mean(daily: DataFrame, pollutant: str = "NO2", site_key=SITE_NUMBER) -> DataFrame:
    """National level of a pollutant: the mean over sites of each site's mean daily
    concentration, each site-day counted once (a repeated site-day keeps its smallest
    value, or NULL if any copy is NULL), every site weighted equally."""
    c = f"{pollutant}_mean"
    key = list(site_key)
    per_day = daily.groupBy(*key, "date").agg(kept_value(c).alias(c))
    per_site = per_day.groupBy(*key).agg(F.avg(c).alias(c))
    return per_site.agg(F.avg(c).alias(f"{pollutant}_global_mean"))


def global_mean_by_pollutant(daily: DataFrame, site_key=FULL_SITE) -> DataFrame:
    """``global_mean`` for all four pollutants from one scan, one row per pollutant."""
    key = list(site_key)
    cols = [f"{p}_mean" for p in POLLUTANTS]
    per_day = daily.groupBy(*key, "date").agg(*[kept_value(c).alias(c) for c in cols])
    per_site = per_day.groupBy(*key).agg(*[F.avg(c).alias(c) for c in cols])
    overall = per_site.agg(*[F.avg(c).alias(c) for c in cols])
    return by_pollutant(overall, [], "mean", "global_mean")


def top_cities(
    daily: DataFrame, pollutant: str = "O3", k: int = 5, site_key=SITE_NUMBER, city_key=("city",)
) -> DataFrame:
    """The ``k`` cities with the highest average AQI of a pollutant.

    Rows outside any city are dropped first; a repeated site-day keeps its smallest
    (city, AQI); sites are averaged, then a city's sites are averaged with equal
    weight.  Ordered highest first (NaN first, NULL last), ties by city."""
    a = aqi(pollutant)
    site_key, city_key = list(site_key), list(city_key)
    rows = _in_a_city(daily).select(*_unique(site_key + city_key + ["date", a]))
    order = [c for c in city_key if c not in site_key] + [a]
    kept = dedupe(rows, site_key + ["date"], order)
    per_site = kept.groupBy(*_unique(site_key + city_key)).agg(F.avg(a).alias(a))
    per_city = per_site.groupBy(*city_key).agg(F.avg(a).alias(a))
    return top_k(per_city, a, k, city_key)


def top_cities_by_pollutant(daily: DataFrame, k: int = 5, site_key=SITE_NUMBER) -> DataFrame:
    """``top_cities`` for all four pollutants from one scan: (pollutant, rank, city,
    avg_aqi), rank 1..k within each pollutant."""
    site_key = list(site_key)
    rows = _in_a_city(daily).select(*site_key, "date", "city", *AQI_COLUMNS)
    per_day = rows.groupBy(*site_key, "date").agg(
        *[F.min(F.struct("city", F.col(aqi(p)).alias("aqi"))).alias(f"{p}_kept") for p in POLLUTANTS]
    )
    kept = by_pollutant(per_day, site_key, "kept", "_k").select("pollutant", *site_key, "_k.city", "_k.aqi")
    per_site = kept.groupBy("pollutant", *site_key, "city").agg(F.avg("aqi").alias("aqi"))
    per_city = per_site.groupBy("pollutant", "city").agg(F.avg("aqi").alias("avg_aqi"))
    w = Window.partitionBy("pollutant").orderBy(F.desc_nulls_last("avg_aqi"), F.asc_nulls_first("city"))
    return (
        per_city.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("pollutant", "rank", "city", "avg_aqi")
        .orderBy("pollutant", "rank")
    )


def top_cities_state_qualified(daily: DataFrame, pollutant: str = "O3", k: int = 5) -> DataFrame:
    """Top cities with cities qualified by state and sites by state, county and number."""
    a = aqi(pollutant)
    rows = _in_a_city(daily).select(*FULL_SITE, "date", "city", a)
    kept = dedupe(rows, [*FULL_SITE, "date"], [a, "city"])
    per_site = kept.groupBy(*FULL_SITE, "city").agg(F.avg(a).alias(a))
    per_city = per_site.groupBy("state", "city").agg(F.avg(a).alias(a))
    return top_k(per_city, a, k, ["state", "city"])


def state_average_aqi(daily: DataFrame, site_key=SITE_NUMBER) -> DataFrame:
    """Average AQI of each pollutant per state, each site-day counted once (the kept
    row is the smallest by state, then the four AQIs), ordered by state."""
    site_key = list(site_key)
    order = [c for c in ["state"] if c not in site_key] + list(AQI_COLUMNS)
    rows = daily.select(*_unique(site_key + ["date", "state"] + list(AQI_COLUMNS)))
    kept = dedupe(rows, site_key + ["date"], order)
    return (
        kept.groupBy("state")
        .agg(*[F.avg(a).alias(f"avg_{a}") for a in AQI_COLUMNS])
        .orderBy(F.asc_nulls_first("state"))
    )


def winter_combined_aqi(
    daily: DataFrame,
    start=WINTER_START,
    end=WINTER_END,
    by=("city",),
    site_key=("state", "city", "site_num"),
    name: str = "avg_combined_AQI_in_winter",
) -> DataFrame:
    """Average combined AQI (sum of the four, NULL if any is NULL) per city over the
    winter days ``start``..``end`` of every year, each site-day counted once (the
    smallest by the four AQIs), rows outside any city excluded; highest first."""
    by, site_key = list(by), list(site_key)
    rows = daily.filter(in_annual_range("date", start, end)).select(
        *_unique(site_key + by + ["date"] + list(AQI_COLUMNS))
    )
    kept = dedupe(rows, site_key + ["date"], list(AQI_COLUMNS))
    return (
        _in_a_city(kept)
        .groupBy(*by)
        .agg(F.avg(combined(AQI_COLUMNS)).alias(name))
        .orderBy(F.desc_nulls_last(name), *_nulls_first(by))
    )


def monthly_peak_trend(daily: DataFrame, by=()) -> DataFrame:
    """Mean of the daily maxima per calendar month (optionally per ``by`` group) for
    each pollutant, over all rows, in time order."""
    by = list(by)
    cols = [f"{p}_day_max" for p in POLLUTANTS]
    return (
        daily.groupBy(*by, F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(*[F.avg(c).alias(c) for c in cols])
        .orderBy(*_nulls_first(by + ["year", "month"]))
    )


def _peak_hours_long(daily: DataFrame, by) -> DataFrame:
    long = by_pollutant(daily.select(*by, *[f"{p}_hour_max" for p in POLLUTANTS]), by, "hour_max", "hour")
    return most_frequent(long, [*by, "pollutant"], "hour", "n")


def common_peak_hour(daily: DataFrame, by=("county",)) -> DataFrame:
    """Most frequent hour of the daily maximum per group for each pollutant, with how
    many rows peaked then; ties go to the earliest hour, NULL counting lowest.

    One scan: the four hour columns are unpivoted, counted per (group, pollutant,
    hour), the mode is picked, and the four results are pivoted back side by side."""
    by = list(by)
    modes = _peak_hours_long(daily, by)
    cols = []
    for p in POLLUTANTS:
        cols.append(F.max(F.when(F.col("pollutant") == p, F.col("hour"))).alias(f"{p}_hour_max"))
        cols.append(F.max(F.when(F.col("pollutant") == p, F.col("n"))).alias(f"max_hour_count_{p.lower()}"))
    return modes.groupBy(*by).agg(*cols).orderBy(*_nulls_first(by))


def peak_hours_outer_merge(daily: DataFrame, by=("county",)) -> DataFrame:
    """The peak-hour report as merged tables: four per-pollutant tables merged
    with full outer joins on the group key (a NULL key never matches, so it yields
    one partial row per pollutant).

    Each table reads only its own hour column; the joins meet one row per group."""
    by = list(by)
    frames = []
    for p in POLLUTANTS:
        hours = daily.select(*by, F.col(f"{p}_hour_max").alias("hour"))
        mode = most_frequent(hours, by, "hour", "n")
        frames.append(
            mode.select(*by, F.col("hour").alias(f"{p}_hour_max"), F.col("n").alias(f"max_hour_count_{p.lower()}"))
        )
    return outer_merge(frames, by)


# Row order within a city for the rolling deviation: by date, then site and values.
ROLLING_ORDER = ("date", "site_num") + AQI_COLUMNS


def rolling_aqi_stddev(daily: DataFrame, by=("city",), rows: int = 30) -> DataFrame:
    """For every row, the sample standard deviation of each AQI over the row and the
    ``rows - 1`` rows before it in its city (ordered by date, site and values)."""
    by = list(by)
    base = daily.select(*_unique(by + ["site_num", "date"] + list(AQI_COLUMNS)))
    return rolling_stddev(
        base, by, ROLLING_ORDER, AQI_COLUMNS, rows, names=[f"stddev_{p}" for p in POLLUTANTS]
    )


def volatility_ranking(daily: DataFrame, by=("city",), rows: int = 30) -> DataFrame:
    """Cities ranked by the average rolling standard deviation of each AQI, most
    volatile first; one ranking per pollutant, ties by city.  Every row counts (no
    deduplication); a city whose deviations are all NULL ranks last."""
    by = list(by)
    rolled = rolling_aqi_stddev(daily, by, rows)
    avg_cols = [f"avg_stddev_{p}" for p in POLLUTANTS]
    per_city = rolled.groupBy(*by).agg(
        *[exact_mean(f"stddev_{p}").alias(n) for p, n in zip(POLLUTANTS, avg_cols)]
    )
    ranked = rank_overall(per_city, avg_cols, [f"rank_{p}" for p in POLLUTANTS], by)
    return ranked.orderBy(*_nulls_first(by))


def aqi_trend(daily: DataFrame, pollutant: str = "NO2", by=("state",), min_rows: int = 2) -> DataFrame:
    """Least-squares trend of a pollutant's AQI per day for each state, ranked from
    the fastest rise (NULL slopes last, ties by state).  x is days since 1970-01-01."""
    by = list(by)
    name = f"{pollutant}_slope"
    rows = daily.filter(F.col(by[0]).isNotNull()).select(
        *by, F.unix_date("date").alias("x"), F.col(aqi(pollutant)).alias("y")
    )
    slopes = grouped_slope(rows, by, "x", "y", min_rows, name)
    return rank_overall(slopes, [name], ["trend_rank"], by).orderBy("trend_rank")


def aqi_trend_all_pollutants(daily: DataFrame, by=("state",), min_rows: int = 2) -> DataFrame:
    """``aqi_trend`` for all four pollutants from one scan, ranked within each."""
    by = list(by)
    x = F.unix_date("date")
    fits = daily.filter(F.col(by[0]).isNotNull()).groupBy(*by).agg(
        *[F.struct(F.regr_slope(aqi(p), x).alias("slope"), F.regr_count(aqi(p), x).alias("n")).alias(f"{p}_fit") for p in POLLUTANTS]
    )
    slopes = by_pollutant(fits, by, "fit", "_f").filter(F.col("_f.n") >= min_rows).select("pollutant", *by, "_f.slope")
    ranked = rank_within(slopes, ["pollutant"], ["slope"], ["trend_rank"], by)
    return ranked.select("pollutant", *by, "slope", "trend_rank").orderBy("pollutant", "trend_rank")


def seasonal_ranking(daily: DataFrame) -> DataFrame:
    """Average AQI per (year, season) for each pollutant, and the rank of each year
    within its season, highest first (NaN first, NULL last, ties by year)."""
    avg_cols = [f"avg_{a}" for a in AQI_COLUMNS]
    per_season = daily.groupBy(
        F.year("date").alias("year"), season("date").alias("season")
    ).agg(*[F.avg(a).alias(n) for a, n in zip(AQI_COLUMNS, avg_cols)])
    ranked = rank_within(
        per_season, ["season"], avg_cols, [f"rank_{p}" for p in POLLUTANTS], ["year"]
    )
    return ranked.orderBy(F.asc_nulls_first("year"), "season")


def monitoring_coverage(daily: DataFrame) -> DataFrame:
    """Per state and year: rows, distinct sites (county and number, NULL counting as a
    value) and distinct days with data."""
    return (
        daily.groupBy("state", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("county", "site_num")).alias("sites"),
            F.count_distinct("date").alias("days"),
        )
        .orderBy(F.asc_nulls_first("state"), F.asc_nulls_first("year"))
    )


def state_year_means(daily: DataFrame) -> DataFrame:
    """Mean concentration and mean AQI of each pollutant per state and year."""
    return (
        daily.groupBy("state", F.year("date").alias("year"))
        .agg(
            *[F.avg(f"{p}_mean").alias(f"mean_{p}") for p in POLLUTANTS],
            *[F.avg(f"{p}_AQI").alias(f"aqi_{p}") for p in POLLUTANTS],
        )
        .orderBy(F.asc_nulls_first("state"), F.asc_nulls_first("year"))
    )


def rows_with_any_aqi(daily: DataFrame) -> DataFrame:
    """Daily rows carrying at least one AQI value (NaN counts as a value)."""
    return any_present(daily, AQI_COLUMNS)


def preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of an ordered report (what ``show`` prints)."""
    return report.limit(n)


# AQI category bands of the US air quality index: (upper bound, name), in order.
AQI_CATEGORIES = (
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
)
AQI_TOP_CATEGORY = "Hazardous"


def aqi_category(overall) -> Column:
    """Category name of an overall AQI value; NULL for NULL or NaN."""
    c = F.col(overall) if isinstance(overall, str) else overall
    expr = None
    for upper, name in AQI_CATEGORIES:
        expr = (F.when(c <= upper, F.lit(name)) if expr is None else expr.when(c <= upper, F.lit(name)))
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(AQI_TOP_CATEGORY))
    )


def aqi_category_days(daily: DataFrame, site_key=FULL_SITE) -> DataFrame:
    """Site-days per state, year and AQI category.

    A site-day's overall AQI is the largest of its four pollutant AQIs (NULLs
    ignored); each site-day counts once, keeping the copy that is smallest by the
    four AQIs.  A site-day without any AQI has a NULL category."""
    site_key = list(site_key)
    rows = daily.select(*_unique(site_key + ["state", "date"] + list(AQI_COLUMNS)))
    kept = dedupe(rows, site_key + ["date"], list(AQI_COLUMNS))
    overall = F.greatest(*[F.nanvl(a, F.lit(None)) for a in AQI_COLUMNS])
    return (
        kept.groupBy("state", F.year("date").alias("year"), aqi_category(overall).alias("category"))
        .agg(F.count(F.lit(1)).alias("site_days"))
        .orderBy(*_nulls_first(["state", "year", "category"]))
    )


# US national 1-hour ambient air quality standards, in the units of the daily
# maxima: NO2 100 ppb, O3 0.12 ppm (the 1-hour ozone standard), SO2 75 ppb, CO 35 ppm.
ONE_HOUR_STANDARDS = {"NO2": 100.0, "O3": 0.12, "SO2": 75.0, "CO": 35.0}


def standard_exceedances(daily: DataFrame, standards=None, site_key=FULL_SITE) -> DataFrame:
    """Site-days per state and year, and how many of them exceeded each pollutant's
    1-hour standard.  A site-day counts once; it exceeds when its largest reported
    daily maximum (over repeated copies) is above the standard; NaN never exceeds."""
    standards = {**ONE_HOUR_STANDARDS, **(standards or {})}
    site_key = list(site_key)
    if "state" not in site_key:
        raise ValueError("the site key must include the state")
    cols = [f"{p}_day_max" for p in POLLUTANTS]
    per_day = daily.groupBy(*site_key, "date").agg(*[F.max(F.nanvl(c, F.lit(None))).alias(c) for c in cols])

    def above(p):
        c = F.col(f"{p}_day_max")
        return F.count(F.when(c > F.lit(standards[p]), 1)).alias(f"{p}_days")

    return (
        per_day.groupBy("state", F.year("date").alias("year"))
        .agg(F.count(F.lit(1)).alias("site_days"), *[above(p) for p in POLLUTANTS])
        .orderBy(*_nulls_first(["state", "year"]))
    )
