"""Invariants: results do not depend on partitioning, file round trips are
lossless, and the grouped slope agrees with MLlib's linear regression."""

import os

import pytest
from pyspark.sql import functions as F

from atmos import jobs
from atmos.operators import grouped_slope
from atmos.plans import reports
from atmos.sources.files import read_csv, read_parquet, read_table, write_csv, write_parquet
from tests.compare import multiset_diff

REPORTS = [
    reports.state_average_aqi,
    reports.top_cities_by_pollutant,
    reports.common_peak_hour,
    reports.volatility_ranking,
    reports.aqi_trend_all_pollutants,
    reports.winter_combined_aqi,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_reports_ignore_partitioning(spark, small_tables, report):
    daily = read_table(spark, small_tables, "site_days")
    a = report(daily).collect()
    b = report(daily.repartition(7, "date").sortWithinPartitions(F.rand(3))).collect()
    only_a, only_b = multiset_diff(a, b)
    assert not only_a and not only_b


def test_parquet_round_trip(spark, small_tables, scratch_dir):
    clean = jobs.clean_daily(spark, small_tables)
    write_parquet(clean, f"{scratch_dir}/daily")
    only_a, only_b = multiset_diff(clean.collect(), read_parquet(spark, f"{scratch_dir}/daily").collect())
    assert not only_a and not only_b


def test_csv_round_trip_keeps_raw_text(spark, small_tables, scratch_dir):
    raw = read_table(spark, small_tables, "daily_raw")
    write_csv(raw, f"{scratch_dir}/raw")
    back = read_csv(spark, f"{scratch_dir}/raw")
    assert back.columns == raw.columns
    only_a, only_b = multiset_diff(raw.collect(), back.collect())
    assert not only_a and not only_b


def test_slope_matches_mllib(spark, small_tables):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    daily = read_table(spark, small_tables, "site_days")
    rows = daily.filter(F.col("state").isNotNull() & F.col("NO2_AQI").isNotNull() & F.col("date").isNotNull()).select(
        "state", F.unix_date("date").cast("double").alias("x"), F.col("NO2_AQI").alias("y")
    )
    ours = {r.state: r.slope for r in grouped_slope(rows, ["state"], "x", "y").collect()}
    states = sorted(s for s in ours if ours[s] is not None)[:3]
    for state in states:
        data = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows.filter(F.col("state") == state))
        model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, solver="normal").fit(data)
        assert model.coefficients[0] == pytest.approx(ours[state], rel=1e-6, abs=1e-9)


def test_raw_zone_with_agency_header(spark, scratch_dir):
    from atmos.plans.cleaning import clean_daily
    from atmos.schemas import EXPORT_HEADER, RAW_COLUMNS

    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    # A made-up export line under the agency's own header names.
    line = "04,031,0007,1 Main St,S,C,X ,2000-01-05" + ",Parts per billion,1.5,2,3,4" * 4
    with open(os.path.join(folder, "export.csv"), "w") as fh:
        fh.write(",".join(EXPORT_HEADER) + "\n" + line + "\n")
    raw = read_csv(spark, folder)
    assert tuple(raw.columns) == RAW_COLUMNS
    row = clean_daily(raw).first()
    assert (row.site_num, row.city, row.NO2_mean, row.CO_AQI) == ("0007", "X ", 1.5, 4.0)
