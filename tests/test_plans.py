"""Physical plans: no Python evaluation anywhere, narrow scans, one JSON parse per
message, and bounded shuffles for the skew-sensitive reports."""

import pytest

from atmos import jobs
from atmos.plans.cleaning import decode_readings
from atmos.streaming import alerts
from atmos.streaming import jobs as stream_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(getattr(jobs, name), "__module__", "") == "atmos.jobs"
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_replay_has_no_python(spark, small_tables):
    plan = _plan(stream_jobs.windowed_state_aqi_per_message(spark, small_tables))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [stream_jobs.windowed_state_aqi_per_message, stream_jobs.late_readings_dropped])
def test_replay_broadcasts_no_messages(spark, small_tables, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    plan = _plan(job(spark, small_tables))
    # Only the latest times before each block of messages are sent to every task.
    assert "SortMergeJoin" in plan and plan.count("BroadcastHashJoin") == 1
    assert plan.count("BroadcastExchange") == 1 and "BuildRight" in plan and "BuildLeft" not in plan


def test_report_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(jobs.state_average_aqi(spark, small_tables))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "site_num" in schema and "NO2_AQI" in schema
    assert "address" not in schema and "NO2_mean" not in schema and "county" not in schema


def test_json_parsed_once_under_a_filter(spark, small_tables):
    messages = spark.read.parquet(f"{small_tables}/reading_messages.parquet")
    plan = _plan(alerts.aqi_spikes(decode_readings(messages, keep=())))
    assert plan.count("from_json") == 1
    assert "json_object_keys" not in plan.lower()


def test_rolling_report_never_gathers_a_city(spark, small_tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    plan = _plan(jobs.rolling_aqi_stddev(spark, small_tables))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Rows are dealt by ranges of the full order; no exchange gathers a whole city.
    assert exchanges and all("_range" in line or "_to" in line for line in exchanges)
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.count("Window [stddev_samp") == 1


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cross_products(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dedupe_combines_before_the_shuffle(spark, small_tables):
    plan = _plan(jobs.state_average_aqi(spark, small_tables))
    # The kept-row minimum is taken on the map side, then merged after the exchange.
    assert "partial_min(struct" in plan
    assert plan.index("partial_min(struct") > plan.index("Exchange hashpartitioning(site_num")


def test_coverage_join_meets_aggregated_rows(spark, small_tables):
    plan = _plan(jobs.feed_location_coverage(spark, small_tables))
    join_at = plan.index("Join")
    assert "partial_count(1)" in plan[join_at:]


@pytest.mark.parametrize("name", ["common_peak_hour", "no2_trend_by_state", "aqi_trend_all_pollutants",
                                  "top_cities_by_pollutant", "global_mean_by_pollutant"])
def test_all_pollutants_from_one_scan(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["aqi_trend_all_pollutants", "top_cities_by_pollutant"])
def test_rows_are_aggregated_before_they_are_multiplied(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    assert plan.rindex("Aggregate(") > plan.rindex("Generate inline")
