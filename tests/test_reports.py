"""Report semantics on hand-built rows: deduplication, site keys, top-k, winter
range, means of maxima, modes, rolling deviation, trends and seasons."""

import math

import pytest

from atmos.plans import reports
from tests.helpers import d, daily_rows

AQIS = ("NO2_AQI", "O3_AQI", "SO2_AQI", "CO_AQI")


def _aqis(v):
    return {a: v for a in AQIS}


def test_dedupe_keeps_one_whole_row(spark):
    from atmos.operators import dedupe

    df = spark.createDataFrame([(1, 1.0, 9.0), (1, 2.0, 0.0), (2, None, 5.0), (2, 1.0, 1.0)], "k int, a double, b double")
    got = sorted(dedupe(df, ["k"], ["a"]).collect())
    assert [tuple(r) for r in got] == [(1, 1.0, 9.0), (2, None, 5.0)]


def test_dedupe_orders_nan_above_numbers(spark):
    from atmos.operators import dedupe

    df = spark.createDataFrame([(1, float("nan")), (1, 3.0)], "k int, a double")
    assert dedupe(df, ["k"], ["a"]).first().a == 3.0


def test_sites_per_state_keys(spark):
    df = daily_rows(spark, [
        {"state": "S", "county": "X", "site_num": "1"},
        {"state": "S", "county": "Y", "site_num": "1"},
        {"state": "S", "county": "Y", "site_num": "2"},
        {"state": None, "county": "Y", "site_num": None},
    ])
    assert [tuple(r) for r in reports.sites_per_state(df).collect()] == [(None, 1), ("S", 2)]
    full = reports.sites_per_state(df, site_key=("county", "site_num")).collect()
    assert [tuple(r) for r in full] == [(None, 1), ("S", 3)]


def test_global_mean_weights_sites_equally(spark):
    df = daily_rows(spark, [
        {"site_num": "1", "date": d("2000-01-01"), "NO2_mean": 10.0},
        {"site_num": "1", "date": d("2000-01-01"), "NO2_mean": 10.0},
        {"site_num": "1", "date": d("2000-01-02"), "NO2_mean": 20.0},
        {"site_num": "2", "date": d("2000-01-01"), "NO2_mean": 45.0},
    ])
    assert reports.global_mean(df).first()[0] == 30.0


def test_global_mean_null_copy_wins(spark):
    df = daily_rows(spark, [
        {"site_num": "1", "date": d("2000-01-01"), "NO2_mean": 10.0},
        {"site_num": "1", "date": d("2000-01-01"), "NO2_mean": None},
        {"site_num": "1", "date": d("2000-01-02"), "NO2_mean": 20.0},
    ])
    assert reports.global_mean(df).first()[0] == 20.0


def test_top_cities_true_top_k(spark):
    rows = [{"site_num": str(i), "city": f"C{i}", "date": d("2000-01-01"), "O3_AQI": 10.0 * i} for i in range(1, 8)]
    rows.append({"site_num": "99", "city": "Not in a city", "date": d("2000-01-01"), "O3_AQI": 999.0})
    rows.append({"site_num": "98", "city": None, "date": d("2000-01-01"), "O3_AQI": 998.0})
    got = reports.top_cities(daily_rows(spark, rows)).collect()
    assert [r.O3_AQI for r in got] == [70.0, 60.0, 50.0, 40.0, 30.0]


def test_state_average_counts_site_day_once(spark):
    df = daily_rows(spark, [
        {"site_num": "1", "state": "S", "date": d("2000-01-01"), **_aqis(10.0)},
        {"site_num": "1", "state": "S", "date": d("2000-01-01"), **_aqis(30.0)},
        {"site_num": "2", "state": "S", "date": d("2000-01-01"), **_aqis(20.0)},
        {"site_num": "3", "state": None, "date": d("2000-01-01"), **_aqis(5.0)},
    ])
    got = reports.state_average_aqi(df).collect()
    assert [(r.state, r.avg_NO2_AQI) for r in got] == [(None, 5.0), ("S", 15.0)]


def test_winter_range_wraps_new_year(spark):
    rows = []
    for i, day in enumerate(["2000-12-20", "2000-12-21", "2001-03-20", "2001-03-21"], start=1):
        rows.append({"site_num": "1", "state": "S", "city": "A", "date": d(day), **_aqis(float(i))})
    got = reports.winter_combined_aqi(daily_rows(spark, rows)).collect()
    assert [(r.city, r.avg_combined_AQI_in_winter) for r in got] == [("A", 10.0)]


def test_monthly_peak_trend_is_a_mean(spark):
    rows = [{"date": d("2000-01-0%d" % i), "NO2_day_max": v} for i, v in [(1, 10.0), (1, 10.0), (2, 40.0)]]
    got = reports.monthly_peak_trend(daily_rows(spark, rows)).collect()
    assert [(r.year, r.month, r.NO2_day_max) for r in got] == [(2000, 1, 20.0)]


def test_common_peak_hour_ties_to_earliest(spark):
    rows = [{"county": "K", "NO2_hour_max": h} for h in (3.0, 3.0, 1.0, 1.0, 7.0)]
    rows += [{"county": None, "NO2_hour_max": None}, {"county": None, "NO2_hour_max": 4.0}]
    got = {r.county: r for r in reports.common_peak_hour(daily_rows(spark, rows)).collect()}
    assert (got["K"].NO2_hour_max, got["K"].max_hour_count_no2) == (1.0, 2)
    assert (got[None].NO2_hour_max, got[None].max_hour_count_no2) == (None, 1)
    assert (got["K"].O3_hour_max, got["K"].max_hour_count_o3) == (None, 5)


def test_outer_merge_keeps_null_keys_apart(spark):
    from atmos.operators import outer_merge

    a = spark.createDataFrame([("x", 1), (None, 2)], "k string, a int")
    b = spark.createDataFrame([("x", 3), (None, 4)], "k string, b int")
    got = sorted(outer_merge([a, b], "k").collect(), key=lambda r: (r.k is not None, r.a or 0))
    assert [tuple(r) for r in got] == [(None, None, 4), (None, 2, None), ("x", 1, 3)]


def test_peak_hours_outer_merge_null_county_rows(spark):
    rows = [{"county": None, "NO2_hour_max": 1.0}, {"county": "K", "NO2_hour_max": 2.0}]
    got = reports.peak_hours_outer_merge(daily_rows(spark, rows)).collect()
    assert len(got) == 1 + 4
    nulls = [r for r in got if r.county is None]
    assert sum(r.max_hour_count_no2 is not None for r in nulls) == 1


def test_volatility_ranking(spark):
    rows = [{"city": "A", "site_num": "1", "date": d(f"2000-01-0{i + 1}"), **_aqis(v)} for i, v in enumerate([10.0, 20.0, 30.0])]
    rows.append({"city": "B", "site_num": "1", "date": d("2000-01-01"), **_aqis(5.0)})
    got = {r.city: r for r in reports.volatility_ranking(daily_rows(spark, rows)).collect()}
    assert got["A"].avg_stddev_NO2 == pytest.approx(8.535534, abs=1e-6)
    assert got["A"].rank_NO2 == 1 and got["B"].avg_stddev_NO2 is None and got["B"].rank_NO2 == 2


def test_rolling_window_is_thirty_rows(spark):
    rows = [{"city": "A", "site_num": "1", "date": d("2000-01-01"), "NO2_AQI": 100.0}]
    rows += [{"city": "A", "site_num": "1", "date": d("2000-02-%02d" % (i + 1)), "NO2_AQI": 0.0} for i in range(29)]
    rows += [{"city": "A", "site_num": "1", "date": d("2000-03-01"), "NO2_AQI": 0.0}]
    got = sorted(reports.rolling_aqi_stddev(daily_rows(spark, rows)).collect(), key=lambda r: r.date)
    assert got[-1].stddev_NO2 == 0.0 and got[-2].stddev_NO2 > 0 and got[0].stddev_NO2 is None


def test_aqi_trend(spark):
    rows = [{"state": "S", "date": d(f"2000-01-0{i + 1}"), "NO2_AQI": v} for i, v in enumerate([10.0, 12.0, 14.0])]
    rows.append({"state": "One", "date": d("2000-01-01"), "NO2_AQI": 1.0})
    rows += [{"state": "Flat", "date": d("2000-01-01"), "NO2_AQI": v} for v in (1.0, 2.0)]
    rows.append({"state": None, "date": d("2000-01-01"), "NO2_AQI": 1.0})
    got = [(r.state, r.NO2_slope, r.trend_rank) for r in reports.aqi_trend(daily_rows(spark, rows)).collect()]
    assert got == [("S", pytest.approx(2.0), 1), ("Flat", None, 2)]


def test_seasonal_ranking_same_year_winter(spark):
    rows = [{"date": d(day), "NO2_AQI": v} for day, v in [("2000-01-10", 10.0), ("2000-12-10", 30.0), ("2001-01-10", 50.0)]]
    got = {(r.year, r.season): r for r in reports.seasonal_ranking(daily_rows(spark, rows)).collect()}
    assert (got[(2000, "Winter")].avg_NO2_AQI, got[(2000, "Winter")].rank_NO2) == (20.0, 2)
    assert (got[(2001, "Winter")].avg_NO2_AQI, got[(2001, "Winter")].rank_NO2) == (50.0, 1)


def test_nan_ranks_first_and_null_last(spark):
    rows = [{"date": d("2000-01-10"), "NO2_AQI": float("nan")}, {"date": d("2001-01-10"), "NO2_AQI": 5.0},
            {"date": d("2002-01-10"), "NO2_AQI": None}]
    got = {r.year: r.rank_NO2 for r in reports.seasonal_ranking(daily_rows(spark, rows)).collect()}
    assert got == {2000: 1, 2001: 2, 2002: 3}
    assert math.isnan(reports.seasonal_ranking(daily_rows(spark, rows[:1])).first().avg_NO2_AQI)


def test_aqi_category_bands(spark):
    values = [None, float("nan"), 0.0, 50.0, 51.0, 100.0, 101.0, 150.0, 151.0, 200.0, 201.0, 300.0, 301.0]
    rows = [{"state": "S", "county": "C", "site_num": str(i), "date": d("2000-01-01"), "NO2_AQI": v}
            for i, v in enumerate(values)]
    rows.append({"state": "S", "county": "C", "site_num": "0", "date": d("2000-01-01"), "NO2_AQI": 999.0})
    got = {r.category: r.site_days for r in reports.aqi_category_days(daily_rows(spark, rows)).collect()}
    assert got == {None: 2, "Good": 2, "Moderate": 2, "Unhealthy for Sensitive Groups": 2,
                   "Unhealthy": 2, "Very Unhealthy": 2, "Hazardous": 1}


def test_standard_exceedances(spark):
    rows = [
        {"state": "S", "county": "C", "site_num": "1", "date": d("2000-01-01"), "NO2_day_max": 100.0},
        {"state": "S", "county": "C", "site_num": "1", "date": d("2000-01-01"), "NO2_day_max": 100.5},
        {"state": "S", "county": "C", "site_num": "2", "date": d("2000-01-01"), "NO2_day_max": 99.0, "O3_day_max": float("nan")},
        {"state": "S", "county": "C", "site_num": "3", "date": d("2000-01-01"), "O3_day_max": 0.121, "CO_day_max": 35.0},
    ]
    got = reports.standard_exceedances(daily_rows(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("S", 2000, 3, 1, 1, 0, 0)]
