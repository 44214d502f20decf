"""Recovered AQIs and the forecast on small tables with known answers."""

import datetime as dt
import math
import random

from atmos import jobs
from atmos.operators.windows import nearest_known
from atmos.plans.forecast import FEATURES, forecast_latest_year, site_series, with_history
from atmos.plans.recovery import recover_missing_aqi
from tests.helpers import daily_rows, raw_rows


def test_nearest_known_equals_a_search(spark):
    rnd = random.Random(3)
    for share in (0.02, 0.5, 0.0):
        rows = [(float(x), rnd.randint(0, 9) if rnd.random() < share else None) for x in rnd.sample(range(5000), 400)]
        known = sorted(r for r in rows if r[1] is not None)
        expected = {x: ([v for k, v in known if k <= x][-1:] or [v for _, v in known[:1]] or [None])[0] for x, _ in rows}
        for ranges in (1, 7):
            got = nearest_known(spark.createDataFrame(rows, "x double, v int"), "x", "v", ranges).collect()
            assert len(got) == len(rows) and {r["x"]: r["v"] for r in got} == expected


def test_recovered_aqi(spark):
    known = [("10", "5"), ("10", "5"), ("10", "4"), ("20", "9"), ("20", "8"), ("30", "NaN"), ("x", "7"), ("NaN", "7")]
    rows = [{"no2_1st_max_value": m, "no2_aqi": a} for m, a in known]
    wanted = {"9": 5.0, "10": 5.0, "19.9": 5.0, "20": 8.0, "30": 8.0, "1e9": 8.0, "NaN": None, "x": None}
    rows += [{"address": m, "no2_1st_max_value": m, "no2_aqi": None} for m in wanted] * 2
    rows += [{"address": "two", "no2_1st_max_value": "10", "no2_aqi": None, "co_aqi": None, "so2_aqi": "n/a"}]
    rows += [{"no2_aqi": None, "co_mean": None}, {"no2_1st_max_value": None, "no2_aqi": None}]
    got = recover_missing_aqi(raw_rows(spark, rows)).collect()
    assert len(got) == 2 * len(wanted) + 1
    for r in got:
        if r["address"] == "two":
            assert (r["NO2_AQI"], r["CO_AQI"], r["SO2_AQI"], r["filled"]) == (5.0, 1.0, None, 2)
        else:
            assert (r["NO2_AQI"], r["filled"]) == (wanted[r["address"]], int(wanted[r["address"]] is not None))
    assert recover_missing_aqi(raw_rows(spark, rows).limit(0)).count() == 0


def test_history_holds_nothing_of_the_day_or_later(spark):
    rnd = random.Random(4)
    days = [dt.date(2001, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    values = {(site, day): float(rnd.randint(0, 90)) for site in "ABC" for day in days if rnd.random() < 0.7}
    rows = [{"state": "S", "county": "C", "site_num": s, "date": d, "NO2_AQI": v} for (s, d), v in values.items()]
    rows += [rows[0], {**rows[1], "NO2_AQI": None}, {**rows[2], "NO2_AQI": math.nan}, {**rows[3], "state": None}]
    mean = lambda xs: sum(xs) / len(xs) if xs else None
    for r in with_history(site_series(daily_rows(spark, rows), "NO2_AQI")).collect():
        own = [values[r["site_num"], d] for d in days if d < r["date"] and (r["site_num"], d) in values]
        near = [v for (_, d), v in values.items() if 1 <= (r["date"] - d).days <= 30]
        expected = (own[-1] if own else None, mean(own[-7:]), mean(own[-30:]), mean(own), mean(near))
        for name, value in zip(FEATURES, expected):
            assert (r[name] is None) == (value is None) and (value is None or math.isclose(r[name], value, abs_tol=1e-9))


def test_forecast_beats_the_last_value(spark, medium_tables):
    rows = jobs.no2_aqi_forecast(spark, medium_tables).collect()
    assert {r["date"].year for r in rows} == {2016} and all(math.isfinite(r["predicted"]) for r in rows)
    tested = [r for r in rows if r["previous"] is not None]
    error = lambda name: sum(abs(r[name] - r["actual"]) for r in tested)
    assert len(tested) > 100 and error("predicted") <= 0.9 * error("previous")


def test_forecast_without_earlier_years(spark):
    site = {"state": "S", "county": "C", "site_num": "1"}
    rows = [{**site, "date": dt.date(2001, 1, day), "NO2_AQI": v} for day, v in ((1, 10.0), (2, 20.0), (5, 60.0))]
    got = sorted((r["date"].day, r["previous"], r["predicted"]) for r in forecast_latest_year(daily_rows(spark, rows)).collect())
    assert got == [(1, None, 0.0), (2, 10.0, 10.0), (5, 20.0, 15.0)]
    assert forecast_latest_year(daily_rows(spark, [])).collect() == []
    one_before = [{**site, "date": dt.date(2000, 7, 1), "NO2_AQI": 8.0}, *rows, {**site, "site_num": "new", "date": dt.date(2001, 1, 1), "NO2_AQI": 3.0}]
    assert all(math.isfinite(r["predicted"]) for r in forecast_latest_year(daily_rows(spark, one_before)).collect())
