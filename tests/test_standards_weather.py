"""Design values and weather effects on small tables with known answers."""

import datetime as dt
import random

import numpy as np

from atmos.plans.standards import site_design_values
from atmos.plans.weather import weather_effect_on_aqi
from atmos.schemas import READING_SCHEMA
from tests.helpers import daily_rows


def test_design_values(spark):
    site = {"state": "S", "county": "C", "site_num": "1"}
    rows = []
    for year, peak in ((2000, 90.0), (2001, 99.0), (2002, 120.0), (2004, 50.0)):
        days = [dt.date(year, 1, 1) + dt.timedelta(days=i) for i in range(51)]  # the second largest of 51 days counts
        rows += [{**site, "date": d, "NO2_day_max": 500.0 if i == 0 else peak if i == 1 else 1.0} for i, d in enumerate(days)]
    rows += [rows[1], {**site, "date": dt.date(2000, 1, 2), "NO2_day_max": float("nan")}, {**site, "date": None, "NO2_day_max": 900.0}]
    rows += [{"state": None, "county": "C", "site_num": "1", "date": dt.date(2000, 1, 1), "SO2_day_max": 9.0}]
    got = {r["year"]: r for r in site_design_values(daily_rows(spark, rows)).collect()}
    assert sorted(got) == [2000, 2001, 2002, 2004] and {r["pollutant"] for r in got.values()} == {"NO2"}
    assert [got[y]["annual_value"] for y in (2000, 2001, 2002, 2004)] == [90.0, 99.0, 120.0, 50.0]
    assert [(got[y]["years"], got[y]["meets_standard"]) for y in (2000, 2002, 2004)] == [(1, None), (3, False), (2, None)]
    assert got[2002]["design_value"] == 103.0 and got[2000]["days"] == 51


def test_weather_effects(spark):
    rnd = random.Random(5)

    def reading(state, aqi, t, h, p, w):
        values = {"city": "C", "state": state, "aqi": aqi, "temperature": t, "humidity": h, "air_pressure": p, "wind_speed": w}
        return tuple(values.get(name) for name in READING_SCHEMA.fieldNames())

    weather = [(rnd.randint(-9, 35), rnd.randint(10, 99), rnd.randint(950, 1040), rnd.randint(0, 40) / 2) for _ in range(60)]
    rows = [reading("exact", 2 * t - h + 3 * p + 4 * int(w), t, h, p, float(int(w))) for t, h, p, w in weather]
    noisy = [(rnd.randint(0, 90), *x) for x in weather]
    rows += [reading("noisy", *x) for x in noisy] + [reading("noisy", *noisy[0])] * 9 + [reading("noisy", None, 1, 1, 1, 1.0)]
    rows += [reading("still", 7, *x) for x in weather] + [reading("tied", t, t, 2 * t, p, w) for t, h, p, w in weather] + [reading("few", 1, 1, 1, 1, 1.0)]
    got = {r["state"]: tuple(r)[1:] for r in weather_effect_on_aqi(spark.createDataFrame(rows, READING_SCHEMA)).collect()}
    assert np.allclose(got["exact"], (60, 2, -1, 3, 4, 1))
    x = np.array([[1, *r[1:]] for r in noisy], float)
    y = np.array([r[0] for r in noisy], float)
    effects, rest, *_ = np.linalg.lstsq(x, y)
    assert np.allclose(got["noisy"], (60, *effects[1:], 1 - rest[0] / ((y - y.mean()) ** 2).sum()))
    assert np.allclose(got["still"][:5], (60, 0, 0, 0, 0)) and got["still"][5] is None
    assert got["tied"] == (60, None, None, None, None, None) and got["few"] == (1, None, None, None, None, None)
