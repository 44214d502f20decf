"""The stored daily table and the reports' collections: replaced, never doubled, and updated in place."""

import os

from pyspark.sql import functions as F

from atmos.plans import refresh
from atmos.plans.cleaning import clean_daily
from atmos.session import new_run_folder
from tests.helpers import raw_rows


def _landed(spark, rows):
    """Raw rows as parsed from a landing listing, all in one file."""
    place = [F.lit("file").alias("source_path"), F.monotonically_increasing_id().alias("line"), F.current_timestamp().alias("modificationTime")]
    return raw_rows(spark, rows).select("*", *place)


def _files(table):
    return {d: sorted(os.listdir(f"{table}/{d}")) for d in os.listdir(table) if d.startswith("year=")}


def test_update_rewrites_only_the_years_it_touches(spark):
    table = new_run_folder(spark, "daily")
    days = [{"date_local": d, "no2_mean": "5"} for d in ("2000-01-05", "2001-01-05", "2001-01-06", "2002-01-05", "bad")]
    refresh.write_daily_table(clean_daily(raw_rows(spark, days)), table)
    before = _files(table)
    corrected = [{"date_local": "2001-01-05", "no2_mean": "7"}, {"date_local": "2003-02-01", "no2_mean": "8"}]
    assert refresh.update_daily_table(table, _landed(spark, corrected)) == [2001, 2003]

    def stored():
        return sorted((str(r["date"]), r["NO2_mean"]) for r in refresh.read_daily_table(spark, table).collect())

    expected = [("2000-01-05", 5.0), ("2001-01-05", 7.0), ("2001-01-06", 5.0), ("2002-01-05", 5.0), ("2003-02-01", 8.0), ("None", 5.0)]
    assert stored() == expected
    after = _files(table)
    assert {d for d in before if before[d] != after[d]} == {"year=2001"}
    refresh.update_daily_table(table, _landed(spark, corrected))
    assert stored() == expected
    assert refresh.update_daily_table(table, _landed(spark, [{"date_local": "bad", "no2_mean": "9"}])) == [None]
    assert [r[1] for r in stored() if r[0] == "None"] == [5.0, 9.0] and len(stored()) == 7


def test_changed_figures(spark):
    schema = "report string, year int, part string, measure string, value double, rank int"
    nan = float("nan")
    old = [("r", None, None, "same", 1.0, 1), ("r", None, None, "noise", 1.0, 1), ("r", None, "a", "gone", 1.0, 1), ("r", 1, "a", "nan", nan, None), ("r", 1, "a", "rank", 1.0, 1), ("r", 1, "a", "null", None, 1)]
    new = [("r", None, None, "same", 1.0, 1), ("r", None, None, "noise", 1.0 + 1e-12, 1), ("r", 2, "a", "new", None, None), ("r", 1, "a", "nan", nan, None), ("r", 1, "a", "rank", 1.0, 2), ("r", 1, "a", "null", 0.0, 1)]
    got = refresh.changed_figures(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {(r["measure"], r["change"], r["old_value"], r["new_value"], r["old_rank"], r["new_rank"]) for r in got} == {
        ("gone", "removed", 1.0, None, 1, None), ("new", "added", None, None, None, None),
        ("rank", "changed", 1.0, 1.0, 1, 2), ("null", "changed", None, 0.0, 1, 1),
    }
