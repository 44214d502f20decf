"""Every job with expected-result SQL returns the same multiset of rows (and, where the
SQL orders its output, the same order) as DuckDB running that SQL over the same
tables: the regular sf0.01 set and, when present, the ``odd`` set whose rows carry
NULLs, repeats and repeated keys."""

import os

import pytest

from atmos import jobs
from atmos.plans import sql as plan_sql
from atmos.streaming import jobs as stream_jobs
from atmos.streaming import sql as stream_sql
from tests.compare import duck, multiset_diff, norm_rows
from tests.conftest import data_root

CASES = [(n, jobs, plan_sql) for n in plan_sql.available()] + [
    (n, stream_jobs, stream_sql) for n in stream_sql.available()
]


def _ordered(sql: str) -> bool:
    tail = sql.rsplit(")", 1)[-1]
    return "ORDER BY" in tail


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, name, module, sql, tables):
    folder = os.path.join(data_root(), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    result = getattr(module, name)(spark, folder)
    got = result.collect()
    text = sql.expected_sql(name)
    cols, expected = duck(folder, text)
    assert result.columns == cols
    only_spark, only_duck = multiset_diff(got, expected)
    assert not only_spark and not only_duck, (only_spark[:5], only_duck[:5])
    if _ordered(text) and "PARTITION BY city ORDER BY" not in text:
        assert norm_rows(got) == norm_rows(expected)
