"""Every job with a fixed result agrees with its DuckDB statement.

The statements in ``klimspark/plans/sql`` define each result plainly (the
forecasts by brute-force pairing), so this checks the Spark plans, including
the decomposed kernel forecasts, against an independent engine.  Both the
small table set and the dirty one (nulls, NaN, repeated rows and keys,
conflicting stations, unknown station numbers) are used.
"""

import os

import pytest

from klimspark.plans import jobs
from klimspark.plans import sql as statements
from klimspark.streaming import jobs as stream_jobs
from tests import compare

NAMES = statements.names()


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, table_set, name, scratch):
    data_dir = os.path.join(data_root, table_set)
    fn = _job(name)
    kwargs = {"out_dir": f"{scratch}/{name}"} if "out_dir" in fn.__code__.co_varnames else {}
    df = fn(spark, data_dir, **kwargs)
    rows = df.collect()
    text = statements.load(name)
    cols, expected = compare.duckdb_rows(data_dir, text)
    problems = compare.compare(df.columns, rows, cols, expected, compare.is_ordered(text))
    assert not problems, "\n".join(problems)


def test_every_statement_has_a_job():
    for name in NAMES:
        assert _job(name) is not None
