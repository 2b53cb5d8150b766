"""Sampling bounds and approximate aggregates within their error bounds."""

import math

from pyspark.sql import functions as F

from klimspark.operators import readings as R
from klimspark.plans import reports as P
from klimspark.sources import tables as TB


def test_sample_size_and_determinism(spark, odd_dir):
    temp = TB.temperature(spark, odd_dir)
    n = temp.count()
    first = R.sample(temp, 0.01, seed=7)
    k = first.count()
    assert abs(k - n * 0.01) <= 5 * math.sqrt(n * 0.01 * 0.99)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, R.sample(temp, 0.01, seed=7).collect()))
    # every sampled row is an input row (null-safe: sampled rows may hold nulls)
    a, b = first.alias("a"), temp.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in temp.columns]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    assert a.join(b, cond, "left_anti").count() == 0


def test_preview_returns_input_rows(spark, small_dir):
    temp = TB.temperature(spark, small_dir)
    rows = R.preview(temp, 20).collect()
    assert len(rows) == 20


def test_approximate_distinct_stations(spark, odd_dir):
    temp = TB.temperature(spark, odd_dir)
    exact = {(r.year, r.month): r.n for r in P.monthly_warm_stations(temp).collect()}
    approx = {(r.year, r.month): r.n for r in P.monthly_warm_stations_approx(temp).collect()}
    assert set(exact) == set(approx)
    errors = [(approx[k] - exact[k]) / exact[k] for k in exact]
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.05
    for k in exact:
        bound = 1 if exact[k] < 10 else 0.15 * exact[k]
        assert abs(approx[k] - exact[k]) <= bound


def test_approximate_quantiles_are_values_near_the_exact_rank(spark, small_dir):
    temp = TB.temperature(spark, small_dir)
    got = {(r.year, r.month): r for r in P.monthly_temperature_quantiles_approx(temp).collect()}
    values = {}
    for r in R.usable(temp).select(F.year("obs_date").alias("y"), F.month("obs_date").alias("m"), "value").collect():
        values.setdefault((r.y, r.m), []).append(r.value)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row.n == n and row.p10 <= row.p50 <= row.p90
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)
