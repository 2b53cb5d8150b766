"""Property tests: exact rounding and the feed-line split."""

import decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from klimspark.functions import columns as C
from klimspark.sources import feed as FEED


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 5000)), min_size=50, max_size=200))
def test_round_half_away_matches_decimal(spark, pairs):
    df = spark.createDataFrame([(t, n) for t, n in pairs], "tenths long, n long")
    got = df.select(C.round_half_away((df.tenths / 10).cast(C.EXACT), "n").alias("r")).collect()
    for (t, n), row in zip(pairs, got):
        q = decimal.Decimal(t) / decimal.Decimal(10) / decimal.Decimal(n)
        expected = float(q.quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP))
        assert row.r == expected, (t, n)


FIELD = st.sampled_from(["", " ", "100", "2013-06-04", "2013-02-30", "12:00:00", "24:00:00", "24:00:01", "1.5",
                         "-0.5", "1,5", "NaN", "G", "Y", "x" * 50, "\r"])


@settings(max_examples=1, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=0, max_size=7).map(";".join), min_size=100, max_size=300))
def test_every_line_is_either_valid_or_quarantined(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    valid, quarantine = FEED.split_valid(FEED.parse_reading_lines(df), FEED.READING_OUTPUT)
    v = {r.line_id for r in valid.collect()}
    q = {r.line_id for r in quarantine.collect()}
    assert not v & q and v | q == set(range(len(lines)))
    for r in valid.collect():
        assert r.obs_date is not None and r.obs_second is not None and 0 <= r.obs_second <= 86400
