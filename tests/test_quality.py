"""De-duplication, duplicate keys, station validation and re-sent readings."""

import datetime as dt

from klimspark import schemas
from klimspark.operators import quality as Q

NAN = float("nan")


def _t(h):
    return dt.datetime(2020, 1, 1) + dt.timedelta(hours=h)


D = dt.date(2000, 1, 1)
ROWS = [
    ("1", D, "12:00:00", 1.0, "G", _t(0)),
    ("1", D, "12:00:00", 1.0, "G", _t(0)),      # exact repeat
    ("1", D, "12:00:00", 2.0, "G", _t(5)),      # re-sent correction, later
    ("2", D, "06:00:00", None, None, _t(1)),
    ("2", D, "06:00:00", None, None, _t(1)),    # repeated nulls are equal
    ("3", D, "06:00:00", NAN, "Y", _t(2)),
    ("3", D, "06:00:00", NAN, "Y", _t(2)),      # repeated NaN are equal
    ("3", D, "06:00:00", 7.0, "G", _t(2)),      # same delivery time: NaN wins
    ("4", D, "06:00:00", None, "G", _t(3)),
    ("4", D, "06:00:00", -1.0, "G", _t(3)),     # same delivery time: a value beats null
]


def _df(spark, rows=ROWS):
    return spark.createDataFrame(rows, schemas.READINGS)


def test_deduplicate_treats_nulls_and_nan_as_equal(spark):
    assert Q.deduplicate(_df(spark)).count() == 7


def test_duplicate_keys(spark):
    got = {r.station_id: (r.n_rows, r.n_values) for r in Q.duplicate_keys(_df(spark)).collect()}
    assert got == {"1": (3, 2), "2": (2, 1), "3": (3, 2), "4": (2, 2)}


def test_latest_delivery_wins(spark):
    got = {r.station_id: r.value for r in Q.latest_per_key(_df(spark)).collect()}
    assert got["1"] == 2.0 and got["2"] is None and got["4"] == -1.0
    assert got["3"] != got["3"]  # NaN


def test_validate_stations(spark):
    f = dt.date(1950, 1, 1)
    rows = [
        ("1", "A", 1.0, 58.0, 15.0, f, None),
        ("1", "A", 1.0, 58.0, 15.0, f, None),
        ("2", "B", None, 59.0, 16.0, f, None),
        ("3", "C", 1.0, 58.0, 15.0, f, None),
        ("3", "C ", 1.0, 58.0, 15.0, f, None),
    ]
    valid, rejects = Q.validate_stations(spark.createDataFrame(rows, schemas.STATIONS))
    assert sorted(r.station_id for r in valid.collect()) == ["1", "2"]
    assert [(r.station_id, r.n_rows, r.n_variants) for r in rejects.collect()] == [("3", 2, 2)]


def test_quality_summary_law(spark):
    s = Q.reading_quality_summary(_df(spark)).first()
    assert s.n_checked + s.n_suspect + s.n_other_quality == s.n_rows == 10
    assert s.n_missing == 5  # three nulls and two NaN
