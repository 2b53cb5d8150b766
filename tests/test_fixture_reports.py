"""Reports on the hand-made network give the known answers."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from klimspark import schemas
from klimspark.operators import stations as S
from klimspark.plans import reports as P
from tests import fixture_data as FX


@pytest.fixture(scope="module")
def net(spark):
    return {
        "temp": FX.temperature(spark),
        "precip": FX.precipitation(spark),
        "stations": FX.stations(spark),
        "region": FX.region(spark),
    }


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_yearly_extremes(net):
    assert rows(P.yearly_min_temperature(net["temp"])) == [
        (1950, -12.5), (1959, 1.0), (1960, 2.0), (2013, 8.0), (2014, -3.0)]
    assert rows(P.yearly_max_temperature(net["temp"])) == [
        (1950, -12.5), (1959, 1.0), (1960, 2.0), (2013, 27.0), (2014, -3.0)]


def test_ranked_years_skip_the_coldest(net):
    ranked = P.coldest_years_ranked(net["temp"], k=19, offset=1)
    assert [r.year for r in ranked.collect()] == [2014, 1959, 1960, 2013]
    assert [r.year for r in P.hottest_years_ranked(net["temp"]).collect()] == [2013, 1960, 1959, 2014, 1950]


def test_warm_months(net):
    assert rows(P.monthly_warm_readings(net["temp"])) == [(2013, 6, 5)]
    assert rows(P.monthly_warm_stations(net["temp"])) == [(2013, 6, 2)]
    assert sorted(rows(P.monthly_warm_histogram(net["temp"]))) == [
        (2013, 6, 13.0, 3), (2013, 6, 25.0, 1), (2013, 6, 27.0, 1)]


def test_monthly_means(net):
    assert sorted(rows(P.monthly_midrange_mean(net["temp"]))) == [
        (1960, 1, "101", 2.0), (2013, 6, "101", 15.25), (2013, 6, "102", 15.25), (2014, 12, "99", -3.0)]
    assert sorted(rows(P.monthly_reading_mean(net["temp"]))) == [
        (1960, 1, "101", 2.0), (2013, 6, "101", 15.25), (2013, 6, "102", 16.0), (2014, 12, "99", -3.0)]


def test_three_screens_give_three_answers(net):
    t, p = net["temp"], net["precip"]
    assert sorted(rows(P.screen_by_daily_precip(t, p))) == [("101", 25.0, 100.0), ("99", 28.0, 200.0)]
    assert rows(P.screen_by_total_precip(t, p)) == [("102", 27.0, 151.0)]
    assert rows(P.screen_by_reading_precip(t, p)) == [("99", 28.0, 150.0)]


def test_regional_precipitation(net):
    assert sorted(rows(P.regional_monthly_precip(net["precip"], net["region"]))) == [
        ("1993-01", 125.0), ("2016-12", 0.0)]
    assert rows(P.regional_monthly_precip_joined(net["precip"], net["region"])) == [
        (2016, 12, 0.0), (1993, 1, 125.0)]


def test_yearly_climate_indices_on_boundary_days(spark):
    d = dt.date(2001, 1, 1)
    at = dt.datetime(2001, 6, 1)
    # Made-up readings for the test: (day offset, time, value).
    readings = [
        (0, "06:00:00", -1.0), (0, "14:00:00", 3.0),    # frost day, midrange 1: no degree days
        (1, "06:00:00", 0.0), (1, "14:00:00", 0.0),     # exactly 0 is neither frost nor ice
        (2, "06:00:00", -5.0), (2, "14:00:00", -0.5),   # frost and ice day
        (3, "06:00:00", 20.0), (3, "14:00:00", 25.0),   # limits themselves count for nothing; 17.5 above base
        (4, "06:00:00", 20.5), (4, "14:00:00", 31.5),   # tropical night and summer day; 21 above base
        (4, "14:00:00", 31.5),                          # a repeat changes nothing
        (5, "06:00:00", None), (5, "12:00:00", float("nan")),  # no usable value: no day
    ]
    rows = [("7", d + dt.timedelta(days=o), t, v, "G", at) for o, t, v in readings]
    rows.append(("7", dt.date(2002, 3, 1), "12:00:00", 7.0, "G", at))  # next year: midrange 7, 2 above base
    temp = spark.createDataFrame(rows, schemas.READINGS)
    got = sorted(tuple(r) for r in P.station_yearly_climate_indices(temp).collect())
    assert got == [("7", 2001, 5, 2, 1, 1, 1, 38.5), ("7", 2002, 1, 0, 0, 0, 0, 2.0)]


def test_yearly_precip_indices_on_boundary_days(spark):
    d = dt.date(2003, 7, 1)
    at = dt.datetime(2003, 8, 1)
    # Made-up readings for the test: (day offset, time, value in mm).
    readings = [
        (0, "06:00:00", 0.4), (0, "18:00:00", 0.6),     # sums to exactly 1.0: a wet day
        (1, "12:00:00", 0.9),                           # dry day with data
        (2, "06:00:00", 4.1), (2, "18:00:00", 5.9),     # exactly 10.0: wet and heavy
        (2, "18:00:00", 5.9),                           # a repeat counts: 15.9
        (3, "12:00:00", None), (3, "13:00:00", float("nan")),  # no usable value: no day
    ]
    rows = [("3", d + dt.timedelta(days=o), t, v, "G", at) for o, t, v in readings]
    rows.append(("3", dt.date(2004, 1, 5), "12:00:00", 0.0, "G", at))  # a year without a wet day
    precip = spark.createDataFrame(rows, schemas.READINGS)
    got = sorted(tuple(r) for r in P.station_yearly_precip_indices(precip).collect())
    assert got == [("3", 2003, 3, 2, 1, 15.9, 16.9, 8.45), ("3", 2004, 1, 0, 0, 0.0, 0.0, None)]


def test_dry_spells_end_at_wet_and_unreported_days(spark):
    d = dt.date(2005, 4, 1)
    at = dt.datetime(2005, 5, 1)
    # Made-up daily readings for the test: day offset -> values in mm.
    by_day = {
        0: [0.0], 1: [0.2], 2: [0.5, 0.4], 3: [0.0], 4: [0.1],   # five dry days: a spell, total 1.2
        5: [0.5, 0.5],                                           # exactly 1.0 is wet
        6: [0.0], 7: [0.0], 8: [0.0], 9: [0.0],                  # four dry days: too short
        10: [None, float("nan")],                                # no usable value: the run is broken
        11: [0.3], 12: [0.3],
        13: [0.3, 0.3],                                          # a repeat counts: 0.6, still dry
        14: [0.0], 15: [0.0], 16: [0.0], 17: [0.3], 18: [0.3],
        19: [0.3],                                               # nine dry days: a spell, total 2.1
    }
    rows = [("8", d + dt.timedelta(days=o), f"{6 + i:02d}:00:00", v, "G", at)
            for o, values in by_day.items() for i, v in enumerate(values)]
    precip = spark.createDataFrame(rows, schemas.READINGS)
    got = sorted(tuple(r) for r in P.dry_spells(precip).collect())
    assert got == [
        ("8", d, d + dt.timedelta(days=4), 5, 1.2),
        ("8", d + dt.timedelta(days=11), d + dt.timedelta(days=19), 9, 2.1),
    ]


def test_temperature_trend_matches_brute_force(spark):
    rng = random.Random(5)
    at = dt.datetime(2020, 1, 1)
    # Made-up readings for the test: a seasonal cycle plus 0.3 degrees per
    # decade and noise, with some months missing; station "2" has too few months.
    rows = []
    for year in range(1961, 2001):
        for month in range(1, 13):
            if rng.random() < 0.2:
                continue
            for day in (3, 17):
                v = 10 * math.sin(month / 12 * 2 * math.pi) + 0.03 * (year - 1961) + rng.uniform(-1, 1)
                rows.append(("1", dt.date(year, month, day), "12:00:00", round(v, 2), "G", at))
    rows += [("2", dt.date(1970, m, 1), "12:00:00", 5.0, "G", at) for m in range(1, 13)]
    rows.append(("1", dt.date(1999, 5, 5), "12:00:00", float("nan"), "G", at))
    temp = spark.createDataFrame(rows, schemas.READINGS)

    months = {}
    for s, d, _, v, _, _ in rows:
        if s == "1" and v == v:
            months.setdefault((d.year, d.month), []).append(v)
    means = {k: sum(v) / len(v) for k, v in months.items()}
    normals = {}
    for (y, m), mean in means.items():
        if 1961 <= y <= 1990:
            normals.setdefault(m, []).append(mean)
    points = [(y + (m - 0.5) / 12, mean - sum(normals[m]) / len(normals[m]))
              for (y, m), mean in means.items() if m in normals]
    n = len(points)
    mx = sum(x for x, _ in points) / n
    my = sum(y for _, y in points) / n
    slope = sum((x - mx) * (y - my) for x, y in points) / sum((x - mx) ** 2 for x, _ in points)

    got = P.station_temperature_trend(temp).collect()
    assert [r.station_id for r in got] == ["1"]
    assert got[0].n_months == n and (got[0].first_year, got[0].last_year) == (1961, 2000)
    assert got[0].trend_per_decade == pytest.approx(slope * 10, rel=1e-9)


def test_dry_spells_match_brute_force_on_random_days(spark):
    rng = random.Random(17)
    at = dt.datetime(2010, 1, 1)
    base = dt.date(2009, 12, 20)
    # Made-up readings for the test: three stations, gaps, repeats and empty values.
    rows = []
    for station in ("a", "b", "c"):
        for day in range(60):
            if rng.random() < 0.1:
                continue
            for i in range(rng.randint(1, 3)):
                v = 2.5 if rng.random() < 0.08 else rng.choice([0.0, 0.0, 0.1, 0.2, 0.3, 1.0, None])
                rows.append((station, base + dt.timedelta(days=day), f"{6 + i:02d}:00:00", v, "G", at))
    precip = spark.createDataFrame(rows, schemas.READINGS)

    totals = {}
    for s, d, _, v, _, _ in rows:
        if v is not None:
            totals[(s, d)] = totals.get((s, d), Decimal(0)) + Decimal(str(v))
    expected = []
    for s in ("a", "b", "c"):
        dry = sorted(d for (st, d), t in totals.items() if st == s and t < 1)
        run = []
        for d in dry + [None]:
            if run and (d is None or (d - run[-1]).days != 1):
                if len(run) >= 5:
                    expected.append((s, run[0], run[-1], len(run), float(sum(totals[(s, x)] for x in run))))
                run = []
            if d is not None:
                run.append(d)
    got = sorted(tuple(r) for r in P.dry_spells(precip).collect())
    assert expected and got == sorted(expected)
