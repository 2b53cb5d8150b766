"""Long-term statistics on series with known answers.  All readings are made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from klimspark.plans import climate
from klimspark.schemas import READINGS
from klimspark.sources import sinks
from klimspark.operators import components
from klimspark.operators import readings as R

RECEIVED = dt.datetime(2020, 1, 1)


def readings(spark, rows):
    """Readings of (station, date, time, value)."""
    return spark.createDataFrame([(s, d, t, float(v), "G", RECEIVED) for s, d, t, v in rows], READINGS)


@pytest.fixture(scope="module")
def positions(spark):
    rows = [(s, 58.0 + i, 15.0) for i, s in enumerate("abcdef")]
    return spark.createDataFrame(rows, "station_id string, latitude double, longitude double")


def monthly(shifted=None, shift=0.0):
    """Forty years of six stations around one shared climate; one moves in 1985."""
    pick = random.Random(4)
    climate_of = {(y, m): pick.gauss(0, 2) for y in range(1960, 2000) for m in range(1, 13)}
    return [(s, y, m, 5.0, c + pick.gauss(0, 0.3) + (shift if s == shifted and y >= 1985 else 0.0)) for s in "abcdef" for (y, m), c in climate_of.items()]


def test_a_planted_shift_is_found_and_removed(spark, positions):
    rows = spark.createDataFrame(monthly("c", 2.0), "station_id string, year int, month int, mean double, anomaly double")
    breaks = {r.station_id: r for r in climate.station_breaks(rows, positions).collect()}
    assert breaks["c"].break_year == 1985 and abs(breaks["c"].shift - 2.0 * 5 / 6) < 0.2 and breaks["c"].n_years == 40
    assert breaks["c"].statistic == max(b.statistic for b in breaks.values())
    adjusted = climate.homogenized_means(rows, climate.station_breaks(rows, positions)).where("station_id = 'c'")
    assert {r.adjustment for r in adjusted.where("year >= 1985").collect()} == {0.0}
    assert {r.adjustment for r in adjusted.where("year < 1985").collect()} == {breaks["c"].shift}


def test_series_without_a_shift_have_no_significant_break(spark, positions):
    rows = spark.createDataFrame(monthly(), "station_id string, year int, month int, mean double, anomaly double")
    assert climate.station_breaks(rows, positions).where("statistic > 12").count() == 0


def test_trend_ignores_a_few_wild_months(spark):
    rows = [("a", 1990 + i // 12, 1 + i % 12, 0.0, i / 120 + (50.0 if i % 30 == 7 else 0.0)) for i in range(240)]
    rows += [("b", 1990 + i // 12, 1 + i % 12, 0.0, float(i % 2)) for i in range(24)] + [("c", 1990, 1 + i, 0.0, 1.0) for i in range(12)]
    found = {r.station_id: r for r in climate.robust_trends(spark.createDataFrame(rows, "station_id string, year int, month int, mean double, anomaly double")).collect()}
    assert found.keys() == {"a", "b"}
    assert abs(found["a"].slope - 1.0) < 0.05 and found["a"].trend == "warming" and found["b"].trend == "none"


def test_gaps_are_filled_across_blocks_of_days(spark):
    start = dt.date(1970, 1, 30)  # the first block of thirty days ends at midnight
    rows = [("a", start, "22:30:00", 0), ("a", start + dt.timedelta(days=1), "02:30:00", 8), ("a", start + dt.timedelta(days=1), "20:00:00", 1), ("a", start + dt.timedelta(days=1), "24:00:00", 5)]
    found = {(r.obs_date.day, r.obs_hour): (r.value, r.filled) for r in climate.filled_hours(readings(spark, rows + rows[:1])).collect()}
    assert found == {
        (30, 23): (1.0, True), (31, 0): (3.0, True), (31, 1): (5.0, True), (31, 2): (7.0, True),
        (31, 20): (1.0, False), (31, 21): (2.0, True), (31, 22): (3.0, True), (31, 23): (4.0, True), (1, 0): (5.0, False),
    }


def test_stored_summaries_answer_any_period(spark, small_dir):
    temp = R.usable(spark.read.parquet(f"{small_dir}/temperature_readings.parquet"))
    summaries = climate.month_summaries(temp).persist()
    found = climate.period_quantiles(summaries, ((1950, 1999), (1990, 2016))).collect()
    values = {}
    for r in temp.select("station_id", F.year("obs_date").alias("y"), F.month("obs_date").alias("m"), "value").collect():
        for first, last in ((1950, 1999), (1990, 2016)):
            if first <= r.y <= last:
                values.setdefault((f"{first}-{last}", r.station_id, r.m), []).append(r.value)
    assert {(r.period, r.station_id, r.month): r.n for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        ordered = sorted(values[r.period, r.station_id, r.month])
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            places = [i for i, v in enumerate(ordered, 1) if v == value]
            assert places and min(abs(i - -(-q * r.n // 1)) for i in places) <= max(1, 0.01 * r.n)


def test_text_lines_keep_odd_station_numbers(spark, scratch):
    rows = spark.createDataFrame([("a;b", 1.5), ('q"x', 2.0), ("", None), (None, 3.0), (" 7 ", 0.0)], "station_id string, value double")
    sinks.write_text_lines(rows, f"{scratch}/lines", rows.columns, single_file=True)
    assert sorted(map(str, sinks.read_single_file(spark, f"{scratch}/lines", rows.schema, header=False).collect())) == sorted(map(str, rows.collect()))


def test_samples_of_a_partitioned_table(spark, small_dir, scratch):
    temp = spark.read.parquet(f"{small_dir}/temperature_readings.parquet")
    for _ in range(3):
        temp = temp.union(temp)
    temp.withColumn("year", F.year("obs_date")).repartition("year").write.partitionBy("year").parquet(f"{scratch}/by_year")
    stored = spark.read.parquet(f"{scratch}/by_year")
    n = stored.count()
    for seed in (1, 2, 3, 4):
        assert abs(R.sample(stored, 0.01, seed).count() - n * 0.01) <= 5 * (n * 0.0099) ** 0.5


def test_heat_events_equal_a_search_over_all_pairs(spark):
    pick = random.Random(8)
    places = {f"s{i}": (56 + pick.random() * 6, 13 + pick.random() * 6) for i in range(25)}
    start = dt.date(2018, 7, 1)
    rows = [(s, start + dt.timedelta(d), t, pick.choice([20, 22, 24, 25, 26, 29])) for s in places for d in range(40) for t in ("12:00:00", "15:00:00") if pick.random() < 0.3]
    temp = readings(spark, [*rows, *rows[:50], ("s1", start, "13:00:00", float("nan")), ("unknown", start, "12:00:00", 30)])
    located = spark.createDataFrame([(s, *place) for s, place in places.items()], "station_id string, latitude double, longitude double")

    hot = {}
    for s, d, _, value in rows:
        if value > 25:
            hot[d, s] = max(value, hot.get((d, s), 0))

    def near(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, places[x]) for x in (a, b))
        h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        return round(12734 * math.asin(math.sqrt(h)), 3) <= 100

    expected, left = [], set(hot)
    while left:
        event = group = {min(left)}
        while group:
            left -= group
            group = {x for x in left if any(abs((x[0] - y[0]).days) <= 1 and near(x[1], y[1]) for y in group)}
            event = event | group
        dates, stations = {d for d, _ in event}, {s for _, s in event}
        expected.append((*min(event), max(dates), len(dates), len(stations), len(event), float(max(hot[x] for x in event))))
    found = climate.heat_events(temp, located).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 5
    assert climate.heat_events(temp.limit(0), located).collect() == []


def test_groups_of_long_chains(spark):
    links = spark.range(300).where("id % 100 <> 99").selectExpr("id + 1 AS a", "id AS b").union(spark.sql("SELECT 5L, 5L"))
    assert {(r.node, r.root) for r in components.linked_groups(links).collect()} == {(i, i - i % 100) for i in range(300) if i % 100}


def test_revisions_count_late_and_corrected_readings(spark):
    day, early, late = dt.date(2020, 1, 5), dt.datetime(2020, 2, 9, 23, 59), dt.datetime(2020, 2, 10)
    rows = [("a", "01:00:00", 1.0, early), ("a", "01:00:00", 3.0, late), ("a", "02:00:00", 5.0, early), ("a", "03:00:00", 7.0, late), ("a", "04:00:00", 9.0, early), ("a", "04:00:00", None, late)]
    temp = spark.createDataFrame([(s, day, t, v, "G", at) for s, t, v, at in rows * 2], READINGS)
    assert [tuple(r) for r in climate.mean_revisions(temp).collect()] == [("a", 2020, 1, 5.0, 5.0, 3, 3, 3)]
