"""Streaming reports survive restarts and replays and end at the batch answer."""

import datetime as dt

from pyspark.sql import functions as F

from klimspark import schemas
from klimspark.plans import reports as P
from klimspark.streaming import incremental as I
from klimspark.streaming import ingest as G
from klimspark.streaming import jobs as SJ
from klimspark.streaming.batches import latest_rows, write_batch

T0 = dt.datetime(2020, 1, 1)


def _readings(spark, rows):
    return spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), t, v, "G", T0 + dt.timedelta(hours=i)) for i, (s, d, t, v) in enumerate(rows)],
        schemas.READINGS,
    )


# Three arrival files; the last holds a reading 20 years late and a repeat.
BATCHES = [
    [("1", "1990-07-01", "12:00:00", 20.0), ("2", "1990-07-01", "12:00:00", 9.0), ("1", "1990-07-02", "12:00:00", None)],
    [("2", "1990-07-03", "12:00:00", 15.0), ("1", "1990-08-01", "06:00:00", 11.0), ("3", "1990-07-05", "06:00:00", float("nan"))],
    [("3", "1970-07-01", "12:00:00", 12.0), ("2", "1990-07-03", "12:00:00", 15.0), ("1", "1990-07-01", "18:00:00", -2.0)],
]


def _land(spark, folder, i):
    _readings(spark, BATCHES[i]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival={i}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_resumes_without_loss_or_double_counting(spark, scratch):
    landing = f"{scratch}/landing"
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    _land(spark, landing, 0)
    I.maintain(I.read_arrivals(spark, landing, max_files_per_trigger=1), I.warm_month_counts, I.MONTH_KEYS,
               table, checkpoint)
    for i in (1, 2):  # the job stops; more files arrive; it restarts on the same checkpoint
        _land(spark, landing, i)
        result = I.maintain(I.read_arrivals(spark, landing, max_files_per_trigger=1), I.warm_month_counts,
                            I.MONTH_KEYS, table, checkpoint)
    everything = _readings(spark, [r for b in BATCHES for r in b])
    expected = P.monthly_warm_readings(everything)
    assert _rows(result) == _rows(expected) == [(1970, 7, 1), (1990, 7, 3), (1990, 8, 1)]


def test_streamed_extremes_and_stations_match_batch(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(3):
        _land(spark, landing, i)
    everything = _readings(spark, [r for b in BATCHES for r in b])
    extremes = I.maintain(I.read_arrivals(spark, landing, max_files_per_trigger=1), I.daily_extremes,
                          I.DAY_KEYS, f"{scratch}/t1", f"{scratch}/c1")
    assert _rows(extremes) == _rows(P.station_daily_extremes(everything))
    stations = I.maintain(I.read_arrivals(spark, landing, max_files_per_trigger=1), I.warm_month_stations,
                          I.MONTH_KEYS, f"{scratch}/t2", f"{scratch}/c2")
    assert _rows(stations) == _rows(P.monthly_warm_stations(everything))
    totals = I.maintain(I.read_arrivals(spark, landing, max_files_per_trigger=1), I.daily_totals,
                        I.DAY_KEYS, f"{scratch}/t3", f"{scratch}/c3")
    assert _rows(totals) == _rows(P.station_daily_precip_totals(everything))


def test_replayed_batch_changes_nothing(spark, scratch):
    months = spark.createDataFrame([(1990, 7, 2)], "year int, month int, n long")
    later = spark.createDataFrame([(1990, 7, 3), (1990, 8, 1)], months.schema)
    for rows, batch in ((months, 0), (later, 1), (later, 1)):
        write_batch(rows, batch, f"{scratch}/table")
    assert _rows(latest_rows(spark, f"{scratch}/table", ["year", "month"], months.schema)) == [(1990, 7, 3), (1990, 8, 1)]


def test_merge_counts_new_files_with_old_delivery_times(spark, scratch):
    rows = [("1", dt.date(2000, 1, 1), t, v, "G", received) for t, v, received in (
        ("06:00:00", 1.0, T0), ("06:00:00", 2.0, T0 + dt.timedelta(days=1)), ("12:00:00", 3.0, T0), ("18:00:00", 4.0, T0 - dt.timedelta(days=900)), ("06:00:00", 9.0, T0),
    )]
    for i, part in enumerate((rows[:2], rows[2:], rows[:1])):  # the last delivery comes again
        spark.createDataFrame(part, schemas.READINGS).coalesce(1).write.parquet(f"{scratch}/landing/arrival={i}")
        merged = SJ.merge_late_readings(spark, "/unused", out_dir=f"{scratch}/out", landing=f"{scratch}/landing")
    assert sorted((r.obs_time, r.value) for r in merged.collect()) == [("06:00:00", 2.0), ("12:00:00", 3.0), ("18:00:00", 4.0)]


def test_a_late_reading_joins_two_spells(spark, scratch):
    day = lambda i: f"2000-07-{i:02d}"
    arrivals = [[("1", day(i), "12:00:00", 20.0 + i) for i in (1, 2, 3, 5, 6, 7)], [("1", day(4), "12:00:00", 25.0)], [("1", day(9), "12:00:00", 3.0)]]
    found = []
    for i, rows in enumerate(arrivals):
        _readings(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing/arrival={i}")
        spells = SJ.stream_warm_spells(spark, "/unused", out_dir=f"{scratch}/out", landing=f"{scratch}/landing")
        found.append([(r.start_date.day, r.end_date.day, r.peak, r.ongoing) for r in spells.orderBy("start_date").collect()])
    assert found == [[(1, 3, 23.0, False), (5, 7, 27.0, True)], [(1, 7, 27.0, True)], [(1, 7, 27.0, False)]]


def test_ingest_stream_restarts_exactly_once(spark, scratch):
    landing, out, checkpoint = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/cp"
    # Made-up feed lines for the test, good and malformed.
    lines = [
        (1, schemas.TEMPERATURE_FEED, "5;2000-01-01;12:00:00;1.5;G"),
        (2, schemas.PRECIPITATION_FEED, "5;2000-01-01;06:00:00;0,5;G"),
        (3, schemas.STATIONS_FEED, "5;Name;1.0;58.0;15.0"),
        (4, schemas.PRECIPITATION_FEED, "5;2000-01-01;24:00:00;;\r"),
        (5, schemas.TEMPERATURE_FEED, "#junk"),
    ]
    frame = spark.createDataFrame(lines, schemas.FEED_LINES)
    frame.where(F.col("line_id") <= 2).coalesce(1).write.parquet(f"{landing}/a=1")
    G.run_ingest(G.read_feed_arrivals(spark, landing), out, checkpoint)
    frame.where(F.col("line_id") > 2).coalesce(1).write.parquet(f"{landing}/a=2")
    G.run_ingest(G.read_feed_arrivals(spark, landing), out, checkpoint)
    got = _rows(G.ingested(spark, out))
    assert got == [
        (1, schemas.TEMPERATURE_FEED, "5", dt.date(2000, 1, 1), 43200, 1.5, "G"),
        (4, schemas.PRECIPITATION_FEED, "5", dt.date(2000, 1, 1), 86400, None, None),
    ]
    quarantined = sorted(r.line_id for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert quarantined == [2, 5]


def test_stream_job_reads_a_landing_folder(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(3):
        _land(spark, landing, i)
    got = SJ.stream_monthly_warm_readings(spark, "/unused", out_dir=f"{scratch}/out", landing=landing)
    everything = _readings(spark, [r for b in BATCHES for r in b])
    assert _rows(got) == _rows(P.monthly_warm_readings(everything))
