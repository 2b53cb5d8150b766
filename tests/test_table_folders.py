"""Tables stored as folders, and jobs that run more than once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from klimspark import schemas
from klimspark.operators import readings as R
from klimspark.operators import stations as S
from klimspark.plans import jobs
from klimspark.sources import feed as FEED
from klimspark.sources import sinks
from klimspark.sources import tables as TB
from klimspark.streaming import jobs as stream_jobs


@pytest.mark.parametrize("by", [None, "year"])
def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch, by):
    for name in (TB.TEMPERATURE, TB.PRECIPITATION):
        rows = TB.load(spark, small_dir, name)
        if by:  # a few partitions of obs_date
            rows = rows.withColumn("obs_date", F.make_date(F.year("obs_date"), F.lit(7), F.lit(1))).where("year(obs_date) % 20 = 0")
        writer = rows.repartition(3).write
        (writer.partitionBy("obs_date") if by else writer).parquet(f"{scratch}/{name}.parquet")
    expected = {tuple(r) for r in jobs.monthly_warm_readings(spark, scratch).select("year", "month", "n").collect()}
    found = stream_jobs.stream_monthly_warm_readings(spark, scratch).select("year", "month", "n").collect()
    assert expected and {tuple(r) for r in found} == expected
    days = stream_jobs.stream_station_daily_precip_totals(spark, scratch)
    assert days.count() == jobs.station_daily_precip_totals(spark, scratch).count() > 0


def test_a_far_target_gets_its_nearest_stations(spark):
    places = spark.createDataFrame([(str(i), 60.0 + i, 15.0) for i in range(7)], "station_id string, latitude double, longitude double")
    targets = spark.createDataFrame([(1, 40.0, 15.0)], "target_id bigint, latitude double, longitude double")
    found = S.nearest_stations(targets, places).orderBy("rank").collect()
    assert [r.station_id for r in found] == ["0", "1", "2", "3", "4"]


def test_saved_reports_keep_text_exactly(spark, scratch):
    rows = [(" 1", 1), ("2 ", 2), ("", 3), (None, 4)]
    df = spark.createDataFrame(rows, "station_id string, n int")
    sinks.write_single_file(df, f"{scratch}/r", ["n"])
    assert [tuple(r) for r in sinks.read_single_file(spark, f"{scratch}/r", df.schema).collect()] == rows


def test_a_sample_does_not_depend_on_file_splits(spark, small_dir):
    def rows():
        return sorted(map(str, R.sample(TB.temperature(spark, small_dir), 0.05).collect()))

    before = rows()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        assert rows() == before and before
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_a_second_carriage_return_is_malformed(spark):
    lines = spark.createDataFrame([(1, "1;2000-01-01;06:00:00;15.2;G\r"), (2, "1;2000-01-01;06:00:00;15.2\r\r")], "line_id bigint, line string")
    reasons = {r.line_id: r.reason for r in FEED.parse_reading_lines(lines).collect()}
    assert reasons[1] is None and reasons[2] is not None
