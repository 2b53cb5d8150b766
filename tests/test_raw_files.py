"""Raw ``;``-separated files are read with the feed-line rules."""

import datetime as dt

import pytest

from klimspark.operators import aggregates as A
from klimspark.plans import jobs
from klimspark.sources import raw, sinks


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_raw_readings_and_quarantine(spark, scratch):
    # Made-up raw file content for the test, with malformed lines.
    _write(f"{scratch}/t.csv", "101;2013-06-02;06:00:00;10.0;G\n101;2013-06-02;9:00;13.0;G\n102;2013-06-03;24:00:00;;\r\n")
    readings, quarantine = raw.read_readings(spark, f"{scratch}/t.csv")
    got = [tuple(r) for r in readings.orderBy("station_id").collect()]
    assert got == [("101", dt.date(2013, 6, 2), "06:00:00", 21600, 10.0, "G"),
                   ("102", dt.date(2013, 6, 3), "24:00:00", 86400, None, None)]
    assert [r.reason for r in quarantine.collect()] == ["bad time"]
    with pytest.raises(ValueError):
        raw.read_readings(spark, f"{scratch}/t.csv", strict=True)


def test_raw_stations_and_ids(spark, scratch):
    _write(f"{scratch}/s.csv", "101;Centre;2.0;58.4274;14.826\n102;Öster;2.0;58.4274;15.826;ignored\n\n101;Centre;2.0;58.4274;14.826\n")
    stations, quarantine = raw.read_stations(spark, f"{scratch}/s.csv")
    assert stations.count() == 3 and quarantine.count() == 1
    ids = sorted(r.station_id for r in raw.read_station_ids(spark, f"{scratch}/s.csv").collect())
    assert ids == ["101", "102"]


def test_reports_from_raw_files(spark, scratch):
    # Made-up raw file content for the test, with a malformed line.
    _write(f"{scratch}/t.csv", "101;2013-06-02;06:00:00;10.1;G\n102;2013-06-02;06:00:00;13.0;G\n102;2013-07-03;06:00:00;x;G\n")
    _write(f"{scratch}/s.csv", "101;Centre;2.0;58.4274;14.826;1950-01-01 00:00:00;;2.0\n")
    raw.load_tables(spark, f"{scratch}/data", temperature_readings=f"{scratch}/t.csv", stations=f"{scratch}/s.csv")
    assert [tuple(r) for r in jobs.monthly_warm_readings(spark, f"{scratch}/data").collect()] == [(2013, 6, 2)]
    assert [r.station_id for r in jobs.station_distances(spark, f"{scratch}/data").collect()] == ["101"]
    assert spark.read.parquet(f"{scratch}/data/temperature_readings_quarantine.parquet").count() == 1
    with pytest.raises(ValueError):
        raw.load_tables(spark, f"{scratch}/data", feed_lines=f"{scratch}/t.csv")


def test_weighted_mean_and_csv_writer(spark, scratch):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 3.0, 3.0), ("b", 5.0, 0.0)], "k string, v double, w double")
    got = {r.k: r.mean for r in A.weighted_mean(df, "v", "w", ["k"]).collect()}
    assert got == {"a": 2.5, "b": None}
    path = sinks.write_csv(df, f"{scratch}/csv")
    assert spark.read.option("header", True).csv(path).count() == 3
