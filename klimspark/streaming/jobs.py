"""Streaming job entry points (session, folder of tables).

By default the table inside ``data_dir`` is the stream: a single file, or a
folder of files and every file added to it later.  In production, pass ``landing``:
the folder where new Parquet files of readings or feed lines arrive; every
file in it forms the stream.  Each job processes everything available,
stops, and returns its result table; run again with the same ``out_dir``
(which holds the checkpoint) it resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from klimspark.session import work_path
from klimspark.sources import tables as TB
from klimspark.streaming import incremental as I
from klimspark.streaming import ingest as G


def _paths(spark, out_dir, name):
    base = out_dir.rstrip("/") if out_dir else work_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def _source(spark: SparkSession, data_dir: str, table_name: str, landing: str | None) -> tuple[str, str]:
    """(folder, file glob) of the stream.  A table stored as a folder, also a
    partitioned one, is the stream itself; a table in one file is picked out
    of ``data_dir`` by its name."""
    if landing:
        return landing, "*.parquet"
    if TB.is_folder(spark, TB.table_path(data_dir, table_name)):
        return TB.table_path(data_dir, table_name), "*.parquet"
    return data_dir, f"{table_name}.parquet"


def _maintained(spark, data_dir, table_name, aggregate, keys, out_dir, name, landing=None) -> DataFrame:
    stream = I.read_arrivals(spark, *_source(spark, data_dir, table_name, landing))
    table_path, checkpoint = _paths(spark, out_dir, name)
    return I.maintain(stream, aggregate, keys, table_path, checkpoint)


def stream_monthly_warm_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 landing: str | None = None):
    """Readings above 10 degrees per month, 1950-2014, maintained as readings arrive."""
    return _maintained(spark, data_dir, TB.TEMPERATURE, I.warm_month_counts, I.MONTH_KEYS, out_dir,
                       "stream_monthly_warm_readings", landing)


def stream_monthly_warm_stations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 landing: str | None = None):
    """Distinct warm stations per month, 1950-2014, maintained as readings arrive."""
    return _maintained(spark, data_dir, TB.TEMPERATURE, I.warm_month_stations, I.MONTH_KEYS, out_dir,
                       "stream_monthly_warm_stations", landing)


def stream_station_daily_extremes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  landing: str | None = None):
    """Daily lowest and highest temperature per station, late readings included."""
    return _maintained(spark, data_dir, TB.TEMPERATURE, I.daily_extremes, I.DAY_KEYS, out_dir,
                       "stream_station_daily_extremes", landing)


def stream_station_daily_precip_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                       landing: str | None = None):
    """Daily precipitation total per station, late readings included."""
    return _maintained(spark, data_dir, TB.PRECIPITATION, I.daily_totals, I.DAY_KEYS, out_dir,
                       "stream_station_daily_precip_totals", landing)


def stream_warm_spells(spark: SparkSession, data_dir: str, out_dir: str | None = None, landing: str | None = None):
    """Warm spells per station, those still running included.  Each day's
    highest temperature is kept as readings arrive, so a late reading can
    start, lengthen or join spells."""
    days = _maintained(spark, data_dir, TB.TEMPERATURE, I.daily_extremes, I.DAY_KEYS, out_dir, "stream_warm_spells", landing)
    return I.spells_so_far(days)


def stream_latest_conditions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             landings: tuple[str | None, str | None] = (None, None)):
    """The latest temperature and precipitation reading of every station, each from its own stream."""
    base = out_dir.rstrip("/") if out_dir else work_path(spark, "stream_latest_conditions")
    found = []
    for table, landing, (prefix, value) in zip((TB.TEMPERATURE, TB.PRECIPITATION), landings, (("temp", "temperature"), ("precip", "precipitation"))):
        latest = _maintained(spark, data_dir, table, I.latest_readings, ["station_id"], f"{base}/{prefix}", prefix, landing)
        found.append(latest.withColumnsRenamed({"obs_date": f"{prefix}_date", "obs_time": f"{prefix}_time", "value": value}))
    return found[0].join(found[1], "station_id", "full")


def merge_late_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None, landing: str | None = None):
    """Merge arriving readings into a table keyed by station, date and time in
    which the latest delivery wins.  With the same ``out_dir``, the next run
    merges only files that are new, whatever their delivery times."""
    stream = I.read_arrivals(spark, *_source(spark, data_dir, TB.TEMPERATURE, landing))
    return I.merge_deliveries(stream, *_paths(spark, out_dir, "keyed_readings"))


def stream_ingest_reading_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                landing: str | None = None):
    """Feed lines parsed as a stream into one typed table per reading feed,
    malformed reading lines quarantined; returns both tables with their feed."""
    base = out_dir.rstrip("/") if out_dir else work_path(spark, "stream_ingest_reading_lines")
    stream = G.read_feed_arrivals(spark, *_source(spark, data_dir, TB.FEED_LINES, landing))
    G.run_ingest(stream, f"{base}/tables", f"{base}/checkpoint")
    return G.ingested(spark, f"{base}/tables")
