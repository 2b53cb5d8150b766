"""Readers for the network's raw headerless ``;``-separated files.

Readings files have five fields (station, date, time, value, quality);
station files at least five (number, name, height, latitude, longitude), and
any later field is ignored; a region's list holds station lines of which only
the number is used.  Files are read as text and parsed with the feed-line
rules (``sources.feed``), so a malformed line is set aside with its reason
instead of failing the job (``strict=True`` raises on the first one instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klimspark import schemas
from klimspark.sources import feed as FEED
from klimspark.sources import tables as TB


def _checked(valid: DataFrame, quarantine: DataFrame, strict: bool) -> tuple[DataFrame, DataFrame]:
    if strict:
        bad = quarantine.select("line_id", "reason").limit(1).collect()
        if bad:
            raise ValueError(f"malformed line {bad[0].line_id}: {bad[0].reason}")
    return valid, quarantine


def read_readings(spark: SparkSession, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) from a raw temperature or precipitation file.

    Readings carry station_id, obs_date, obs_time (normalised ``HH:mm:ss``),
    obs_second, value and quality.
    """
    parsed = FEED.parse_reading_lines(FEED.read_text_lines(spark, path))
    valid, quarantine = FEED.split_valid(parsed, FEED.READING_OUTPUT)
    valid = valid.select(
        "station_id", "obs_date",
        F.format_string("%02d:%02d:%02d", (F.col("obs_second") / 3600).cast("int"),
                        (F.col("obs_second") % 3600 / 60).cast("int"), (F.col("obs_second") % 60)).alias("obs_time"),
        "obs_second", "value", "quality",
    )
    return _checked(valid, quarantine, strict)


def read_stations(spark: SparkSession, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(stations, quarantine) from a raw station file; fields after the fifth are ignored."""
    parsed = FEED.parse_station_lines(FEED.read_text_lines(spark, path))
    valid, quarantine = FEED.split_valid(parsed, FEED.STATION_OUTPUT)
    return _checked(valid.drop("line_id"), quarantine, strict)


def load_tables(spark: SparkSession, data_dir: str, received_at: str | None = None, **files: str) -> None:
    """Write raw files as the tables that the reports read.

    ``files`` maps table names (``temperature_readings``,
    ``precipitation_readings``, ``stations``, ``regional_stations``) to raw
    files.  Each table is new under ``data_dir``, and its malformed lines lie
    in ``<data_dir>/<table>_quarantine.parquet``.  Raw readings carry no
    delivery time: ``received_at``, or else the time of loading, stands for it.
    """
    delivered = F.lit(received_at).cast("timestamp") if received_at else F.current_timestamp()
    for name, path in files.items():
        if name in (TB.TEMPERATURE, TB.PRECIPITATION):
            rows, quarantine = read_readings(spark, path)
            rows = rows.withColumn("received_at", delivered).select(*schemas.READING_COLUMNS)
        elif name in (TB.STATIONS, TB.REGIONAL_STATIONS):
            rows, quarantine = read_stations(spark, path)
        else:
            raise ValueError(f"no table {name!r} is loaded from raw files")
        rows.write.parquet(TB.table_path(data_dir, name))
        quarantine.write.parquet(TB.table_path(data_dir, f"{name}_quarantine"))


def read_station_ids(spark: SparkSession, path: str) -> DataFrame:
    """Distinct station numbers of a region's raw list (first field of each
    non-empty line)."""
    lines = spark.read.text(path)
    first = F.trim(F.split_part(F.regexp_replace("value", r"\r\z", ""), F.lit(";"), F.lit(1)))
    return lines.select(first.alias("station_id")).where(F.col("station_id") != "").distinct()
