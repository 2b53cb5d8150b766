"""Parsing of raw ``;``-separated feed lines into typed rows.

Reading lines carry five fields: station, ``yyyy-MM-dd`` date, ``HH:mm:ss``
time, value and quality.  Station lines carry at least five: number, name,
height, latitude, longitude; later fields are ignored.  Lines arrive dirty
(comma decimals, ``NaN``, impossible dates, padding, headers, junk), so every
rule is a Spark expression and each malformed line gets a reason instead of
failing the job.  The same expressions serve batch and streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A plain decimal number with '.' as the decimal mark.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _fields(line: Column) -> Column:
    """Drop one trailing carriage return, split on ';', trim each field."""
    body = F.regexp_replace(line, r"\r\z", "")
    return F.transform(F.split(body, ";"), lambda x: F.trim(x))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _optional_decimal(text: Column) -> tuple[Column, Column]:
    """(value, ok): empty text is a null value; anything else must be a plain decimal."""
    empty = text.isNull() | (text == "")
    ok = empty | text.rlike(DECIMAL_PATTERN)
    value = F.when(~empty & ok, text.try_cast("double"))
    return value, ok


def parse_reading_lines(lines: DataFrame) -> DataFrame:
    """Parse reading lines (``line_id``, ``line``) into typed columns plus a
    ``reason`` that is null for a valid line and names the first broken rule
    otherwise.  A ``feed`` column is carried along."""
    f = _fields(F.col("line"))
    station, date_txt, time_txt, value_txt, quality_txt = (_field(f, i) for i in range(5))
    date = F.when(date_txt.rlike(DATE_PATTERN), F.try_to_date(date_txt, "yyyy-MM-dd"))
    hh = F.substring(time_txt, 1, 2).try_cast("int")
    mm = F.substring(time_txt, 4, 2).try_cast("int")
    ss = F.substring(time_txt, 7, 2).try_cast("int")
    time_ok = time_txt.rlike(TIME_PATTERN) & (
        ((hh <= 23) & (mm <= 59) & (ss <= 59)) | ((hh == 24) & (mm == 0) & (ss == 0))
    )
    value, value_ok = _optional_decimal(value_txt)
    reason = (
        F.when(F.size(f) < 5, F.lit("too few fields"))
        .when(station == "", F.lit("empty station"))
        .when(date.isNull(), F.lit("bad date"))
        .when(~time_ok, F.lit("bad time"))
        .when(~value_ok, F.lit("bad value"))
    )
    return lines.select(
        *[c for c in ("line_id", "feed", "line") if c in lines.columns],
        station.alias("station_id"),
        date.alias("obs_date"),
        F.when(time_ok, hh * 3600 + mm * 60 + ss).cast("int").alias("obs_second"),
        value.alias("value"),
        F.when(quality_txt != "", quality_txt).alias("quality"),
        reason.alias("reason"),
    )


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Parse station lines into typed columns plus a ``reason`` (null when valid)."""
    f = _fields(F.col("line"))
    height, height_ok = _optional_decimal(_field(f, 2))
    lat, lat_ok = _optional_decimal(_field(f, 3))
    lon, lon_ok = _optional_decimal(_field(f, 4))
    reason = (
        F.when(F.size(f) < 5, F.lit("too few fields"))
        .when(_field(f, 0) == "", F.lit("empty station"))
        .when(~height_ok, F.lit("bad height"))
        .when(~lat_ok, F.lit("bad latitude"))
        .when(~lon_ok, F.lit("bad longitude"))
    )
    return lines.select(
        "line_id",
        "line",
        _field(f, 0).alias("station_id"),
        _field(f, 1).alias("name"),
        height.alias("height"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        reason.alias("reason"),
    )


READING_OUTPUT = ["line_id", "station_id", "obs_date", "obs_second", "value", "quality"]
STATION_OUTPUT = ["line_id", "station_id", "name", "height", "latitude", "longitude"]


def split_valid(parsed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``columns``, quarantined lines with line_id, line, reason)."""
    valid = parsed.where(F.col("reason").isNull()).select(*columns)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return valid, quarantine


def feed_of(lines: DataFrame, feed: str) -> DataFrame:
    return lines.where(F.col("feed") == feed).select("line_id", "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a headerless text file, numbered in file order.

    Line numbers come from ``monotonically_increasing_id``: unique and
    increasing within the read, which is what the quarantine needs.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
