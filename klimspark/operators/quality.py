"""Data-quality operators: de-duplication, duplicate keys, station checks and
the choice among re-sent readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klimspark import schemas
from klimspark.functions import columns as C

OBSERVATION_KEY = ["station_id", "obs_date", "obs_time"]


def deduplicate(readings: DataFrame) -> DataFrame:
    """One row per distinct full row.  Spark groups nulls together and
    normalises NaN, so two nulls or two NaN values count as equal.  Repeats
    collapse in the map-side partial aggregate before any shuffle."""
    return readings.dropDuplicates()


def duplicate_keys(readings: DataFrame, keys: list[str] = OBSERVATION_KEY) -> DataFrame:
    """Observation keys held by two or more rows, with the number of rows, of
    distinct values (null and NaN each count as one value) and the first and
    last delivery time."""
    return (
        readings.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            (F.count_distinct("value") + F.max(F.col("value").isNull().cast("long"))).alias("n_values"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n_rows") >= 2)
    )


def validate_stations(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejects).  A station number whose rows are all identical is
    kept once; one whose rows differ in any column is rejected with its row
    count and number of distinct variants."""
    variants = stations.dropDuplicates()
    per_station = variants.groupBy("station_id").agg(F.count("*").alias("n_variants"))
    rows = stations.groupBy("station_id").agg(F.count("*").alias("n_rows"))
    valid = variants.join(per_station.where(F.col("n_variants") == 1), "station_id", "left_semi")
    rejects = per_station.where(F.col("n_variants") > 1).join(rows, "station_id").select(
        "station_id", "n_rows", "n_variants"
    )
    return valid.select(*schemas.STATION_COLUMNS), rejects


def delivery_order() -> Column:
    """Order of precedence between rows of one observation key: the latest
    ``received_at`` wins; then the highest value, null lowest and NaN highest
    (Spark orders NaN above every number); then the quality flag."""
    return F.struct(
        F.col("received_at"),
        F.col("value").isNotNull(),
        F.col("value"),
        F.col("quality").isNotNull(),
        F.col("quality"),
    )


def latest_per_key(readings: DataFrame, keys: list[str] = OBSERVATION_KEY) -> DataFrame:
    """The winning row of every observation key.  ``max_by`` merges partially
    on the map side (by sorting, as it keeps text), so many re-sent copies of
    one key never meet in one task before being reduced."""
    cols = [c for c in readings.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), delivery_order()).alias("_w")
    return readings.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def reading_quality_summary(readings: DataFrame) -> DataFrame:
    """Monthly row counts by quality flag and of missing values."""
    q = F.col("quality")
    return (
        readings.groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(q == "G").alias("n_checked"),
            F.count_if(q == "Y").alias("n_suspect"),
            F.count_if(q.isNull() | ~q.isin("G", "Y")).alias("n_other_quality"),
            F.count_if(~C.is_usable("value")).alias("n_missing"),
        )
    )
