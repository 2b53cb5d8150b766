"""Incrementally maintained reports over arriving readings.

Readings arrive as Parquet files in a landing folder.  Each report is a
streaming aggregate in update mode: Spark keeps the per-key state in the
checkpoint (RocksDB state store unless the session chose another), emits
the keys each micro-batch changed, and a ``foreachBatch`` sink writes them as a
batch of the result table (``streaming.batches``).  There is no watermark: a reading however late
updates its own month or day, as the reports require.  A restart with the
same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from klimspark import schemas
from klimspark.functions import columns as C
from klimspark.operators import quality as Q
from klimspark.operators import readings as R
from klimspark.plans import reports as P
from klimspark.streaming.batches import latest_rows, read_batches, write_batch

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def read_arrivals(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings arriving as Parquet files in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(schemas.READINGS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_STORE_CONF, None) or spark.conf.get(STATE_STORE_CONF) == _DEFAULT_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


_DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def into_table(result: DataFrame, table_path: str, checkpoint: str, mode: str = "update") -> DataStreamWriter:
    """A writer that saves every micro-batch of a streaming result.

    Start it with a trigger: ``availableNow`` processes what has arrived and
    stops, any other keeps the table current until the query is stopped.
    """
    _use_rocksdb(result.sparkSession)
    writer = result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda rows, batch_id: write_batch(rows, batch_id, table_path))


def maintain(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], keys: list[str],
             table_path: str, checkpoint: str) -> DataFrame:
    """Bring a report up to date with everything that has arrived, and return it."""
    result = aggregate(stream)
    into_table(result, table_path, checkpoint).trigger(availableNow=True).start().awaitTermination()
    return latest_rows(stream.sparkSession, table_path, keys, result.schema)


def merge_deliveries(stream: DataFrame, table_path: str, checkpoint: str) -> DataFrame:
    """Merge newly arrived files into a table in which the latest delivery of an observation wins.

    A batch keeps the winner of each of its observations.  Which delivery
    wins depends on the rows alone, so neither the batches nor their order matter.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    writer.foreachBatch(lambda rows, batch_id: write_batch(Q.latest_per_key(rows), batch_id, table_path)).start().awaitTermination()
    return Q.latest_per_key(read_batches(spark, table_path, schemas.READINGS).drop("batch_id"))


# ------------------------------------------------------------ aggregates

def warm_month_counts(stream: DataFrame, threshold: float = P.WARM_THRESHOLD, years=P.EXTREME_YEARS) -> DataFrame:
    warm = R.above(R.between_years(stream, *years), threshold)
    return warm.groupBy(F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count("*").alias("n")
    )


def warm_month_stations(stream: DataFrame, threshold: float = P.WARM_THRESHOLD, years=P.EXTREME_YEARS) -> DataFrame:
    """Distinct warm stations per month: a streaming de-duplication of
    (year, month, station) followed by a count, both held as state."""
    warm = R.above(R.between_years(stream, *years), threshold)
    firsts = warm.select(
        F.year("obs_date").alias("year"), F.month("obs_date").alias("month"), "station_id"
    ).dropDuplicates(["year", "month", "station_id"])
    return firsts.groupBy("year", "month").agg(F.count("*").alias("n"))


def daily_extremes(stream: DataFrame) -> DataFrame:
    return R.usable(stream).groupBy("station_id", "obs_date").agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )


def daily_totals(stream: DataFrame) -> DataFrame:
    """Exact daily totals: the state holds a decimal sum, the output a double."""
    return (
        R.usable(stream)
        .groupBy("station_id", "obs_date")
        .agg(F.sum(C.exact("value")).alias("_total"))
        .select("station_id", "obs_date", F.col("_total").cast("double").alias("total"))
    )


MONTH_KEYS = ["year", "month"]
DAY_KEYS = ["station_id", "obs_date"]


def latest_readings(stream: DataFrame) -> DataFrame:
    """Each station's reading for the latest date and time; of re-sent ones, the latest delivery."""
    last = F.max(F.struct("obs_date", "obs_time", "received_at", "value")).alias("last")
    return R.usable(stream).groupBy("station_id").agg(last).select("station_id", "last.obs_date", "last.obs_time", "last.value")


def spells_so_far(days: DataFrame, threshold: float = P.SPELL_THRESHOLD, min_days: int = P.SPELL_MIN_DAYS) -> DataFrame:
    """Warm spells in a table of daily extremes, and whether each may still go on."""
    spells = P.warm_spells(days.select("station_id", "obs_date", F.col("max_value").alias("value")), threshold, min_days)
    last = days.groupBy("station_id").agg(F.max("obs_date").alias("last_date"))
    return spells.join(last, "station_id").select(
        "station_id", "start_date", "end_date", F.col("days").alias("n_days"), F.col("peak_value").alias("peak"),
        (F.col("last_date") == F.col("end_date")).alias("ongoing"),
    )
