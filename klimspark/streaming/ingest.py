"""Streaming ingest of raw feed lines.

Feed lines arrive as Parquet files of (line_id, feed, line).  Every
micro-batch is parsed with the batch parser (``sources.feed``); valid
temperature and precipitation rows are appended to one typed table per
feed, malformed reading lines to a quarantine with their reason, and station
lines are ignored.  Each output is written under ``batch_id=<n>`` with a
dynamic partition overwrite, so a batch replayed after a restart replaces
its own output instead of adding to it; the checkpoint records which
batches are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from klimspark import schemas
from klimspark.sources import feed as FEED
from klimspark.sources.tables import read_or_empty

READING_FEEDS = {schemas.TEMPERATURE_FEED: "temperature", schemas.PRECIPITATION_FEED: "precipitation"}


def read_feed_arrivals(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.FEED_LINES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def ingest_batch(lines: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse one micro-batch of feed lines and write its three outputs."""
    readings = lines.where(F.col("feed").isin(*READING_FEEDS))
    parsed = FEED.parse_reading_lines(readings).persist()
    try:
        for feed, name in READING_FEEDS.items():
            mine = parsed.where(F.col("feed") == feed)
            _write(mine.where(F.col("reason").isNull()).select(*FEED.READING_OUTPUT), f"{out_dir}/{name}", batch_id)
        bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "feed", "line", "reason")
        _write(bad, f"{out_dir}/quarantine", batch_id)
    finally:
        parsed.unpersist()


def run_ingest(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True):
    writer = (
        stream.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, out_dir))
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Union of the typed reading tables with the feed they came from."""
    parts = []
    for feed, name in READING_FEEDS.items():
        df = read_or_empty(spark, f"{out_dir}/{name}", schemas.PARSED_READINGS)
        parts.append(df.select("line_id", F.lit(feed).alias("feed"), *FEED.READING_OUTPUT[1:]))
    return parts[0].unionByName(parts[1])
