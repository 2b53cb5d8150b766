"""Result tables that a stream keeps current.

Every micro-batch writes the rows it changed under ``batch_id=<n>``.  The
stream's checkpoint knows which files and batches are done; a batch that is
replayed after a failure replaces its own partition, so nothing counts twice.
Reading the table takes the latest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from klimspark.sources.tables import read_or_empty


def write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write the rows of one micro-batch, in place of an earlier try."""
    numbered = rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that batches have written, with their ``batch_id``."""
    return read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The row that the last batch wrote for each key."""
    values = [c for c in schema.fieldNames() if c not in keys]
    last = F.max_by(F.struct(*values), "batch_id").alias("_last")
    return read_batches(spark, path, schema).groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])
