"""Writers for reports and tables.

Reports are small aggregates, so an ordered report is gathered into one
partition and sorted there, which also fixes the order of rows in its file.
Text is written exactly: spaces stay, and null and empty text differ.  Large tables are written partitioned and in
parallel.  Every writer overwrites its target so a rerun leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": '""'}


def _one_partition(df: DataFrame, order: list[Column | str] | None) -> DataFrame:
    out = df.repartition(1)
    return out.sortWithinPartitions(*order) if order else out


def write_single_file(df: DataFrame, path: str, order: list[Column | str] | None = None,
                      fmt: str = "csv", sep: str = ";", header: bool = True) -> str:
    """Write a report as one ordered delimited file (one part file)."""
    writer = _one_partition(df, order).write.mode("overwrite")
    if fmt == "csv":
        writer.option("sep", sep).option("header", header).option("nullValue", "").options(**_EXACT).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_single_file(spark: SparkSession, path: str, schema, sep: str = ";", header: bool = True) -> DataFrame:
    """Read back a report written by ``write_single_file`` with its schema.
    An empty field is null and a quoted empty field is empty text."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).options(emptyValue="", nullValue="\0").csv(path)


def format_lines(df: DataFrame, columns: list[str], sep: str = ";") -> DataFrame:
    """One delimited text line per row.

    A null is an empty field.  Text is quoted if it is empty or holds the separator,
    a quote or a line end, as ``read_single_file`` expects.
    """
    options = {"sep": sep, "nullValue": "", **{k: str(v) for k, v in _EXACT.items()}}
    return df.select(F.to_csv(F.struct(*columns), options).alias("value"))


def write_text_lines(df: DataFrame, path: str, columns: list[str], sep: str = ";",
                     order: list[Column | str] | None = None, single_file: bool = False) -> str:
    """Write one delimited text line per row, one file per partition unless
    ``single_file`` asks for an ordered single file."""
    if single_file:
        out = _one_partition(df, order)
    else:
        out = df.orderBy(*order) if order else df
    format_lines(out, columns, sep).write.mode("overwrite").text(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Comma-separated output with a header, written in parallel."""
    df.write.mode("overwrite").option("header", header).options(**_EXACT).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def rebuild_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Drop a catalog table if it exists and write ``df`` as that table.

    A rerun replaces the table instead of appending to it.  With ``path`` the
    table is external and lives in the shared folder; dropping an external
    table only removes the catalog entry, so the data is overwritten in place.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return spark.table(name)
