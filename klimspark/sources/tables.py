"""Readers for the Parquet tables of the station network.

Each table lives at ``<data_dir>/<name>.parquet``.  Readers select the
declared columns by name so that Catalyst prunes everything a plan does not
use and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from klimspark import schemas

TEMPERATURE = "temperature_readings"
PRECIPITATION = "precipitation_readings"
STATIONS = "stations"
REGIONAL_STATIONS = "regional_stations"
FORECAST_TARGETS = "forecast_targets"
FEED_LINES = "feed_lines"

_SCHEMAS = {
    TEMPERATURE: schemas.READINGS,
    PRECIPITATION: schemas.READINGS,
    STATIONS: schemas.STATIONS,
    REGIONAL_STATIONS: schemas.REGIONAL_STATIONS,
    FORECAST_TARGETS: schemas.FORECAST_TARGETS,
    FEED_LINES: schemas.FEED_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference at read time)."""
    schema = _SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(table_path(data_dir, name))
    # A table partitioned by one of its columns (say obs_date) lists that
    # column last; selecting restores the declared order.
    return spark.read.schema(schema).parquet(table_path(data_dir, name)).select(*schema.fieldNames())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder, or no rows if nothing was written there yet.  Any
    other failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files, on any file system Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TEMPERATURE)


def precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, PRECIPITATION)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, STATIONS)


def regional_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, REGIONAL_STATIONS)


def forecast_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, FORECAST_TARGETS)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, FEED_LINES)


def register_views(spark: SparkSession, data_dir: str,
                   names: tuple[str, ...] = (TEMPERATURE, PRECIPITATION, STATIONS, REGIONAL_STATIONS)) -> list[str]:
    """Register tables as temporary views under their own names, for SQL."""
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)


def register_frames(**frames: DataFrame) -> list[str]:
    """Register already-loaded DataFrames as temporary views."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)
