"""Schemas of the station network's tables."""

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

READING_COLUMNS = [f.name for f in READINGS.fields]

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("measuring_from", T.DateType()),
        T.StructField("measuring_to", T.DateType()),
    ]
)

STATION_COLUMNS = [f.name for f in STATIONS.fields]

REGIONAL_STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("height", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

FORECAST_TARGETS = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("target_time", T.StringType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# Typed rows parsed from a reading feed line.
PARSED_READINGS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("obs_second", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)

# File names of the raw feeds, as delivered by the network.
TEMPERATURE_FEED = "temperature-readings.csv"
PRECIPITATION_FEED = "precipitation-readings.csv"
STATIONS_FEED = "stations.csv"
