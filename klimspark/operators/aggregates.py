"""Grouped aggregates over readings.

Sums of measurements are exact decimals (see ``functions.columns.EXACT``) so
totals and means do not depend on the order in which partitions merge.  All
aggregates combine partially on the map side before the shuffle, so a hot
station only ever ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klimspark.functions import columns as C
from klimspark.operators.readings import usable

MONTH_KEYS = ["year", "month"]


def with_year_month(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def exact_sum(value: str = "value") -> Column:
    return F.sum(C.exact(value))


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Lowest and highest usable value per (station_id, obs_date)."""
    return (
        usable(readings)
        .groupBy("station_id", "obs_date")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )


def daily_midrange_sum(readings: DataFrame) -> DataFrame:
    """Per (station_id, obs_date): ``span2`` = lowest + highest usable value as
    an exact decimal, i.e. twice the day's midrange."""
    return daily_extremes(readings).select(
        "station_id", "obs_date", (C.exact("min_value") + C.exact("max_value")).alias("span2")
    )


def daily_midrange(readings: DataFrame) -> DataFrame:
    """Midrange (lowest + highest) / 2 of each station's usable values per day."""
    return daily_midrange_sum(readings).select(
        "station_id", "obs_date", (F.col("span2").cast("double") / F.lit(2.0)).alias("midrange")
    )


def monthly_midrange_stats(readings: DataFrame) -> DataFrame:
    """Per (year, month, station_id): ``span2_sum`` (exact sum of twice the
    daily midranges) and ``days`` (days with usable readings)."""
    return (
        with_year_month(daily_midrange_sum(readings))
        .groupBy("year", "month", "station_id")
        .agg(F.sum("span2").alias("span2_sum"), F.count("*").alias("days"))
    )


def midrange_mean(span2_sum: str = "span2_sum", days: str = "days") -> Column:
    """Mean of daily midranges: one IEEE division of the exact sum."""
    return F.col(span2_sum).cast("double") / (F.col(days) * 2).cast("double")


def period_totals(readings: DataFrame, grain: str) -> DataFrame:
    """Exact precipitation totals per station by ``day``, ``month`` or ``all``.

    Output columns: station_id, the grain's keys, ``total_exact`` (decimal)
    and ``n`` (usable rows).
    """
    base = usable(readings)
    if grain == "day":
        keys = ["station_id", "obs_date"]
    elif grain == "month":
        base = with_year_month(base)
        keys = ["station_id", "year", "month"]
    elif grain == "all":
        keys = ["station_id"]
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return base.groupBy(*keys).agg(exact_sum().alias("total_exact"), F.count("*").alias("n"))


def max_daily_total(readings: DataFrame) -> DataFrame:
    """Each station's highest daily total (two chained aggregates)."""
    return (
        period_totals(readings, "day")
        .groupBy("station_id")
        .agg(F.max("total_exact").cast("double").alias("max_total"))
    )


def station_max(readings: DataFrame, alias: str = "max_value") -> DataFrame:
    """Highest usable value per station."""
    return usable(readings).groupBy("station_id").agg(F.max("value").alias(alias))


def mean_of_values(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Plain mean of usable values per group, repeats counted, from the exact sum."""
    return (
        usable(readings)
        .groupBy(*keys)
        .agg(exact_sum().alias("total_exact"), F.count("*").alias("n"))
        .withColumn("mean", F.col("total_exact").cast("double") / F.col("n").cast("double"))
    )


def weighted_mean(df: DataFrame, value: str, weight: str, keys: list[str]) -> DataFrame:
    """sum(value * weight) / sum(weight) per group; null when the weights sum to zero."""
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(weight)).alias("mean")
    )
