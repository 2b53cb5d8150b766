"""Row-level operators on readings: filters, projections, sampling."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from klimspark.functions import columns as C


def usable(readings: DataFrame, value: str = "value") -> DataFrame:
    """Readings whose value is neither null nor NaN (``NaN > 10`` is true in
    Spark, so NaN must be removed explicitly)."""
    return readings.where(C.is_usable(value))


def between_years(readings: DataFrame, first: int, last: int, date_col: str = "obs_date") -> DataFrame:
    """Rows dated inside an inclusive range of years; pushed to the scan."""
    return readings.where(C.within_years(date_col, first, last))


def above(readings: DataFrame, threshold: float, value: str = "value") -> DataFrame:
    """Rows strictly above a threshold; null and NaN never pass."""
    return readings.where(C.is_usable(value) & (F.col(value) > F.lit(float(threshold))))


def before(readings: DataFrame, date: _dt.date | str | Column, date_col: str = "obs_date") -> DataFrame:
    """History strictly before a date: the whole day itself is excluded."""
    bound = date if isinstance(date, Column) else F.lit(_as_date(date))
    return readings.where(F.col(date_col) < bound)


def _as_date(d: _dt.date | str) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def in_band(column: str, lo: float, hi: float, inclusive: bool) -> Column:
    """Closed band ``lo <= c <= hi`` or open band ``lo < c < hi``."""
    c = F.col(column)
    if inclusive:
        return c.between(F.lit(float(lo)), F.lit(float(hi)))
    return (c > F.lit(float(lo))) & (c < F.lit(float(hi)))


def with_calendar(readings: DataFrame, date_col: str = "obs_date", time_col: str = "obs_time") -> DataFrame:
    """Add year, month, day, a ``yyyy-MM`` label and the second of day."""
    parts = C.calendar_parts(date_col)
    return readings.withColumns(
        {
            "year": parts["year"],
            "month": parts["month"],
            "day": parts["day"],
            "year_month": C.year_month_label(date_col),
            "obs_second": C.second_of_day(time_col),
        }
    )


def sample(readings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Sample of stored rows without replacement.  A row is chosen by a hash of
    the seed, its file and its place in the file, so the same seed on the same
    files returns the same rows however Spark splits them."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index"), F.lit(1_000_000))
    return readings.where(draw < F.lit(round(fraction * 1_000_000)))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows for a quick look; no order is promised."""
    return df.limit(n)


def top_k(df: DataFrame, order: list[Column], k: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+k`` of ``df`` sorted by ``order``.

    Spark plans this as a per-partition top-(offset+k) followed by one merge
    (``TakeOrderedAndProject``), so only ``offset+k`` rows per partition move.
    """
    ranked = df.orderBy(*order)
    if offset:
        ranked = ranked.offset(offset)
    return ranked.limit(k)
