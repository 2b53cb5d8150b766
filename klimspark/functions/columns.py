"""Column expressions for readings, calendars, distances and kernels.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type for sums of measurements.  Readings carry one decimal, so
# summing them as DECIMAL(38, 6) is exact and independent of summation order;
# a mean is then one IEEE division of the exact sum by the count.
EXACT = "decimal(38,6)"
_EXACT_UNITS = 10**6

# Mean radius of the earth used for great-circle distances, in km.
EARTH_RADIUS_KM = 6367.0

# exp(-x) is exactly 0.0 in double precision for x above about 745.13, so a
# Gaussian weight exp(-(d/h)^2) is exactly zero once |d| > h * sqrt(746).
KERNEL_SUPPORT = math.sqrt(746.0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_usable(value: str | Column = "value") -> Column:
    """A measurement that is neither null nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def within_years(date_col: str | Column, first: int, last: int) -> Column:
    """Inclusive year range written with date literals, so Parquet min/max
    statistics can skip row groups (``year(d) BETWEEN`` cannot be pushed)."""
    d = _col(date_col)
    return d.between(F.lit(_dt.date(first, 1, 1)), F.lit(_dt.date(last, 12, 31)))


def calendar_parts(date_col: str | Column = "obs_date") -> dict[str, Column]:
    d = _col(date_col)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def year_month_label(date_col: str | Column = "obs_date") -> Column:
    """``yyyy-MM`` text with a zero-padded month."""
    return F.date_format(_col(date_col), "yyyy-MM")


def second_of_day(time_col: str | Column) -> Column:
    """``HH:mm:ss`` text to seconds after midnight; ``24:00:00`` is 86400."""
    t = _col(time_col)
    parts = [F.split_part(t, F.lit(":"), F.lit(i)).try_cast("int") for i in (1, 2, 3)]
    return (parts[0] * 3600 + parts[1] * 60 + parts[2]).cast("int")


def day_offset(date_col: str | Column, target: str | Column) -> Column:
    """Whole days from the target date to the reading (negative for history)."""
    return F.datediff(_col(date_col), _col(target))


def exact(value: str | Column) -> Column:
    """A measurement as an exact decimal."""
    return _col(value).cast(EXACT)


def exact_to_double(value: str | Column) -> Column:
    return _col(value).cast("double")


def round_half_away(total: str | Column, count: str | Column, ndigits: int = 3) -> Column:
    """Round the exact quotient ``total / count`` to ``ndigits`` decimals,
    halves away from zero, and return it as a double.

    ``total`` is an exact decimal of scale 6 and ``count`` a positive integer.
    The rounding runs on 64-bit integers, so a tie is never rounded twice.
    """
    units = (_col(total) * F.lit(_EXACT_UNITS)).cast("long")
    denom = _col(count).cast("long") * F.lit(_EXACT_UNITS // 10**ndigits)
    rounded = F.signum(units).cast("long") * F.call_function("div", F.abs(units) * 2 + denom, denom * 2)
    return rounded.cast("double") / F.lit(float(10**ndigits))


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    The haversine term is clamped to 1 so that rounding can never push
    ``asin`` out of its domain; a missing coordinate stays null.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def gauss(x: str | Column, h: str | float | Column) -> Column:
    """Gaussian kernel weight exp(-(x/h)^2), without normalising constant."""
    bw = F.lit(h) if isinstance(h, (int, float)) else _col(h)
    return F.exp(-F.pow(_col(x) / bw, 2))
