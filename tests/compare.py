"""Compare a Spark result with a DuckDB result over the same Parquet tables.

Every job is checked this way against its SQL statement in
``klimspark/plans/sql``.  Rows are compared as multisets (or in order when the
statement orders its result), floats with a relative tolerance.
"""

from __future__ import annotations

import datetime as _dt
import math
import re
from pathlib import Path

TABLES = (
    "temperature_readings",
    "precipitation_readings",
    "stations",
    "regional_stations",
    "forecast_targets",
    "feed_lines",
)


def duckdb_rows(data_dir: str, sql: str):
    """(column names, rows) of ``sql`` run by DuckDB with the tables as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def is_ordered(sql: str) -> bool:
    """Whether the outermost statement orders its result."""
    return re.search(r"^ORDER BY", sql, re.M) is not None


def _norm(v):
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, float) and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((2, round(v, 6)))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    return a == b


def compare(spark_cols, spark_rows, duck_cols, duck_rows, ordered: bool, rel: float = 1e-9) -> list[str]:
    """Differences between two results; an empty list means they agree."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
        return problems
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_same(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} vs {b}")
            if len(problems) > 5:
                break
    return problems
