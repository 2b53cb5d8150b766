"""DuckDB statements of what each job returns, one ``.sql`` file per job.

They are written from the definitions alone (brute force where the plan is
clever), so that tests can compare every Spark plan with an independent
engine over the same tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
