"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file reads the tables as views under their own names. The test suite
runs these statements and compares their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
