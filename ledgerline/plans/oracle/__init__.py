"""Reference SQL (DuckDB dialect) stating what each query returns, over views named like the tables.

One file per query, named after the query. Tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
