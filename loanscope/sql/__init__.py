"""DuckDB SQL stating what some queries return, used as independent checks.

Each ``<query name>.sql`` file here computes a query's result with plain
SQL over views named like the raw tables, so tests can compare the Spark
result with a second engine on the same input.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_files() -> dict[str, str]:
    """All reference SQL texts, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
