"""Reference SQL of the queries, for differential tests against DuckDB.

Each ``<query>.sql`` file sits beside the module that computes the query and
states its result over views named after the tables (fleet_lake,
fleet_records, live_writes). Timestamps are returned as UTC wall-clock
values, like a Spark session pinned to UTC returns them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every query with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.rglob("*.sql"))}
