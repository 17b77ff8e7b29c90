"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file here reads the input tables as views named
``raw_trips``, ``trip_files`` and ``landing_files``.  Tests run them in
DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
