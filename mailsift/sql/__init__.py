"""Reference SQL: what some queries return, stated in DuckDB SQL over the tables.

Each ``<query>.sql`` file in this folder reads views named like the tables
(``seg_mail``, ``raw_mail``, ...) and returns the query's columns.  Tests run
them in DuckDB and compare with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """All reference SQL, keyed by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
