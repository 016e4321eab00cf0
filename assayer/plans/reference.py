"""Reference SQL for checking the jobs against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect) what a job returns, over the
tables registered as views under their own names. ``reference_sql`` prefixes every statement
with common table expressions that shadow the two main tables with copies in which NaN
reads as NULL, the library's convention for a missing value.
"""

from __future__ import annotations

from pathlib import Path

from assayer.sources.schemas import PREDICTION_COLUMNS, PROPERTY_COLUMNS

SQL_DIR = Path(__file__).with_name("sql")


def _clean(table: str, columns: list[tuple[str, str]]) -> str:
    fixes = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c, t in columns if t == "double")
    return f"{table} AS (SELECT * REPLACE ({fixes}) FROM {table})"


NAN_AS_NULL = ", ".join([_clean("properties_2017", PROPERTY_COLUMNS), _clean("predictions_2017", PREDICTION_COLUMNS)])


def with_nan_as_null(sql: str) -> str:
    """Put the NaN-cleaning views in front of ``sql`` (merging with its own WITH list)."""
    body = "\n".join(line for line in sql.strip().splitlines() if not line.lstrip().startswith("--"))
    if body[:4].upper() == "WITH":
        return f"WITH {NAN_AS_NULL},\n{body[4:].lstrip()}"
    return f"WITH {NAN_AS_NULL}\n{body}"


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: with_nan_as_null(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
