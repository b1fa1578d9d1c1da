"""DuckDB SQL that states what some jobs return, used to test the Spark plans.

Each query runs over the raw tables registered as views under their own names
(``song_catalog``, ``listen_log``, ``landed_files``, ``raw_lines``). The shared staging
and star-schema definitions live in ``sql/staged_inputs.sql``; each query file adds its
final SELECT (and any CTEs of its own, written after a leading comma).
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != "staged_inputs")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for ``name``: the staging CTEs followed by its own body."""
    return with_staging(_read(name))


def with_staging(body: str) -> str:
    """A DuckDB query whose body can use the staged and star-schema CTEs."""
    body = body.strip()
    prelude = _read("staged_inputs").strip()
    if body.startswith(","):
        return f"WITH {prelude}{body}"
    return f"WITH {prelude}\n{body}"
