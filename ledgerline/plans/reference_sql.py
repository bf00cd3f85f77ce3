"""DuckDB statements of what the jobs return, used as independent checks.

Each ``sql/<job>.sql`` file states one job's result over the delivered
tables (registered as views under their table names). A file whose first
line is ``-- uses: _star`` (or another prelude) continues the shared CTEs of
that prelude, which derive the loaded warehouse directly from the order
lines, so the statement checks the Spark load as well as the report.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses: "):
        prelude = (SQL_DIR / f"{first.removeprefix('-- uses: ').strip()}.sql").read_text()
        return prelude + "\n".join(body.splitlines()[1:]) + "\n"
    return body


def reference_sql_names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
