"""DuckDB reference SQL for the jobs whose result can be stated in SQL.

Each ``sql/<job>.sql`` file holds the common table expressions and final query
of one job; ``sql/parsed_topics.sql`` parses the topic payloads the way the
Spark jobs do (bad fields null, unparseable documents all-null, UTC times) and
is put in front of every job's SQL.  Tests run both engines over the same
tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name`` over views named like the tables."""
    prelude = (SQL_DIR / "parsed_topics.sql").read_text().strip().rstrip(",")
    lines = (SQL_DIR / f"{name}.sql").read_text().strip().splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    body = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    head = "\n".join(comments)
    if body.upper().startswith("WITH "):
        return f"{head}\nWITH {prelude},\n{body[5:]}"
    return f"{head}\nWITH {prelude}\n{body}"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "parsed_topics")
