"""Reference SQL for checking queries with an independent engine.

Each ``sql/<name>.sql`` file states in plain SQL (the dialect shared by DuckDB
and most engines) what one query returns, over views named after the tables.
``{{other}}`` inserts another file as a subquery, so the shared chain from raw
trips to processed trips is written once.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """The reference SQL of ``name`` with its includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load_sql(m.group(1)), text)
