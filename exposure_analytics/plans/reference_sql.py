"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<name>.sql`` file is one query over the raw tables registered as
views under their table names.  A ``{{other}}`` placeholder inlines another
file as a derived table, so shared steps are written once.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), body).strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
