"""Result SQL (DuckDB dialect) stating what a job returns, over the source tables as views.

Each ``sql/<job>.sql`` file holds the final query of one job. Its first line
may name shared prefixes, ``-- {prefix} ...``, kept in ``sql/_<prefix>.sql``
as comma-separated CTE definitions; the query is assembled as
``WITH <prefixes> <query>``. The SQL is written in the plain relational form
(``OR`` joins, correlated subqueries, global windows), so comparing it with a
job tests the job's scalable rewrite.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PREFIXES = re.compile(r"\{(\w+)\}")


def _prefix(name: str) -> str:
    lines = (SQL_DIR / f"_{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def sql_for(job: str) -> str:
    """The complete DuckDB query of ``job``."""
    text = (SQL_DIR / f"{job}.sql").read_text()
    first, _, rest = text.partition("\n")
    names = _PREFIXES.findall(first) if first.startswith("--") else []
    body = rest if first.startswith("--") else text
    if not names:
        return body.strip()
    ctes = ",\n".join(_prefix(n) for n in names)
    body = body.strip()
    if body.startswith(","):
        return f"WITH {ctes}\n{body}"
    return f"WITH {ctes}\n{body}"


def result_sql() -> dict[str, str]:
    """Result SQL of every job that has one, by job name."""
    return {p.stem: sql_for(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
