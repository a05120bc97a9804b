"""Reference SQL kept beside the jobs, one ``<query>.sql`` file per query.

Batch queries keep theirs in ``postpulse/plans``, stream queries (their final
result after all input) in ``postpulse/streaming``.

Each file states a query's result in plain SQL (DuckDB dialect) over the
tables registered as views under their names. The test suite runs the Spark
plan and the SQL on the same small tables and compares the rows.
"""

from __future__ import annotations

import os

PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SQL_DIRS = [os.path.join(PACKAGE_DIR, "plans"), os.path.join(PACKAGE_DIR, "streaming")]


def sql_for(name: str) -> str | None:
    for folder in SQL_DIRS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as f:
                return f.read()
    return None


def all_sql() -> dict[str, str]:
    out = {}
    for folder in SQL_DIRS:
        for fname in sorted(os.listdir(folder)):
            if fname.endswith(".sql"):
                name = fname[: -len(".sql")]
                out[name] = sql_for(name)
    return out
