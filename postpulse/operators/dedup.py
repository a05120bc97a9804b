"""De-duplication of redelivered rows.

The feed redelivers statuses as exact copies and some collections hold the
same annotation twice: rows sharing the key are identical in every column. So
a ``distinct`` over the key and the columns a job needs removes the copies.
It plans as a hash aggregate with a map-side partial step (only one row per
key and task crosses the shuffle), where ``dropDuplicates(key)`` would keep
``first()`` of each string column and fall back to a sort-based aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_statuses(statuses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per status_id. ``columns`` prunes before the shuffle."""
    df = statuses
    if columns is not None:
        keep = ["status_id"] + [c for c in columns if c != "status_id"]
        df = df.select(*keep)
    return df.distinct()


def distinct_annotations(annotations: DataFrame, model: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per (_id, model), optionally for one model only (filter pushed to the scan)."""
    df = annotations
    if model is not None:
        df = df.where(F.col("model") == model)
    if columns is not None:
        keep = ["_id", "model"] + [c for c in columns if c not in ("_id", "model")]
        df = df.select(*keep)
    return df.distinct()
