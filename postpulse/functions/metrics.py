"""Percentages and the three named summary metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metric names of the sentiment summary, in report order, exactly as published
# (uneven casing included).
NEGATIVE_METRIC = "Number_Negative_Sentiments"
POSITIVE_METRIC = "Number_positive_Sentiments"
PERCENT_METRIC = "Percentage of Positive Sentiments"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_half_up(part: Column | str, other: Column | str) -> Column:
    """100 * part / (part + other), rounded half up to a whole number, as bigint.

    Integer arithmetic, so no double rounding: floor((200 p + n) / (2 n)) with
    n = p + o. Null when n = 0.
    """
    p = _col(part).cast("long")
    n = p + _col(other).cast("long")
    return F.when(n > 0, F.floor((F.lit(200) * p + n) / (F.lit(2) * n))).cast("long")


def percent_truncated_compat(part: Column | str, other: Column | str) -> Column:
    """A compatibility percent for summaries published with two-decimal ratios.

    r = p / (p + o) as a double, rounded half up to two decimals (on the shortest
    decimal form of the double), multiplied by 100 in double arithmetic and
    truncated toward zero; so 29/100 gives 28 and 23/40 gives 57. Null when
    p + o = 0.
    """
    p = _col(part).cast("double")
    n = p + _col(other).cast("double")
    ratio = F.round(p / n, 2)
    return F.when(n > 0, (ratio * F.lit(100.0)).cast("long"))


def summary_rows(counts: DataFrame, pos_col: str = "pos", neg_col: str = "neg", percent: Column | None = None) -> DataFrame:
    """Lay a one-row (pos, neg) frame out as the three metric rows (metric, value).

    The percent defaults to :func:`percent_half_up`.
    """
    if percent is None:
        percent = percent_half_up(pos_col, neg_col)
    wide = counts.select(
        F.coalesce(F.col(neg_col).cast("long"), F.lit(0)).alias("neg"),
        F.coalesce(F.col(pos_col).cast("long"), F.lit(0)).alias("pos"),
        percent.alias("pct"),
    )
    return wide.select(
        F.inline(
            F.array(
                F.struct(F.lit(NEGATIVE_METRIC).alias("metric"), F.col("neg").alias("value")),
                F.struct(F.lit(POSITIVE_METRIC).alias("metric"), F.col("pos").alias("value")),
                F.struct(F.lit(PERCENT_METRIC).alias("metric"), F.col("pct").alias("value")),
            )
        )
    )
