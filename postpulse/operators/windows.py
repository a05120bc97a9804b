"""Time-window operators.

Two kinds of window appear in the jobs:

* hopping windows with few overlaps (30 minutes sliding by 5: six windows per
  row). Spark's own ``window`` expression is the right tool; it expands each row
  into its six windows without a shuffle.
* sliding counts with many overlaps (300 s sliding by 1 s: 300 windows per
  row). Expanding every occurrence into 300 rows multiplies the data by 300
  before the shuffle. :func:`sliding_counts` instead turns each occurrence into
  a +c / -c pair of change events, takes a running sum per key, and expands
  only the final runs, so the work grows with the size of the answer, not 300
  times the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_index(ts: Column | str, slide_s: int) -> Column:
    """Index q of the slide-long pane holding ``ts``: floor(epoch seconds / slide)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(slide_s * MICROS)).cast("long")


def hopping_window_end(ts: Column | str, length_s: int, slide_s: int) -> Column:
    """End of every window holding ``ts`` (one output row each, via Spark's window).

    Window ends are multiples of ``slide_s`` since the epoch, and window ``e``
    holds ``e - length <= ts < e``.
    """
    w = F.window(_col(ts), f"{length_s} seconds", f"{slide_s} seconds")
    return w.getField("end")


def sliding_counts(
    occurrences: DataFrame,
    key_col: str,
    ts_col: str,
    length_s: int = 300,
    slide_s: int = 1,
    bucket_s: int = 3600,
    weight_col: str | None = None,
    keep: DataFrame | None = None,
) -> DataFrame:
    """Count occurrences per key in every sliding window.

    Window ends are multiples of ``slide_s`` since the epoch; window ``e`` holds
    occurrences with ``e - length_s <= ts < e``. The result has one row per
    (window_end, key) with ``n > 0``.

    Plan: occurrences are first summed per (key, pane), so a hot key sends one
    row per pane, not one per occurrence. Each pane count becomes a +c event at
    the first window holding it and a -c event after the last one. Window ends
    are cut into buckets of ``bucket_s`` seconds and a running sum is taken per
    (key, bucket): a hot key is spread over its buckets instead of landing in one
    task. An occurrence whose windows start in an earlier bucket enters the next
    one as a +c event at the bucket start, so each bucket is self-contained
    (with buckets of at least one window length each pane feeds at most two).
    Runs of equal count are expanded into rows only at the end.

    ``keep``, a DataFrame of (``_key``, ``_b``) pairs, restricts the output to
    those keys and buckets (bucket ``b`` holds window ends ``b * bucket_s`` up
    to the next bucket); counts that are kept stay exact.
    """
    if length_s % slide_s:
        raise ValueError("the window length must be a multiple of the slide")
    m = length_s // slide_s  # windows per occurrence
    width = max(1, bucket_s // slide_s)  # windows per bucket
    weight = F.col(weight_col) if weight_col else F.lit(1)

    panes = (
        occurrences.select(
            F.col(key_col).alias("_key"),
            window_index(ts_col, slide_s).alias("_q"),
            weight.cast("long").alias("_c"),
        )
        .groupBy("_key", "_q")
        .agg(F.sum("_c").alias("_c"))
    )
    first_k = F.col("_q") + 1
    last_k = F.col("_q") + m
    b1 = F.floor(first_k / width).cast("long")
    b2 = F.floor(last_k / width).cast("long")
    buckets = F.sequence(b1, b2)  # one or two buckets when a bucket holds at least m windows
    per_bucket = panes.select("_key", "_q", "_c", F.explode(buckets).alias("_b"))
    if keep is not None:
        per_bucket = per_bucket.join(keep.select("_key", "_b"), ["_key", "_b"], "left_semi")
    bucket_start = F.col("_b") * width
    bucket_end = bucket_start + width  # exclusive
    plus = F.struct(F.greatest(F.col("_q") + 1, bucket_start).alias("k"), F.col("_c").alias("d"))
    minus_k = F.col("_q") + m + 1
    minus = F.struct(minus_k.alias("k"), (-F.col("_c")).alias("d"))
    events = per_bucket.select(
        "_key",
        "_b",
        F.inline(F.when(minus_k < bucket_end, F.array(plus, minus)).otherwise(F.array(plus))),
    )
    deltas = events.groupBy("_key", "_b", "k").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("_key", "_b").orderBy("k")
    runs = deltas.select(
        "_key",
        "k",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n"),
        F.coalesce(F.lead("k").over(w), (F.col("_b") + 1) * width).alias("k_next"),
    ).where(F.col("n") > 0)
    out = runs.select(
        F.explode(F.sequence(F.col("k"), F.col("k_next") - 1)).alias("k"),
        F.col("_key").alias(key_col),
        F.col("n").cast("long").alias("n"),
    )
    return out.select(
        F.timestamp_seconds(F.col("k") * slide_s).alias("window_end"),
        key_col,
        "n",
    )


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order_cols``; keep ranks <= k.

    With a ``rank <= k`` filter Spark plans a ``WindowGroupLimit`` before the
    shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out
