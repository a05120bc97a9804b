"""Ranking operators that never gather a whole table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order_cols: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in ``order_cols`` order, without a single-partition window.

    A range-partitioned sort orders the rows across partitions; each row gets
    its partition and position from ``monotonically_increasing_id``; the
    partition sizes (one row per partition) give each partition's offset. The
    sorted rows are checkpointed to the shared folder first, so the sizes and
    the rows come from one and the same materialisation. ``order_cols`` must be
    a total order for the ranks to be reproducible.
    """
    spark = df.sparkSession
    from postpulse.session import shared_dir

    shared_dir(spark)
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), ROW_BITS)
    pos = F.col("_mid") - F.shiftleft(part, ROW_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: small and bounded by the partition count.
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(rank_col, (F.col("_offset") + pos + 1).cast("long")).drop(
        "_mid", "_part", "_offset"
    )
