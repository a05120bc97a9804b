"""Streams whose results are complete right after every batch.

A watermark follows the data one batch behind, so windows that it closes come out with
the next arrivals. Here every micro-batch is a batch job instead: new posts are stored,
and the windows that the latest arrival has passed are computed from them and from the
posts of the recent past. Any batch operator can be used, with its partial aggregates
before the shuffle, so a tag that floods the stream costs one row per task and pane.

Everything is stored by batch number below the checkpoint, each batch in folders of its
own: a batch that runs again after a failure reads what the first attempt read and
replaces what it wrote. Only batches that open windows still need are read again; older
folders below ``recent`` may be removed at any time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.streaming import sinks

MICROS = 1_000_000
#: Stands for the time before the first batch, in seconds.
EVER = -(2**40)
#: The latest arrival of each batch that open windows need.
CLOCK = "batch long, latest long"
CLOCK_ROWS = "array<struct<batch: long, latest: long>>"
Results = Callable[[DataFrame, int, int], DataFrame]


class RecentPosts:
    """What open windows of a stream still need, stored by batch below ``folder``.

    Windows are at most ``keep_s`` seconds long and close ``lateness_s`` after their end.
    """

    def __init__(self, folder: str, keep_s: int, ts_col: str = "received_at", lateness_s: int = 0):
        self.folder, self.keep_s, self.ts_col, self.lateness_s = folder, keep_s, ts_col, lateness_s

    def add(self, kept: DataFrame, newest: int | None, number: int) -> tuple[DataFrame, int, int]:
        """Store the posts of batch ``number``, whose latest arrival is ``newest`` in
        microseconds. Returns the posts that windows closing now may hold, and the bounds
        (after, until] of the ends of these windows in seconds since 1970."""
        spark = kept.sparkSession
        sinks.write_batch(kept, f"{self.folder}/posts", number)
        seen = _clock(spark, self.folder, number - 1)
        before = max(seen.values(), default=None)
        if newest is not None:
            seen[number] = newest
        after = EVER if before is None else before // MICROS - self.lateness_s
        until = max(seen.values(), default=EVER * MICROS) // MICROS - self.lateness_s
        needed = [n for n, at in seen.items() if at // MICROS >= after - self.keep_s] or [number]
        posts = spark.read.schema(kept.schema).parquet(*(sinks.batch_folder(f"{self.folder}/posts", n) for n in needed))
        if before is not None:
            posts = posts.where(F.col(self.ts_col) >= F.timestamp_seconds(F.lit(after - self.keep_s)))
        self._seen, self._until = seen, until
        return posts, after, until

    def latest(self) -> Column:
        """The latest arrival so far, as of the batch last added."""
        return F.timestamp_micros(F.lit(max(self._seen.values(), default=None)).cast("long"))

    def commit(self, spark: SparkSession, number: int) -> None:
        """Pass on to the next batch what it needs. Last step of a batch: one that is
        stopped before it runs again as a whole."""
        newest = max(self._seen.values(), default=None)
        open_ = [{"batch": n, "latest": at} for n, at in self._seen.items() if at // MICROS >= self._until - self.keep_s or at == newest]
        # Passed as one literal: a local list would start Python workers in every batch.
        clock = spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(json.dumps(open_)), CLOCK_ROWS)))
        sinks.write_batch(clock, f"{self.folder}/clock", number)


def start_recent(
    stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    results: Results,
    out_dir: str,
    checkpoint: str,
    trigger: str | None,
    keep_s: int,
    ts_col: str = "received_at",
    lateness_s: int = 0,
) -> StreamingQuery:
    """Write ``results(posts, after, until)`` of every batch to its own folder of ``out_dir``.

    ``prepare`` keeps what is needed of new posts, ``ts_col`` among it; for the rest see
    :class:`RecentPosts`. Copies of a post are still among ``posts``. Rows are stamped with
    the latest arrival so far (``closed_at``).
    """
    recent = RecentPosts(os.path.join(checkpoint, "recent"), keep_s, ts_col, lateness_s)

    def step(batch: DataFrame, number: int) -> None:
        newest = batch.agg(F.max(F.unix_micros(ts_col))).first()[0]
        posts, after, until = recent.add(prepare(batch), newest, number)
        sinks.write_batch(results(posts, after, until).withColumn("closed_at", recent.latest()), out_dir, number)
        recent.commit(batch.sparkSession, number)

    return sinks.start_batches(stream, step, checkpoint, trigger)


def _clock(spark: SparkSession, folder: str, number: int) -> dict[int, int]:
    """The latest arrival (in microseconds) of each batch that open windows need, as batch
    ``number`` left it. There are no more of them than batches in a window."""
    if number < 0:
        return {}
    stored = spark.read.schema(CLOCK).parquet(sinks.batch_folder(f"{folder}/clock", number))
    return {r.batch: r.latest for r in stored.collect()}


def closed(windows: DataFrame, after: int, until: int) -> DataFrame:
    """The rows of ``windows`` whose ``window_end`` lies in (after, until]."""
    end = F.unix_seconds("window_end")
    return windows.where((end > after) & (end <= until))
