"""Health of the raw feed while it runs: arrivals, rejects, copies and silent shards."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.plans import feed as fd
from postpulse.session import run_dir
from postpulse.streaming import sinks
from postpulse.streaming.recent import MICROS, RecentPosts, closed
from postpulse.streaming.sources import table_stream
from postpulse.streaming.stores import StoredIds

PANE_S = 300
COUNTS = ("messages", "statuses", "copies", "notices", "rejected", "late")


def start_feed_health(messages: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "300 seconds") -> StreamingQuery:
    """Per five minutes of arrival: all ``messages``, of which first deliveries of valid
    ``statuses``, ``copies``, ``notices`` and ``rejected`` ones; ``late`` statuses, written
    more than five minutes before; and the ``shards`` that delivered anything.

    A window is written once, in the batch that closes it. Messages of a batch are counted
    per window and shard before anything is stored.
    """
    seen = StoredIds(os.path.join(checkpoint, "ids"))
    recent = RecentPosts(os.path.join(checkpoint, "recent"), PANE_S)

    def step(batch: DataFrame, number: int) -> None:
        parsed = fd.parse_messages(batch, ("shard",)).persist()
        statuses = parsed.where("kind = 'status'")
        first = statuses.groupBy("status_id").agg(F.min("msg_offset").alias("first_offset"))
        new = first.join(seen.known(first, number), "status_id", "left_anti")
        tagged = parsed.join(new.drop("status_id"), F.col("msg_offset") == F.col("first_offset"), "left")
        is_first, is_status = F.col("first_offset").isNotNull(), F.col("kind") == "status"
        delay = F.unix_micros("arrived_at") - F.unix_micros("created_at")
        pane = F.floor(F.unix_micros("arrived_at") / (PANE_S * MICROS)) * PANE_S
        counted = tagged.groupBy(F.timestamp_seconds(pane).alias("received_at"), "shard").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(is_first).alias("statuses"),
            F.count_if(is_status & ~is_first).alias("copies"),
            F.count_if(F.col("kind") == "notice").alias("notices"),
            F.count_if(F.col("kind") == "rejected").alias("rejected"),
            F.count_if(is_first & (delay > PANE_S * MICROS)).alias("late"),
        )
        newest = batch.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        panes, after, until = recent.add(counted, newest, number)
        seen.add(first, number)
        end = F.timestamp_seconds(F.unix_seconds("received_at") + PANE_S).alias("window_end")
        windows = panes.groupBy(end).agg(*(F.sum(c).alias(c) for c in COUNTS), F.count_distinct("shard").alias("shards"))
        sinks.write_batch(closed(windows, after, until), out_dir, number)
        recent.commit(batch.sparkSession, number)
        parsed.unpersist()

    return sinks.start_batches(messages, step, checkpoint, trigger)


def feed_health_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Arrivals, rejects, copies, late statuses and delivering shards per five minutes of the feed."""
    work = work_dir or run_dir(spark, "feed_health_stream")
    source = table_stream(spark, base_dir, "feed_messages")
    sinks.run_to_end(start_feed_health(source, f"{work}/out", f"{work}/checkpoint", None))
    return sinks.read_batches(spark, f"{work}/out").drop(sinks.BATCH_COL)
