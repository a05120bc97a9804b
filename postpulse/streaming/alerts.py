"""Streams that compare a window with what came before it.

Each alert is written once, in the batch that closes its window, and does not change
afterwards; a restarted stream goes on from its checkpoint (see
:mod:`postpulse.streaming.recent`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import lexicon as lx
from postpulse.functions.text import distinct_hashtags
from postpulse.plans.keywords import WINDOW_LENGTH_S, matched_term_ids, window_class_counts, with_windows
from postpulse.session import run_dir
from postpulse.sources import tables as tb
from postpulse.streaming import sinks
from postpulse.streaming.recent import closed, start_recent
from postpulse.streaming.sources import table_stream

ALERT_TRIGGER = "300 seconds"
#: Windows of five minutes, and how many of them make up the hour before.
PANE_S, PANES_BEFORE = 300, 12


def sentiment_turns(matches: DataFrame, min_labelled: int = 10, min_change: int = 20) -> DataFrame:
    """(term_id, window_end, pct_before, pct_now, change): windows of half an hour in which
    a term's share of positive matches differs from the half hour before by ``min_change``
    points or more, with ``min_labelled`` positive or negative matches in both.

    ``matches`` has one row per term and matching status, with ``received_at`` and ``label``.
    """
    counts = window_class_counts(with_windows(matches), ["term_id", "window_end"])
    enough = counts.where(F.col("positive") + F.col("negative") >= min_labelled).select("term_id", "window_end", "pct_positive")
    before = enough.select(
        "term_id",
        F.timestamp_seconds(F.unix_seconds("window_end") + WINDOW_LENGTH_S).alias("window_end"),
        F.col("pct_positive").alias("pct_before"),
    )
    change = F.col("pct_positive") - F.col("pct_before")
    both = enough.join(before, ["term_id", "window_end"]).where(F.abs(change) >= min_change)
    return both.select("term_id", "window_end", "pct_before", F.col("pct_positive").alias("pct_now"), change.alias("change"))


def start_watch_term_alerts(
    statuses: DataFrame,
    watch_terms: DataFrame,
    lexicon: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = ALERT_TRIGGER,
    min_labelled: int = 10,
    min_change: int = 20,
) -> StreamingQuery:
    """Alerts when the sentiment of a followed term turns from one half hour to the next."""

    def matched(batch: DataFrame) -> DataFrame:
        found = batch.select("status_id", "received_at", "text", matched_term_ids("text", watch_terms).alias("term_ids"))
        return lx.annotate(found.where(F.size("term_ids") > 0), lexicon).select("status_id", "received_at", "label", "term_ids")

    def alerts(posts: DataFrame, after: int, until: int) -> DataFrame:
        matches = posts.distinct().select("received_at", "label", F.explode("term_ids").alias("term_id"))
        return closed(sentiment_turns(matches, min_labelled, min_change), after, until)

    return start_recent(statuses, matched, alerts, out_dir, checkpoint, trigger, keep_s=2 * WINDOW_LENGTH_S)


def watch_term_alerts(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, min_labelled: int = 10, min_change: int = 20
) -> DataFrame:
    """Sharp turns in the sentiment of followed terms, from the status stream."""
    work = work_dir or run_dir(spark, "watch_term_alerts")
    query = start_watch_term_alerts(
        table_stream(spark, base_dir, "statuses"), tb.watch_terms(spark, base_dir), tb.lexicon(spark, base_dir),
        f"{work}/out", f"{work}/checkpoint", None, min_labelled, min_change,
    )
    sinks.run_to_end(query)
    return sinks.read_batches(spark, f"{work}/out").drop(sinks.BATCH_COL, "closed_at")


def rising_tags(uses: DataFrame, min_authors: int = 3, factor: int = 3) -> DataFrame:
    """(window_end, tag, authors, authors_before): tags that at least ``min_authors`` authors
    use in five minutes, and ``factor`` times as many as on average in the hour before.

    ``uses`` has one row per tag, author and time of use (``tag``, ``user_id``, ``received_at``).
    """
    pane = F.floor(F.unix_micros("received_at") / (PANE_S * 1_000_000)).cast("long")
    authors = uses.select("tag", "user_id", ((pane + 1) * PANE_S).alias("end")).distinct().groupBy("tag", "end").count()
    # Every count also goes to the windows whose hour before it lies in.
    spread = authors.select(
        "tag", "count", "end", F.explode(F.sequence(F.col("end"), F.col("end") + PANES_BEFORE * PANE_S, F.lit(PANE_S))).alias("seen_from")
    )
    now = F.col("end") == F.col("seen_from")
    both = spread.groupBy("tag", "seen_from").agg(
        F.sum(F.when(now, F.col("count")).otherwise(0)).alias("authors"),
        F.sum(F.when(~now, F.col("count")).otherwise(0)).alias("authors_before"),
    )
    rising = (F.col("authors") >= min_authors) & (PANES_BEFORE * F.col("authors") >= factor * F.col("authors_before"))
    return both.where(rising).select(F.timestamp_seconds("seen_from").alias("window_end"), "tag", "authors", "authors_before")


def start_rising_hashtags(
    statuses: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = ALERT_TRIGGER,
    min_authors: int = 3,
    factor: int = 3,
) -> StreamingQuery:
    """Hashtags that suddenly spread to far more authors than in the hour before."""

    def tagged(batch: DataFrame) -> DataFrame:
        return batch.select("received_at", "user_id", F.explode(distinct_hashtags("text")).alias("tag"))

    def rising(uses: DataFrame, after: int, until: int) -> DataFrame:
        return closed(rising_tags(uses, min_authors, factor), after, until)

    return start_recent(statuses, tagged, rising, out_dir, checkpoint, trigger, keep_s=(PANES_BEFORE + 1) * PANE_S)


def rising_hashtags_stream(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, min_authors: int = 3, factor: int = 3
) -> DataFrame:
    """Suddenly spreading hashtags, from the status stream."""
    work = work_dir or run_dir(spark, "rising_hashtags_stream")
    source = table_stream(spark, base_dir, "statuses")
    sinks.run_to_end(start_rising_hashtags(source, f"{work}/out", f"{work}/checkpoint", None, min_authors, factor))
    return sinks.read_batches(spark, f"{work}/out").drop(sinks.BATCH_COL, "closed_at")
