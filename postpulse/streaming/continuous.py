"""Streams that run until they are stopped, started by name.

Each takes the landing folder that status or feed files arrive in, the folder of the
other tables, and the folders for results and for the checkpoint that a restart goes on from.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.plans.sentences import weighted
from postpulse.sources import tables as tb
from postpulse.streaming import alerts, jobs
from postpulse.streaming.sources import feed_stream, status_stream


def trending_hashtags(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    checkpoint: str,
    trigger: str = jobs.TRENDING_TRIGGER,
    k: int = 10,
    lateness_s: int = 0,
) -> StreamingQuery:
    """The top hashtags of the last five minutes, refreshed every second."""
    return jobs.start_trending_hashtags(
        status_stream(spark, landing), output, checkpoint, trigger, k, lateness_s=lateness_s
    )


def keyword_sentiment(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    checkpoint: str,
    trigger: str = jobs.KEYWORD_TRIGGER,
    keyword: str = "Boston",
    lateness_s: int = 0,
) -> StreamingQuery:
    """Scored posts that mention a keyword, stored per 30-minute window."""
    return jobs.start_keyword_sentiment(
        status_stream(spark, landing), tb.lexicon(spark, tables), output, checkpoint, keyword, trigger, lateness_s=lateness_s
    )


def feed_keyword_collection(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    checkpoint: str,
    trigger: str = jobs.KEYWORD_TRIGGER,
    keyword: str = "Boston",
    fmt: str = "parquet",
) -> StreamingQuery:
    """Keyword posts of the raw feed, scored by the stored model, without deleted ones."""
    collection = jobs.keyword_row_collection(spark, f"{output}/collection", fmt)
    scorer = weighted(tb.sentence_model(spark, tables))
    return jobs.start_feed_keyword_collection(
        feed_stream(spark, landing), scorer, collection, f"{output}/feed", checkpoint, keyword, trigger
    )


def watch_term_alerts(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    checkpoint: str,
    trigger: str = alerts.ALERT_TRIGGER,
    min_labelled: int = 10,
    min_change: int = 20,
) -> StreamingQuery:
    """Sharp turns in the sentiment of followed terms."""
    return alerts.start_watch_term_alerts(
        status_stream(spark, landing), tb.watch_terms(spark, tables), tb.lexicon(spark, tables),
        output, checkpoint, trigger, min_labelled, min_change,
    )


def rising_hashtags(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    checkpoint: str,
    trigger: str = alerts.ALERT_TRIGGER,
    min_authors: int = 3,
    factor: int = 3,
) -> StreamingQuery:
    """Hashtags that suddenly spread to many more authors."""
    return alerts.start_rising_hashtags(status_stream(spark, landing), output, checkpoint, trigger, min_authors, factor)


STREAMS = {
    "trending_hashtags": trending_hashtags,
    "keyword_sentiment": keyword_sentiment,
    "feed_keyword_collection": feed_keyword_collection,
    "watch_term_alerts": watch_term_alerts,
    "rising_hashtags": rising_hashtags,
}
