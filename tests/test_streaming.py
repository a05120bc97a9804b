"""Streaming jobs equal their batch forms on the windows a stream has closed."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from postpulse import jobs
from postpulse.plans import hashtags as ht
from postpulse.plans import keywords as kw
from postpulse.sources import tables as tb
from postpulse.streaming import jobs as sj
from postpulse.streaming.continuous import STREAMS
from tests.compare import assert_same, spark_rows


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _latest(df, col):
    return df.select(F.max(col)).first()[0]


def test_trending_stream_equals_batch_on_closed_windows(spark, sf0001, work):
    st = tb.statuses(spark, sf0001)
    got = sj.trending_hashtags_stream(spark, sf0001, work)
    exp = ht.trending_hashtags(st).where(F.col("window_end") <= F.lit(_latest(st, "received_at")))
    assert_same(spark_rows(got), spark_rows(exp), "trending")


def test_event_time_trending_stream_equals_batch(spark, sf0001, work):
    got = sj.trending_hashtags_event_time_stream(spark, sf0001, work)
    exp = ht.trending_hashtags_event_time(tb.statuses(spark, sf0001))
    assert_same(spark_rows(got), spark_rows(exp), "event time trending")


def test_keyword_stream_equals_batch_on_closed_windows(spark, sf001, work):
    st = tb.statuses(spark, sf001)
    got = sj.keyword_sentiment_stream(spark, sf001, work)
    exp = kw.keyword_sentiment(st, tb.lexicon(spark, sf001)).where(
        F.col("window_end") <= F.lit(_latest(st, "received_at"))
    )
    assert got.where(F.col("processed_at").isNull()).count() == 0
    assert_same(spark_rows(got.drop("processed_at")), spark_rows(exp), "keyword stream")
    view = spark.table(f"global_temp.{sj.LATEST_VIEW}")
    assert_same(
        spark_rows(view),
        spark_rows(kw.latest_window_rows(st, tb.lexicon(spark, sf001))),
        "latest view",
    )


def test_keyword_once_stream(spark, sf001, work):
    got = sj.keyword_sentiment_once(spark, sf001, work)
    exp = kw.scored_keyword_matches(tb.statuses(spark, sf001), tb.lexicon(spark, sf001)).select("status_id", "text", "label")
    assert_same(spark_rows(got.drop("processed_at")), spark_rows(exp), "keyword once")


def test_running_counts_and_summary_streams(spark, sf001, work):
    counts = sj.hashtag_counts_stream(spark, sf001, os.path.join(work, "c"))
    assert_same(spark_rows(counts), spark_rows(jobs.hashtag_counts(spark, sf001)), "counts")
    summary = sj.sentiment_summary_stream(spark, sf001, os.path.join(work, "s"))
    assert_same(spark_rows(summary), spark_rows(jobs.sentiment_summary_statuses(spark, sf001)), "summary")


def test_archive_keeps_each_status_once(spark, sf001, work):
    got = sj.statuses_archive(spark, sf001, work)
    exp = tb.statuses(spark, sf001).dropDuplicates(["status_id"])
    assert_same(spark_rows(got), spark_rows(exp), "archive")


def test_watch_term_stream_equals_batch_on_closed_windows(spark, sf001, work):
    st = tb.statuses(spark, sf001)
    got = sj.watch_term_sentiment_stream(spark, sf001, work)
    exp = jobs.watch_term_window_sentiment(spark, sf001).where(F.col("window_end") <= F.lit(_latest(st, "received_at")))
    assert_same(spark_rows(got), spark_rows(exp), "watch terms")


def test_copies_in_later_batches_count_once(spark, work):
    import datetime as dt

    from postpulse.sources.tables import STATUSES
    from postpulse.streaming.sources import status_stream

    t0 = dt.datetime(2025, 3, 10, 0, 0, 0)

    def row(i, s, text):
        t = t0 + dt.timedelta(seconds=s)
        return (i, t, t, 1, "u", text, "en", None, None, None)

    # Made-up posts; the second file redelivers two posts of the first.
    first = [row(1, 1, "#a #b"), row(2, 5, "#a"), row(3, 200, "#c #a")]
    second = [row(2, 5, "#a"), row(3, 200, "#c #a"), row(4, 400, "#b"), row(5, 700, "#a")]
    landing = os.path.join(work, "landing")
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, STATUSES).coalesce(1).write.parquet(os.path.join(work, f"staging{i}"))
        name = next(f for f in os.listdir(os.path.join(work, f"staging{i}")) if f.endswith(".parquet"))
        os.makedirs(landing, exist_ok=True)
        target = os.path.join(landing, f"part-{i}.parquet")
        os.replace(os.path.join(work, f"staging{i}", name), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    q = sj.start_trending_hashtags(status_stream(spark, landing), os.path.join(work, "out"), os.path.join(work, "ck"), trigger=None)
    sj.run_to_end(q)
    got = sj.read_trending(spark, os.path.join(work, "out"))
    everything = spark.createDataFrame(first + second, STATUSES)
    latest = t0 + dt.timedelta(seconds=700)
    exp = ht.trending_hashtags(everything).where(F.col("window_end") <= F.lit(latest))
    assert_same(spark_rows(got), spark_rows(exp), "copies across batches")
    counts_q = sj.start_hashtag_counts(status_stream(spark, landing), os.path.join(work, "counts"), os.path.join(work, "ck2"), trigger=None)
    sj.run_to_end(counts_q)
    got_counts = sj.read_hashtag_counts(spark, os.path.join(work, "counts"))
    assert sorted((r.tag, r.n) for r in got_counts.collect()) == [("#a", 4), ("#b", 2), ("#c", 1)]


def test_compacted_batches_equal_the_stream_output(spark, sf0001, work):
    from postpulse.streaming.sinks import compact_batches

    got = sj.trending_hashtags_stream(spark, sf0001, work)
    compacted = compact_batches(spark, os.path.join(work, "out"), os.path.join(work, "compacted"), "window_end")
    assert_same(spark_rows(compacted.select("window_end", "rank", "tag", "n")), spark_rows(got), "compacted")


def _posts(spark, rows, folder):
    """Write (status_id, minute, text) as one file of a landing folder."""
    at = "timestamp_seconds(1700000000 - 1700000000 % 1800 + minute * 60)"
    made = spark.createDataFrame([(i, float(m), t) for i, m, t in rows], "status_id long, minute double, text string").selectExpr(
        "status_id", f"{at} created_at", f"{at} received_at", "0L user_id", "'a' screen_name", "text",
        "'en' lang", "'web' source", "cast(null as long) reply_to_id", "cast(null as long) retweet_of_id",
    )
    made.coalesce(1).write.mode("append").parquet(folder)


def test_view_is_empty_after_a_window_without_matches(spark, work, sf0001):
    from postpulse.streaming.sources import status_stream

    lexicon = tb.lexicon(spark, sf0001)
    for folder, rows, expected in (
        ("hit", [(1, 1, "Boston"), (2, 11, "other")], 1),
        ("none", [(1, 1, "Boston"), (2, 61, "other")], 0),
    ):
        landing = os.path.join(work, folder)
        _posts(spark, rows, landing)
        q = sj.start_keyword_sentiment(
            status_stream(spark, landing), lexicon, f"{landing}-out", f"{landing}-ck", trigger=None, view="latest_test"
        )
        sj.run_to_end(q)
        assert spark.table("global_temp.latest_test").count() == expected


def test_archive_keeps_late_arrivals(spark, work):
    from postpulse.streaming.sources import status_stream

    landing = os.path.join(work, "landing")
    for rows in ([(1, 10, "a")], [(2, 20, "b")], [(3, 9.9, "late"), (1, 10, "a")]):
        _posts(spark, rows, landing)
        stream = status_stream(spark, landing)
        sj.run_to_end(sj.start_statuses_archive(stream, f"{work}/archive", f"{work}/ck", trigger=None))
    assert sorted(r.status_id for r in spark.read.parquet(f"{work}/archive").collect()) == [1, 2, 3]


def test_followed_folder_with_a_timed_trigger(spark, sf0001, work):
    landing = f"{work}/landing"
    tb.statuses(spark, sf0001).orderBy("received_at").coalesce(1).write.parquet(landing)
    query = STREAMS["keyword_sentiment"](
        spark, landing, sf0001, f"{work}/out", f"{work}/checkpoint", trigger="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sj.read_keyword_collection(spark, f"{work}/out").drop("processed_at")
    exp = sj.keyword_sentiment_stream(spark, sf0001, f"{work}/once").drop("processed_at")
    assert_same(spark_rows(got), spark_rows(exp), "followed folder")


def test_late_matches_are_stored_within_the_allowed_lateness(spark, work, sf0001):
    from postpulse.streaming.sources import status_stream

    landing = os.path.join(work, "landing")
    for lateness_s, late in ((0, []), (1800, [2])):
        stored = f"{work}/{lateness_s}"
        for part, rows in enumerate(([(1, 10, "Boston")], [(3, 36, "on time")], [(2, 11, "Boston, late")], [(4, 99, "end")], [(5, 180, "end")])):
            _posts(spark, rows, f"{landing}{lateness_s}")
            q = sj.start_keyword_sentiment(
                status_stream(spark, f"{landing}{lateness_s}"), tb.lexicon(spark, sf0001), stored, f"{stored}-ck",
                trigger=None, view=None, lateness_s=lateness_s,
            )
            sj.run_to_end(q)
        first = sj.read_keyword_collection(spark, stored).where(F.minute("window_end") == 15)
        assert sorted(r.status_id for r in first.collect()) == [1, *late]
