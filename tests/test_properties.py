"""Properties that hold for any input."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

from pyspark.sql import functions as F

from postpulse import jobs
from postpulse.operators.windows import sliding_counts
from postpulse.plans import hashtags as ht
from postpulse.sources import tables as tb
from tests.compare import assert_same, spark_rows

EPOCH = dt.datetime(1970, 1, 1)


def test_class_counts_add_up(spark, sf001):
    hourly = jobs.hourly_sentiment(spark, sf001).agg(
        F.sum(F.col("positive") + F.col("negative") + F.col("neutral") + F.col("unlabelled")).alias("n")
    )
    distinct = tb.statuses(spark, sf001).select("status_id").distinct().count()
    assert hourly.first().n == distinct
    annotated = jobs.lexicon_annotate_statuses(spark, sf001)
    assert annotated.count() == distinct


def test_repartitioning_changes_nothing(spark, sf0001):
    st = tb.statuses(spark, sf0001)
    shuffled = st.repartition(13, F.rand(5))
    assert_same(spark_rows(ht.trending_hashtags(shuffled)), spark_rows(ht.trending_hashtags(st)), "trending")
    assert_same(spark_rows(ht.hashtag_counts(shuffled)), spark_rows(ht.hashtag_counts(st)), "counts")


def test_change_points_equal_spark_window(spark):
    rnd = random.Random(5)
    # Made-up occurrences of a few tags over ten minutes.
    rows = [(f"#t{rnd.randrange(5)}", EPOCH + dt.timedelta(seconds=1_700_000_000 + rnd.uniform(0, 600))) for _ in range(300)]
    df = spark.createDataFrame(rows, "tag string, ts timestamp")
    ours = sliding_counts(df, "tag", "ts", length_s=60, slide_s=20, bucket_s=120)
    native = (
        df.groupBy(F.window("ts", "60 seconds", "20 seconds").alias("w"), "tag")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.end").alias("window_end"), "tag", "n")
    )
    assert_same(spark_rows(ours), spark_rows(native), "sliding vs window")
