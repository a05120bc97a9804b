"""Window and ranking operators against brute force on made-up occurrences."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.operators.ranking import global_rank
from postpulse.operators.windows import sliding_counts
from postpulse.plans import hashtags as ht

EPOCH = dt.datetime(1970, 1, 1)


def brute(occ, length, slide=1):
    """{(end, key): n} by checking every window that could hold each occurrence."""
    out = Counter()
    for key, t in occ:
        q = int(t // slide)
        for j in range(1, length // slide + 1):
            out[((q + j) * slide, key)] += 1
    return out


def random_occurrences(seed, n=400, span=4000, keys=6):
    rnd = random.Random(seed)
    occ = []
    for _ in range(n):
        key = "#hot" if rnd.random() < 0.35 else f"#k{rnd.randrange(keys)}"
        occ.append((key, rnd.uniform(0, span)))
    # An occurrence exactly on a second, and several at one instant.
    occ += [("#edge", 1000.0), ("#edge", 1000.0), ("#edge", 1299.999999)]
    return occ


def test_batch_sliding_counts_equal_brute_force(spark):
    for length, slide, bucket in [(300, 1, 3600), (300, 1, 500), (60, 5, 100), (300, 1, 300), (300, 1, 60), (300, 1, 7)]:
        occ = random_occurrences(length + slide + bucket)
        df = spark.createDataFrame(
            [(k, EPOCH + dt.timedelta(microseconds=int(round(t * 1_000_000)))) for k, t in occ], "tag string, ts timestamp"
        )
        got = sliding_counts(df, "tag", "ts", length, slide, bucket_s=bucket)
        rows = {(int((r.window_end - EPOCH).total_seconds()), r.tag): r.n for r in got.collect()}
        exp = brute([(k, round(t * 1_000_000) / 1_000_000) for k, t in occ], length, slide)
        assert rows == dict(exp), (length, slide, bucket)


def test_global_rank_equals_sort(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randrange(20), f"s{rnd.randrange(50):02d}") for i in range(500)]
    df = spark.createDataFrame(data, "id long, n long, s string").repartition(7)
    ranked = global_rank(df, [F.desc("n"), F.asc("s"), F.asc("id")])
    got = [r.id for r in ranked.orderBy("rank").collect()]
    exp = [i for i, _, _ in sorted(data, key=lambda r: (-r[1], r[2], r[0]))]
    assert got == exp
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, 501))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_trending_meets_its_bounds(spark, folder):
    import os

    from pyspark.sql import Window

    from postpulse.plans import hashtags as ht
    from postpulse.sources import tables as tb
    from tests.conftest import data_root

    st = tb.statuses(spark, os.path.join(data_root(), folder))
    approx = ht.trending_hashtags_approx(st, eps=0.01).cache()
    exact = ht.hashtag_sliding_counts(st).withColumnRenamed("n", "t")
    w = Window.partitionBy("window_end")
    ranked = exact.withColumn("W", F.sum("t").over(w)).withColumn(
        "r", F.row_number().over(w.orderBy(F.desc("t"), "tag"))
    )
    t10 = ranked.groupBy("window_end").agg(
        F.coalesce(F.max(F.when(F.col("r") == 10, F.col("t"))), F.lit(0)).alias("T10"), F.first("W").alias("W")
    )
    stats = exact.join(t10, "window_end")
    # At most k rows per window, each tag once, ranks 1..n.
    per_window = approx.groupBy("window_end").agg(F.count("*").alias("rows"), F.countDistinct("tag").alias("tags"), F.max("rank").alias("mx"))
    assert per_window.where((F.col("rows") > 10) | (F.col("tags") != F.col("rows")) | (F.col("mx") != F.col("rows"))).count() == 0
    # Every listed count is within eps * W of the true count (here: equal).
    listed = approx.join(stats, ["window_end", "tag"], "left")
    assert listed.where(F.col("t").isNull() | (F.abs(F.col("n") - F.col("t")) > 0.01 * F.col("W"))).count() == 0
    # Every tag far enough above the tenth count is listed.
    required = stats.where(F.col("t") > F.col("T10") + 0.02 * F.col("W"))
    assert required.join(approx, ["window_end", "tag"], "left_anti").count() == 0
    # Windows with a tag are present.
    assert exact.select("window_end").distinct().join(approx, "window_end", "left_anti").count() == 0


def test_pruned_trending_equals_full_ranking(spark):
    from postpulse.plans import hashtags as ht

    rnd = random.Random(11)
    # Made-up posts: a few busy tags and a long tail, several per second at times.
    rows = []
    for i in range(1500):
        t = EPOCH + dt.timedelta(seconds=rnd.uniform(0, 3000))
        tags = " ".join(f"#b{rnd.randrange(4)}" if rnd.random() < 0.5 else f"#r{rnd.randrange(400)}" for _ in range(rnd.randrange(1, 4)))
        rows.append((i, t, t, 1, "u", tags, None, None, None, None))
    from postpulse.sources.tables import STATUSES

    st = spark.createDataFrame(rows, STATUSES)
    full = ht.trending_hashtags(st, block_s=0)
    pruned = ht.trending_hashtags(st, block_s=60)
    assert sorted(full.collect()) == sorted(pruned.collect())


@pytest.mark.parametrize("block_s", [0, 60])
def test_top_tags_of_some_windows(spark, block_s):
    occ = random_occurrences(5, n=1500, span=1500, keys=30)
    rows = spark.createDataFrame([(k, t) for k, t in occ], "tag string, at double").selectExpr("tag", "timestamp_micros(bigint(at * 1000000)) ts")
    everything = ht.top_tags_of_windows(rows, k=4, block_s=block_s)
    ends = sorted({int(r.window_end.timestamp()) for r in everything.select("window_end").distinct().collect()})
    for after, until in ((ends[0] - 5, ends[0]), (ends[300], ends[301]), (ends[77], ends[700]), (ends[-3], ends[-1] + 999)):
        end = F.unix_seconds("window_end")
        expected = everything.where((end > after) & (end <= until))
        got = ht.top_tags_of_windows(rows, k=4, block_s=block_s, ends=(after, until))
        assert sorted(got.collect()) == sorted(expected.collect()) != []
