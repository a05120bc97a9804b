"""Feed parsing, corpus validation and round trips through files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from postpulse.plans import summary as sm
from postpulse.plans import validation as va
from postpulse.sources import collections as coll
from postpulse.sources import tables as tb
from postpulse.sources.tables import FEED_MESSAGES, LABELLED_TWEETS
from tests.compare import assert_same, spark_rows

T0 = dt.datetime(2025, 3, 10, 0, 0, 0)

# Made-up feed messages covering every rule.
MESSAGES = [
    (1, '{"id": 11, "created_at": "Mon Mar 10 00:00:01 +0000 2025", "text": "short \\u00e9", "user": {"id": 5, "screen_name": "a"}, "lang": "en"}'),
    (2, '{"id": "12", "created_at": "Mon Mar 10 00:00:02 +0000 2025", "text": "cut", "extended_tweet": {"full_text": "cut but whole"}, "user": {"id": "6", "screen_name": "b"}}'),
    (3, '{"id": 11, "created_at": "Mon Mar 10 00:00:01 +0000 2025", "text": "short \\u00e9", "user": {"id": 5, "screen_name": "a"}}'),
    (4, '{"delete": {"status": {"id": 12, "id_str": "12"}, "timestamp_ms": "1"}}'),
    (5, '{"limit": {"track": 3}}'),
    (6, '{"id": 13, "created_at": "Mon Mar 10 00:00'),
    (7, None),
    (8, ""),
    (9, "[1, 2]"),
    (10, '{"id": "abc", "text": "x", "created_at": "Mon Mar 10 00:00:01 +0000 2025"}'),
    (11, '{"id": 1.5, "text": "x", "created_at": "Mon Mar 10 00:00:01 +0000 2025"}'),
    (12, '{"id": 14, "text": null, "created_at": "Mon Mar 10 00:00:01 +0000 2025"}'),
    (13, '{"id": 15, "text": "x", "created_at": "2025-03-10 00:00:01"}'),
    (14, '{"id": 16, "text": "x"}'),
    (15, '{"delete": {"status": {"id_str": "99"}}}'),
    (16, '{"delete": {"status": {"id": "11"}}}'),
]


def feed(spark):
    rows = [(o, o % 16, T0 + dt.timedelta(seconds=o), p) for o, p in MESSAGES]
    return spark.createDataFrame(rows, FEED_MESSAGES)


def test_labelled_validation_reasons(spark):
    rows = [
        ("a", 4, "good", 1.0, "Mon Apr 06 22:19:45 PDT 2009", "q", "u"),
        ("b", 0, "bad", 2.0, "Mon Jan 05 22:19:45 PST 2009", "q", "u"),
        ("c", 1, "x", 3.0, "Mon Apr 06 22:19:45 PDT 2009", "q", "u"),
        ("d", None, "x", 3.0, "Mon Apr 06 22:19:45 PDT 2009", "q", "u"),
        ("e", 2, "  \t", 3.0, "Mon Apr 06 22:19:45 PDT 2009", "q", "u"),
        ("f", 2, "x", 3.0, "NaN", "q", "u"),
        ("g", 2, "x", 3.0, "", "q", "u"),
        ("h", 2, "x", 3.0, None, "q", "u"),
        ("i", 2, "x", 3.0, "Tue Apr 06 22:19:45 PDT 2009", "q", "u"),
        ("j", 2, "x", 3.0, "Mon Apr 31 22:19:45 PDT 2009", "q", "u"),
    ]
    raw = spark.createDataFrame(rows, LABELLED_TWEETS)
    valid = {r._id: r.posted_at for r in va.valid_labelled(raw).collect()}
    assert valid == {"a": dt.datetime(2009, 4, 7, 5, 19, 45), "b": dt.datetime(2009, 1, 6, 6, 19, 45)}
    bad = dict((r._id, r.reason) for r in va.labelled_quarantine(raw).collect())
    assert bad == {"c": "bad_polarity", "d": "bad_polarity", "e": "blank_text", "f": "bad_date", "g": "bad_date",
                   "h": "bad_date", "i": "bad_date", "j": "bad_date"}


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up texts with every character that trips CSV writers.
    texts = [' a, "q" \n b\t ', "", None, "\\N", "x\r\ny", "é😀", "#c", '"', " "]
    df = spark.createDataFrame([(t, i % 5, "positive", i % 2) for i, t in enumerate(texts)], coll.EVALUATION_CSV_SCHEMA)
    path = os.path.join(str(tmp_path), "csv")
    coll.write_csv(df, path)
    back = coll.read_csv(spark, path, coll.EVALUATION_CSV_SCHEMA)
    assert_same(spark_rows(back), spark_rows(df), "csv")


def test_accuracy_job_writes_csv_per_model(spark, sf0001, tmp_path):
    from postpulse import jobs

    out = os.path.join(str(tmp_path), "acc")
    acc = {r.model: r.evaluated for r in jobs.accuracy_evaluation(spark, sf0001, csv_dir=out).collect()}
    from pyspark.sql import types as T

    schema = T.StructType(list(coll.EVALUATION_CSV_SCHEMA.fields) + [T.StructField("model", T.StringType())])
    back = coll.read_csv(spark, out, schema)
    counts = {r.model: r["count"] for r in back.groupBy("model").count().collect()}
    assert counts == {m: n for m, n in acc.items() if n > 0}


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_appended_collections_are_scanned_again(spark, tmp_path, fmt):
    df = spark.createDataFrame([(1, "a"), (2, None)], "_id long, text string")
    for _ in range(2):
        coll.append_to_collection(df, str(tmp_path), "posts", fmt)
    stored = coll.scan_collection(spark, str(tmp_path), "posts", df.schema, fmt)
    assert sorted(stored.collect()) == [(1, "a"), (1, "a"), (2, None), (2, None)]


def test_summary_with_any_scorer(spark):
    posts = spark.createDataFrame([("up",), ("up",), ("down",), (None,)], "text string")
    labels = F.when(F.col("text") == "up", "positive").when(F.col("text") == "down", "negative")
    got = sm.scored_summary(posts, lambda rows: rows.withColumn("label", labels))
    assert sorted(int(r[1]) for r in got.collect()) == [1, 2, 67]


def test_influence_is_joined_without_broadcasts(spark, sf0001):
    from postpulse.plans.authors import author_influence

    plan = author_influence(tb.statuses(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
