"""Streams that compare windows, remove rows and store them in any format."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

from postpulse.plans import authors
from postpulse.plans import sentences as sn
from postpulse.sources import tables as tb
from postpulse.streaming import alerts, sinks
from postpulse.streaming import jobs as sj
from postpulse.streaming.sources import feed_stream, status_stream
from tests.compare import assert_same, spark_rows


def status(at, status_id, text):
    """A made-up feed message."""
    stamp = "Mon Mar 10 00:00:00 +0000 2025"
    return at, json.dumps({"id": status_id, "created_at": stamp, "text": text, "user": {"id": 1, "screen_name": "a"}})


def notice(at, status_id):
    return at, json.dumps({"delete": {"status": {"id": status_id}, "timestamp_ms": "0"}})


def land(spark, folder, offset, messages):
    rows = [(offset + i, 0, float(at), p) for i, (at, p) in enumerate(messages)]
    made = spark.createDataFrame(rows, "msg_offset long, shard int, at double, payload string")
    arrived = "timestamp_seconds(1741564800 + at * 60) as arrived_at"
    made.selectExpr("msg_offset", "shard", arrived, "payload").coalesce(1).write.mode("append").parquet(folder)


BATCHES = [
    [status(1, 1, "Boston is good. bad"), notice(2, 3), status(4, 2, "In Boston"), status(6, 9, "elsewhere")],
    [status(12, 3, "Boston, named before it came"), status(13, 1, "a later copy"), status(14, 4, "Boston bad!"), (15, "{")],
    [notice(31, 2), status(32, 5, "Boston again"), notice(33, 77)],
    [status(70, 6, "Boston, window still open"), notice(71, 4)],
]


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_deleted_statuses_leave_the_collection(spark, scratch, fmt):
    weights = spark.createDataFrame([("good", 900), ("bad", -900)], "feature string, weight int")
    collection = sj.keyword_row_collection(spark, f"{scratch}/collection", fmt)
    gone, offset = set(), 0
    for number, messages in enumerate(BATCHES):
        land(spark, f"{scratch}/landing", offset, messages)
        offset += len(messages)
        stream = feed_stream(spark, f"{scratch}/landing")
        query = sj.start_feed_keyword_collection(
            stream, sn.weighted(weights), collection, f"{scratch}/feed", f"{scratch}/checkpoint", trigger=None
        )
        sinks.run_to_end(query)
        gone |= {json.loads(p)["delete"]["status"]["id"] for _, p in messages if "delete" in p}
        latest = max(at for at, _ in messages)
        sent = {}
        for at, payload in (m for batch in BATCHES[: number + 1] for m in batch):
            if "text" in payload:
                sent.setdefault(json.loads(payload)["id"], (at, json.loads(payload)["text"]))
        expected = {
            (i, end): text
            for i, (at, text) in sent.items()
            for end in range(0, 200, 5)
            if "Boston" in text and i not in gone and end - 30 <= at < end <= latest
        }
        minutes = (F.unix_seconds("window_end") - 1741564800) / 60
        stored = collection.read().withColumn("end", minutes.cast("int")).collect()
        assert {(r.status_id, r.end): r.text for r in stored} == expected and len(stored) == len(expected)
        assert all(r.label == ("positive" if "good" in r.text else "negative" if "bad" in r.text else "neutral") for r in stored)
    rejected = sinks.read_batches(spark, f"{scratch}/feed/quarantine").collect()
    assert [(r.msg_offset, r.reason) for r in rejected] == [(7, "unparsable")]


class FolderOfLines(DataSource):
    """A stand-in for a document database: rows as lines of JSON, one file per task."""

    @classmethod
    def name(cls):
        return "folder_of_lines"

    def schema(self):
        return "status_id long, text string, batch_id long"

    def reader(self, schema):
        return LineReader(self.options["folder"])

    def writer(self, schema, overwrite):
        return LineWriter(self.options["folder"])


class LineReader(DataSourceReader):
    def __init__(self, folder):
        self.folder = folder

    def read(self, partition):
        for file in sorted(Path(self.folder).glob("*")):
            for line in file.read_text().splitlines():
                yield tuple(json.loads(line))


class LineWriter(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        import uuid

        lines = [json.dumps([r.status_id, r.text, r.batch_id]) for r in rows]
        (Path(self.folder) / uuid.uuid4().hex).write_text("\n".join(lines))
        return WriterCommitMessage()


@pytest.mark.parametrize("start, job", [("alerts", "watch_term_alerts"), ("rising", "rising_hashtags_stream")])
def test_alerts_come_once_over_several_batches(spark, sf001, scratch, start, job):
    statuses = tb.statuses(spark, sf001)
    whole = spark_rows(getattr(alerts, job)(spark, sf001, f"{scratch}/whole"))
    for hours in (range(0, 2), range(2, 5), range(5, 99)):
        statuses.where(F.hour("received_at").isin(*hours)).write.mode("append").parquet(f"{scratch}/landing")
        stream = status_stream(spark, f"{scratch}/landing", max_files_per_trigger=None)
        places = (f"{scratch}/out", f"{scratch}/checkpoint", None)
        if start == "alerts":
            query = alerts.start_watch_term_alerts(stream, tb.watch_terms(spark, sf001), tb.lexicon(spark, sf001), *places)
        else:
            query = alerts.start_rising_hashtags(stream, *places)
        sinks.run_to_end(query)
    got = sinks.read_batches(spark, f"{scratch}/out").drop("batch_id", "closed_at")
    assert_same(spark_rows(got), whole, job)


def test_influence_equals_a_dense_solver(spark):
    rng = random.Random(6)
    n = 40
    posts = [(i, rng.randrange(n), None) for i in range(150)]
    posts += [(200 + i, min(rng.randrange(n), rng.randrange(n)), rng.choice([rng.randrange(150), 0, 5000])) for i in range(300)]
    owner = {i: user for i, user, _ in posts}
    users = sorted(set(owner.values()))
    at = {user: k for k, user in enumerate(users)}
    w = np.zeros((len(users), len(users)))
    for _, user, repeated in posts:
        if repeated in owner and owner[repeated] != user:
            w[at[user], at[owner[repeated]]] += 1
    sums = w.sum(axis=1, keepdims=True)
    passed = np.where(sums > 0, w / np.maximum(sums, 1), 1 / len(users))
    expected = np.linalg.solve(np.eye(len(users)) - 0.85 * passed.T, np.full(len(users), 0.15 / len(users)))
    table = spark.createDataFrame(posts + posts[:50], "status_id long, user_id long, retweet_of_id long")
    got = {r.user_id: r for r in authors.author_influence(table).collect()}
    assert got.keys() == set(users) and abs(sum(r.influence for r in got.values()) - 1) < 1e-9
    for user in users:
        assert got[user].repeats == w[:, at[user]].sum()
        assert abs(got[user].influence / expected[at[user]] - 1) < 1e-3
    alone = authors.author_influence(table.where("retweet_of_id is null")).collect()
    assert {round(r.influence * len(alone), 9) for r in alone} == {1.0}
