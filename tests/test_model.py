"""Trained and caller-supplied models: quality bars and persistence."""

from __future__ import annotations

import math
import os
import re
from itertools import groupby
from pyspark.sql import functions as F

from postpulse import jobs
from postpulse.sources import tables as tb


def test_status_scores_agree_with_lexicon(spark, sf001, tmp_path):
    scored = jobs.sentiment_model_score_statuses(spark, sf001, model_dir=os.path.join(str(tmp_path), "m"))
    lex = jobs.lexicon_annotate_statuses(spark, sf001).select("status_id", F.col("label").alias("lex"))
    both = scored.join(lex, "status_id").where((F.col("label") != "neutral") & (F.col("lex") != "neutral"))
    agree = both.where(F.col("label") == F.col("lex")).count() / both.count()
    assert agree >= 0.70
    assert scored.count() == tb.statuses(spark, sf001).select("status_id").distinct().count()


def test_caller_model_keeps_columns(spark, sf0001):
    out = jobs.caller_model_score(spark, sf0001)
    cols = tb.statuses(spark, sf0001).columns
    assert out.columns[: len(cols)] == cols and {"score", "label"} <= set(out.columns)
    assert out.where(F.col("text").isNull() & F.col("score").isNotNull()).count() == 0


# Made-up weights and posts.
WEIGHTS = {"good": 900, "not good": -2500, "bad": -700, "so bad": 300, "a": 10, "good good": 50}
POSTS = [
    "Good. Not good! so BAD", "not  good", "good-good good", "a", "...", "", " ", None, "bad? bad. Good", "\u00c9good bad",
    "x" * 3000 + ". good! " * 400,
]


def plain_labels(text):
    """The labels of a text's sentences, by a plain reading of the weights."""
    labels = []
    for piece in re.findall(r"[^.!?]+[.!?]*|[.!?]+", text or ""):
        if piece.strip():
            folded = "".join(c.lower() if c.isascii() else c for c in piece)
            ws = re.findall("[a-z]+", folded)
            total = sum(WEIGHTS.get(f, 0) for f in ws + [" ".join(pair) for pair in zip(ws, ws[1:])])
            p = 1 / (1 + math.exp(-total / 1000))
            labels.append("positive" if p >= 0.6 else "negative" if p <= 0.4 else "neutral")
    return labels


def test_stored_sentence_model(spark):
    from postpulse.plans import sentences as sn
    from postpulse.plans import summary as sm

    weights = spark.createDataFrame(list(WEIGHTS.items()), "feature string, weight int")
    posts = spark.createDataFrame(list(enumerate(POSTS)), "status_id long, text string")
    out = sn.annotate_sentences(posts, sn.weighted(weights), ["status_id"]).orderBy("status_id").collect()
    assert [None if r.sentiment is None else [a.result for a in r.sentiment] for r in out] == [
        None if text is None else plain_labels(text) for text in POSTS
    ]
    neg, pos = (sum(c in plain_labels(t) for t in POSTS) for c in ("negative", "positive"))
    rows = {r.metric: r.value for r in sm.sentence_summary(posts, sn.weighted(weights)).collect()}
    assert list(rows.values())[:2] == [neg, pos]


def test_summary_takes_any_scorer(spark, sf0001):
    lexicon = jobs.model_sentiment_summary(spark, sf0001, scorer="lexicon").collect()
    assert lexicon == jobs.sentiment_summary_statuses(spark, sf0001).collect()
    for scorer in ("stored", "trained"):
        assert jobs.model_sentiment_summary(spark, sf0001, scorer=scorer).count() == 3
