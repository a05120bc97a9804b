"""Sentiment summary: negative count, positive count and percent positive.

All counts come from one aggregation pass (``count_if`` per class); the three
metric rows are laid out from that single row, so nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import lexicon as lx
from postpulse.functions.annotations import label_array
from postpulse.functions.metrics import percent_truncated_compat, summary_rows
from postpulse.operators.components import connected_members
from postpulse.operators.dedup import distinct_annotations, distinct_statuses

DEFAULT_MODEL = "tweet_sentiment_a"


def class_counts_from_arrays(labelled: DataFrame, labels_col: str = "labels") -> DataFrame:
    """One row (pos, neg): rows whose label array holds 'positive' / 'negative'.

    A row holding both counts in both; null or empty arrays count in neither.
    """
    return labelled.agg(
        F.count_if(F.coalesce(F.array_contains(labels_col, "positive"), F.lit(False))).alias("pos"),
        F.count_if(F.coalesce(F.array_contains(labels_col, "negative"), F.lit(False))).alias("neg"),
    )


def class_counts_from_labels(labelled: DataFrame, label_col: str = "label") -> DataFrame:
    """One row (pos, neg) from a single-label column."""
    return labelled.agg(
        F.count_if(F.col(label_col) == lx.POSITIVE).alias("pos"),
        F.count_if(F.col(label_col) == lx.NEGATIVE).alias("neg"),
    )


def annotation_summary(annotations: DataFrame, model: str = DEFAULT_MODEL, compat: bool = False) -> DataFrame:
    """Summary over the documents one model annotated (copies of a document once)."""
    docs = distinct_annotations(annotations, model, ["sentiment"]).select(label_array("sentiment").alias("labels"))
    counts = class_counts_from_arrays(docs)
    percent = percent_truncated_compat("pos", "neg") if compat else None
    return summary_rows(counts, percent=percent)


def scored_summary(posts: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Summary over every row of ``posts``; ``scorer`` adds the column ``label``."""
    return summary_rows(class_counts_from_labels(scorer(posts)))


def sentence_summary(posts: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Summary over ``posts`` (status_id, text): a post counts in each class that one of its
    sentences has. ``scorer`` scores sentences (see :mod:`postpulse.plans.sentences`)."""
    from postpulse.plans import model as md
    from postpulse.plans.sentences import sentences

    labelled = scorer(sentences(posts, ["status_id"])).select("status_id", md.label_three_way(F.col("score")).alias("label"))
    per_post = labelled.groupBy("status_id").agg(
        F.bool_or(F.col("label") == lx.POSITIVE).alias("has_pos"), F.bool_or(F.col("label") == lx.NEGATIVE).alias("has_neg")
    )
    return summary_rows(per_post.agg(F.count_if("has_pos").alias("pos"), F.count_if("has_neg").alias("neg")))


def lexicon_summary(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Summary over every row of ``posts``, each scored with the lexicon."""
    return scored_summary(posts, lambda rows: lx.annotate(rows, lexicon))


def status_summary(statuses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Summary over distinct statuses scored with the lexicon."""
    posts = distinct_statuses(statuses, ["text"])
    return lexicon_summary(posts, lexicon)


def score_by_position(docs: DataFrame, lexicon: DataFrame, position: int = 3, key_col: str = "_id") -> DataFrame:
    """(key, labels): a one-label array per document whose text column is at ``position``.

    The text column is found by its 1-based position, whatever its name. Null
    or blank text gives an empty array.
    """
    from postpulse.sources.collections import column_by_position

    text_col = column_by_position(docs, position)
    scored = lx.annotate(
        docs.select(key_col, F.col(text_col).alias("_text")), lexicon, text_col="_text"
    )
    labels = F.when(F.col("label").isNull(), F.array().cast("array<string>")).otherwise(F.array("label"))
    return scored.select(key_col, labels.alias("labels"))


def hourly_sentiment(statuses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per UTC hour of posting: class counts, unlabelled statuses and percent positive."""
    from postpulse.functions.metrics import percent_half_up

    posts = distinct_statuses(statuses, ["text", "created_at"])
    scored = lx.annotate(posts, lexicon)
    out = scored.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count_if(F.col("label") == lx.POSITIVE).alias("positive"),
        F.count_if(F.col("label") == lx.NEGATIVE).alias("negative"),
        F.count_if(F.col("label") == lx.NEUTRAL).alias("neutral"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    )
    return out.withColumn("pct_positive", percent_half_up("positive", "negative"))


def author_sentiment(statuses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per author: statuses, lexicon classes, unlabelled statuses and percent positive.

    A prolific account (a bot writing a tenth of the feed) is one group key; the
    partial aggregate before the shuffle sends one row per author and task, so
    it never gathers its rows in one task.
    """
    from postpulse.functions.metrics import percent_half_up

    posts = distinct_statuses(statuses, ["screen_name", "text"])
    scored = lx.annotate(posts, lexicon)
    out = scored.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(F.col("label") == lx.POSITIVE).alias("positive"),
        F.count_if(F.col("label") == lx.NEGATIVE).alias("negative"),
        F.count_if(F.col("label") == lx.NEUTRAL).alias("neutral"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    )
    return out.withColumn("pct_positive", percent_half_up("positive", "negative"))


def language_sentiment(statuses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per feed language (null is its own group): lexicon classes and percent positive."""
    from postpulse.functions.metrics import percent_half_up

    posts = distinct_statuses(statuses, ["lang", "text"])
    scored = lx.annotate(posts, lexicon)
    out = scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(F.col("label") == lx.POSITIVE).alias("positive"),
        F.count_if(F.col("label") == lx.NEGATIVE).alias("negative"),
        F.count_if(F.col("label") == lx.NEUTRAL).alias("neutral"),
    )
    return out.withColumn("pct_positive", percent_half_up("positive", "negative"))


def conversation_sentiment(statuses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per reply conversation: size, authors, time span, lexicon classes, percent positive.

    A conversation is everything connected by replies, in either direction, also
    through statuses that the table doesn't hold; its id is the smallest in it. A
    status without replies, or that only replies to itself, is in none.
    """
    from postpulse.functions.metrics import percent_half_up

    posts = distinct_statuses(statuses, ["user_id", "created_at", "reply_to_id", "text"])
    replies = posts.where("reply_to_id != status_id").select("status_id", "reply_to_id")
    answered = replies.select("reply_to_id").distinct()
    membership = replies.toDF("member", "bond").union(answered.select("reply_to_id", "reply_to_id"))
    threads = connected_members(membership).toDF("status_id", "conversation_id")
    scored = lx.annotate(posts.join(threads, "status_id"), lexicon)
    out = scored.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_distinct("user_id").alias("authors"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count_if(F.col("label") == lx.POSITIVE).alias("positive"),
        F.count_if(F.col("label") == lx.NEGATIVE).alias("negative"),
        F.count_if(F.col("label") == lx.NEUTRAL).alias("neutral"),
    )
    return out.withColumn("pct_positive", percent_half_up("positive", "negative"))
