"""Projections of stored model annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.annotations import first_label, label_array
from postpulse.operators.dedup import distinct_annotations
from postpulse.operators.ranking import global_rank

DEFAULT_MODEL = "tweet_sentiment_a"


def annotation_labels(annotations: DataFrame) -> DataFrame:
    """(_id, model, labels): each stored annotation's sentence labels."""
    docs = distinct_annotations(annotations, columns=["sentiment"])
    return docs.select("_id", "model", label_array("sentiment").alias("labels"))


def first_labels(annotations: DataFrame, labelled: DataFrame) -> DataFrame:
    """(_id, model, text, label): each annotated document's text and first label.

    Annotations without a labelled document keep a null text (left join).
    """
    docs = distinct_annotations(annotations, columns=["sentiment"]).select(
        "_id", "model", first_label("sentiment").alias("label")
    )
    texts = labelled.select("_id", "text")
    return docs.join(texts, "_id", "left").select("_id", "model", "text", "label")


def label_distribution(annotations: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """(labels, n, rank): documents per distinct label array, ranked by count.

    Ties go by the labels joined with ',' (code-point order), the null group last.
    """
    docs = distinct_annotations(annotations, model, ["sentiment"]).select(label_array("sentiment").alias("labels"))
    groups = docs.groupBy("labels").agg(F.count(F.lit(1)).alias("n"))
    # Distinct label arrays joined with ',' can collide (["a,b"] and ["a", "b"]);
    # the arrays themselves break what the joined text leaves tied.
    order = [F.desc("n"), F.col("labels").isNull().asc(), F.array_join("labels", ",").asc(), F.col("labels").asc()]
    ranked = global_rank(groups, order)
    return ranked.select("labels", "n", F.col("rank").cast("int").alias("rank"))


def annotation_sentences(annotations: DataFrame) -> DataFrame:
    """One row per sentence: position, offsets, label and positive confidence."""
    docs = distinct_annotations(annotations, columns=["sentiment"])
    flat = docs.select("_id", "model", F.posexplode("sentiment").alias("sentence_no", "s"))
    return flat.select(
        "_id",
        "model",
        F.col("sentence_no").cast("int").alias("sentence_no"),
        F.col("s.begin").alias("begin"),
        F.col("s.end").alias("end"),
        F.col("s.result").alias("label"),
        F.col("s.metadata.positive").try_cast("double").alias("positive_conf"),
    )
