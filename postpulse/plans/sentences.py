"""Sentence-level sentiment annotation, in the shape of stored model annotations.

Each document's text is cut into sentences (a run of text up to and including
its closing ``.``, ``!`` or ``?`` marks), each sentence is scored, and the results are
gathered back into one
``array<struct<annotatorType, begin, end, result, metadata>>`` per document,
ordered by position, with inclusive character offsets - the same shape as the
``tweet_annotations.sentiment`` column. Null text gives a null array, blank
text an empty one.

A scorer takes sentences (key columns, ``sentence_no``, ``begin``, ``end``, ``text``) and
returns them with ``score``, the probability that a sentence is positive. There are two:
stored weights of words and word pairs (:func:`weighted`) and a fitted Spark ML pipeline
(:func:`fitted`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.text import words
from postpulse.plans import model as md
from postpulse.sources.tables import ANNOTATION

Scorer = Callable[[DataFrame], DataFrame]

# Pieces that tile any text: a run without closing marks plus its marks, or marks alone.
SENTENCE_PIECE = r"[^.!?]+[.!?]*|[.!?]+"
ANNOTATOR_TYPE = "category"


def sentences(docs: DataFrame, key_cols: list[str]) -> DataFrame:
    """(*key_cols, sentence_no, begin, end, text): trimmed sentences with inclusive
    offsets, numbered from 0. Offsets are one running sum per document."""
    pieces = docs.select(*key_cols, F.posexplode(F.regexp_extract_all("text", F.lit(SENTENCE_PIECE), 0)).alias("nth", "piece"))
    in_order = Window.partitionBy(*key_cols).orderBy("nth")
    placed = pieces.select(
        *key_cols,
        "nth",
        F.sum(F.length("piece")).over(in_order).alias("piece_end"),
        F.regexp_replace("piece", r"^\s+", "").alias("piece"),
    )
    begin = F.col("piece_end") - F.length("piece")
    trimmed = placed.select(*key_cols, "nth", begin.alias("begin"), F.regexp_replace("piece", r"\s+$", "").alias("text"))
    return trimmed.where(F.length("text") > 0).select(
        *key_cols,
        (F.row_number().over(in_order) - 1).alias("sentence_no"),
        F.col("begin").cast("int").alias("begin"),
        (F.col("begin") + F.length("text") - 1).cast("int").alias("end"),
        "text",
    )


def sentence_features(text: Column | str) -> Column:
    """The words of a sentence and its pairs of neighbouring words, joined by a space."""
    ws = words(text)
    pairs = F.zip_with(ws, F.slice(ws, 2, F.greatest(F.size(ws), F.lit(1))), lambda a, b: F.concat_ws(" ", a, F.coalesce(b, F.lit(""))))
    # The last word has no neighbour, and its pair ends with the space.
    return F.concat(ws, F.filter(pairs, lambda p: ~F.endswith(p, F.lit(" "))))


def weighted(weights: DataFrame) -> Scorer:
    """A scorer from a table (feature, weight): thousandths of the log-odds of positive
    that each occurrence of a word or word pair adds to its sentence.

    Features meet their weights in a join and are summed per sentence before anything is
    sent, so the table can have any size.
    """
    known = weights.groupBy("feature").agg(F.sum("weight").alias("weight"))

    def score(rows: DataFrame) -> DataFrame:
        kept = [c for c in rows.columns if c != "text"]
        features = rows.select(*kept, F.explode_outer(sentence_features("text")).alias("feature"))
        total = F.coalesce(F.sum("weight"), F.lit(0)) / 1000.0
        summed = features.join(known, "feature", "left").groupBy(*kept).agg(total.alias("log_odds"))
        return summed.select(*kept, (1.0 / (1.0 + F.exp(-F.col("log_odds")))).alias("score"))

    return score


def fitted(model: PipelineModel) -> Scorer:
    """A scorer from a fitted Spark ML sentiment pipeline."""
    return lambda rows: md.positive_probability(model, rows)


def annotate_sentences(docs: DataFrame, scorer: Scorer, key_cols: list[str], threshold: float = md.DEFAULT_THRESHOLD) -> DataFrame:
    """``docs`` plus ``sentiment``: one annotation per sentence of ``text``.

    A sentence is positive or negative if that is at least ``threshold`` likely, else
    neutral. ``key_cols`` identify a document.
    """
    scored = scorer(sentences(docs, key_cols))
    ann = F.struct(
        F.lit(ANNOTATOR_TYPE).alias("annotatorType"),
        F.col("begin"),
        F.col("end"),
        md.label_three_way(F.col("score"), threshold).alias("result"),
        F.struct(
            F.col("sentence_no").cast("string").alias("sentence"),
            F.format_number(F.col("score"), 6).alias("positive"),
            F.format_number(F.lit(1.0) - F.col("score"), 6).alias("negative"),
        ).alias("metadata"),
    ).cast(ANNOTATION)
    per_doc = scored.groupBy(*key_cols).agg(F.collect_list(F.struct(F.col("begin").alias("_b"), ann.alias("a"))).alias("_l"))
    per_doc = per_doc.select(*key_cols, F.transform(F.array_sort("_l"), lambda x: x["a"]).alias("_s"))
    out = docs.join(per_doc, key_cols, "left")
    empty = F.array().cast(T.ArrayType(ANNOTATION))
    sentiment = F.when(F.col("text").isNull(), F.lit(None).cast(T.ArrayType(ANNOTATION))).otherwise(
        F.coalesce(F.col("_s"), empty)
    )
    return out.withColumn("sentiment", sentiment).drop("_s")


def documents_from(labelled: DataFrame, statuses: DataFrame) -> DataFrame:
    """(source, doc_id, text): labelled documents and distinct statuses together."""
    a = labelled.select(F.lit("labelled_tweets").alias("source"), F.col("_id").alias("doc_id"), "text")
    b = statuses.dropDuplicates(["status_id"]).select(
        F.lit("statuses").alias("source"), F.col("status_id").cast("string").alias("doc_id"), "text"
    )
    return a.unionByName(b)
