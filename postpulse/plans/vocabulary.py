"""What words tell: a sentiment lexicon learned from labelled posts, and the words that
come up with followed terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import lexicon as lx
from postpulse.functions.text import words
from postpulse.operators.dedup import distinct_statuses
from postpulse.plans.keywords import matched_term_ids


def corpus_lexicon(labelled: DataFrame, min_documents: int = 5, factor: float = 2) -> DataFrame:
    """(term, polarity, positive_documents, negative_documents): words of at least
    ``min_documents`` posts labelled positive (4) or negative (0) whose share of the posts
    on one side is ``factor`` times that on the other."""
    usable = labelled.where(F.col("polarity").isin(0, 4) & F.col("text").isNotNull())
    positive = F.col("polarity") == 4
    n_positive = usable.select(F.count_if(positive)).scalar()
    n_negative = usable.select(F.count_if(~positive)).scalar()
    held = usable.select("polarity", F.explode(F.array_distinct(words("text"))).alias("term"))
    counts = held.groupBy("term").agg(
        F.count_if(positive).alias("positive_documents"), F.count_if(~positive).alias("negative_documents")
    )
    frequent = counts.where(F.col("positive_documents") + F.col("negative_documents") >= min_documents)
    for_positive, for_negative = F.col("positive_documents") * n_negative, F.col("negative_documents") * n_positive
    polarity = F.when(for_positive >= factor * for_negative, lx.POSITIVE).when(for_negative >= factor * for_positive, lx.NEGATIVE)
    clear = frequent.withColumn("polarity", F.when((n_positive > 0) & (n_negative > 0), polarity))
    return clear.where("polarity is not null").select("term", "polarity", "positive_documents", "negative_documents")


def term_topics(statuses: DataFrame, watch_terms: DataFrame, lexicon: DataFrame, min_statuses: int = 5) -> DataFrame:
    """(term_id, word, statuses, positive, negative, lift): words in at least ``min_statuses``
    of the statuses that match a followed term, with their lexicon classes.

    ``lift`` is the word's share of the term's statuses divided by its share of all: above
    1, it is typical of the term.
    """
    posts = distinct_statuses(statuses, ["text"]).where("text is not null")
    scored = lx.annotate(posts, lexicon).select(
        "label", F.array_distinct(words("text")).alias("words"), matched_term_ids("text", watch_terms).alias("term_ids")
    )
    matches = scored.select("label", "words", F.explode("term_ids").alias("term_id"))
    pairs = matches.select("term_id", "label", F.explode("words").alias("word")).groupBy("term_id", "word").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(F.col("label") == lx.POSITIVE).alias("positive"),
        F.count_if(F.col("label") == lx.NEGATIVE).alias("negative"),
    )
    per_term = matches.groupBy("term_id").agg(F.count(F.lit(1)).alias("of_term"))
    per_word = posts.select(F.explode(F.array_distinct(words("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("of_all"))
    total = posts.select(F.count(F.lit(1))).scalar()
    known = pairs.where(F.col("statuses") >= min_statuses).join(per_term, "term_id").join(per_word, "word")
    lift = (F.col("statuses") / F.col("of_term")) / (F.col("of_all") / total)
    return known.select("term_id", "word", "statuses", "positive", "negative", lift.alias("lift"))
