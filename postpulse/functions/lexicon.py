"""Lexicon sentiment scoring.

Rule: fold A-Z to a-z, take maximal runs of a-z as words, count the words equal
to a positive term and those equal to a negative term (each occurrence counts).
More positive hits gives ``positive``, fewer gives ``negative``, equal gives
``neutral``; null or blank text has no label and zero hits.

The words of a lexicon of common size become two constant sets inside the plan, which
Spark looks up by hash: scoring is a narrow projection without a shuffle, in batch and
on streams. A larger lexicon stays a table that the words of the texts are joined to
(:func:`annotate` decides by its size; both ways give the same labels).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import has_content, words

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"

#: Terms that a query plan holds; a larger lexicon is joined.
PLAN_TERMS = 5_000


@dataclass(frozen=True)
class Lexicon:
    """A word lexicon small enough to travel inside the query plan."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @classmethod
    def from_table(cls, lexicon_df: DataFrame) -> Lexicon:
        """Load a (term, polarity) table. Only terms of letters a-z can equal a word."""
        rows = (
            lexicon_df.where(F.col("polarity").isin(POSITIVE, NEGATIVE) & F.col("term").rlike("^[a-z]+$"))
            .select("term", "polarity")
            .distinct()
            .collect()
        )
        return cls(
            tuple(sorted(r.term for r in rows if r.polarity == POSITIVE)),
            tuple(sorted(r.term for r in rows if r.polarity == NEGATIVE)),
        )

    def hits(self, text: Column | str) -> tuple[Column, Column]:
        """(positive_hits, negative_hits) as int columns; 0 and 0 for null text."""
        ws, content = words(text), has_content(text)
        pos = F.size(F.filter(ws, lambda w: w.isin(*self.positive)))
        neg = F.size(F.filter(ws, lambda w: w.isin(*self.negative)))
        return tuple(F.when(content, n).otherwise(F.lit(0)).cast("int") for n in (pos, neg))

    def score(self, text: Column | str) -> Column:
        """Positive hits minus negative hits; the text is split once."""
        found = F.transform(
            F.array(words(text)),
            lambda ws: F.size(F.filter(ws, lambda w: w.isin(*self.positive)))
            - F.size(F.filter(ws, lambda w: w.isin(*self.negative))),
        )
        return found[0]

    def label(self, text: Column | str) -> Column:
        """The label from the sign of :meth:`score`; the words are split once."""
        by_sign = F.array(F.lit(NEGATIVE), F.lit(NEUTRAL), F.lit(POSITIVE))
        return F.when(has_content(text), F.element_at(by_sign, (F.signum(self.score(text)) + 2).cast("int")))


def label_from_hits(pos: Column, neg: Column, content: Column) -> Column:
    return (
        F.when(~content, F.lit(None).cast("string"))
        .when(pos > neg, F.lit(POSITIVE))
        .when(pos < neg, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def joined_hits(texts: DataFrame, lexicon_df: DataFrame, text_col: str) -> DataFrame:
    """(_text_key, positive_hits, negative_hits) per distinct text of ``texts`` that has
    hits, from a join of its words with the lexicon table."""
    distinct = texts.where(has_content(text_col)).select(text_key(text_col).alias("_text_key"), words(text_col).alias("_words"))
    found = distinct.dropDuplicates(["_text_key"]).select("_text_key", F.explode("_words").alias("term"))
    terms = lexicon_df.where(F.col("polarity").isin(POSITIVE, NEGATIVE)).select("term", "polarity").distinct()
    return found.join(terms, "term").groupBy("_text_key").agg(
        F.count_if(F.col("polarity") == POSITIVE).cast("int").alias("positive_hits"),
        F.count_if(F.col("polarity") == NEGATIVE).cast("int").alias("negative_hits"),
    )


def text_key(text: Column | str) -> Column:
    """128 bits that stand for a text in joins."""
    return F.md5(F.col(text) if isinstance(text, str) else text)


def annotate(
    df: DataFrame,
    lexicon_df: DataFrame,
    text_col: str = "text",
    label_col: str = "label",
    with_hits: bool = False,
    plan_terms: int = PLAN_TERMS,
) -> DataFrame:
    """Add ``label`` (and optionally ``positive_hits`` / ``negative_hits``) to ``df``.

    A lexicon of more than ``plan_terms`` rows is joined instead of becoming part of the plan.
    """
    if lexicon_df.limit(plan_terms + 1).count() > plan_terms:
        hits = joined_hits(df, lexicon_df, text_col)
        scored = df.withColumn("_text_key", text_key(text_col)).join(hits, "_text_key", "left").drop("_text_key")
        pos, neg = (F.coalesce(c, F.lit(0)) for c in ("positive_hits", "negative_hits"))
    else:
        lex = Lexicon.from_table(lexicon_df)
        if not with_hits:
            return df.withColumn(label_col, lex.label(text_col))
        scored = df
        pos, neg = lex.hits(text_col)
    scored = scored.withColumns({"positive_hits": pos, "negative_hits": neg})
    labelled = scored.withColumn(
        label_col, label_from_hits(F.col("positive_hits"), F.col("negative_hits"), has_content(text_col))
    )
    return labelled if with_hits else labelled.drop("positive_hits", "negative_hits")
