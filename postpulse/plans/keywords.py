"""Keyword and followed-term jobs: matches, hopping windows and their sentiment.

A status matches a keyword when its text contains it as a case-sensitive
literal substring (code points, no normalisation, no word boundaries). Windows
are 30 minutes long and end every 5 minutes (multiples of 300 s since the
epoch), so every match lies in six windows.
"""

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import lexicon as lx
from postpulse.functions.metrics import percent_half_up
from postpulse.functions.text import contains_literal
from postpulse.operators.dedup import distinct_statuses
from postpulse.operators.windows import hopping_window_end

DEFAULT_KEYWORD = "Boston"
WINDOW_LENGTH_S = 1800
WINDOW_SLIDE_S = 300


def keyword_matches(statuses: DataFrame, keyword: str = DEFAULT_KEYWORD, columns: list[str] | None = None) -> DataFrame:
    """Distinct statuses whose text contains ``keyword``; the filter reaches the scan."""
    cols = columns if columns is not None else ["text"]
    return distinct_statuses(statuses.where(contains_literal("text", keyword)), cols)


def keyword_filter(statuses: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return keyword_matches(statuses, keyword).select("status_id", "text")


def with_windows(df: DataFrame, ts_col: str = "received_at", length_s: int = WINDOW_LENGTH_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """One row per input row and hopping window holding its ``ts_col``."""
    return df.withColumn("window_end", hopping_window_end(ts_col, length_s, slide_s))


def keyword_windows(statuses: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    matches = keyword_matches(statuses, keyword, ["received_at"])
    return with_windows(matches).select("status_id", "window_end")


def scored_keyword_matches(statuses: DataFrame, lexicon: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """(status_id, received_at, text, label): matches scored once, before windowing."""
    matches = keyword_matches(statuses, keyword, ["received_at", "text"])
    return lx.annotate(matches, lexicon)


def keyword_sentiment(statuses: DataFrame, lexicon: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """(status_id, window_end, text, label) for every match and each of its windows.

    Each match is scored once and then placed in its six windows, not scored
    once per window.
    """
    scored = scored_keyword_matches(statuses, lexicon, keyword)
    return with_windows(scored).select("status_id", "window_end", "text", "label")


def window_class_counts(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """matches / positive / negative / neutral / pct_positive per group of labelled rows."""
    out = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("label") == lx.POSITIVE).alias("positive"),
        F.count_if(F.col("label") == lx.NEGATIVE).alias("negative"),
        F.count_if(F.col("label") == lx.NEUTRAL).alias("neutral"),
    )
    return out.withColumn("pct_positive", percent_half_up("positive", "negative"))


def keyword_window_summary(statuses: DataFrame, lexicon: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return window_class_counts(keyword_sentiment(statuses, lexicon, keyword), ["window_end"])


def latest_window_rows(statuses: DataFrame, lexicon: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """(status_id, text, label) of the latest closed window, without a stamp.

    The latest closed window ends at the last arrival rounded down to a
    multiple of the slide.
    """
    slide_us = WINDOW_SLIDE_S * 1_000_000
    latest_us = statuses.select(F.max(F.unix_micros("received_at"))).scalar()
    end_us = F.floor(latest_us / slide_us) * slide_us
    # Bounds on the column itself, so that the scan can skip other times.
    arrival = F.col("received_at")
    start = F.timestamp_micros(end_us - WINDOW_LENGTH_S * 1_000_000)
    recent = statuses.where(contains_literal("text", keyword)).where(
        (arrival >= start) & (arrival < F.timestamp_micros(end_us))
    )
    scored = lx.annotate(distinct_statuses(recent, ["text"]), lexicon)
    return scored.select("status_id", "text", "label")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Replace the session view ``name`` with ``df`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# --- followed terms ---------------------------------------------------------


# Terms that one automaton holds; a longer list is matched by several.
TERMS_AT_ONCE = 500_000


def _term_matcher(terms: list[tuple[int, str]]):
    """A pandas UDF: text -> ids of the ``terms`` in it, in one pass over the text
    whatever the number of terms. Each task builds the automaton once."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        everywhere = {term_id for term_id, term in terms if not term}
        for term_id, term in terms:
            if term:
                automaton.add_word(term, (*automaton.get(term, ()), term_id))
        automaton.make_automaton()

        def ids(text):
            if text is None:
                return []
            found = set(everywhere)
            if len(automaton):
                for _, hit_ids in automaton.iter(text):
                    found.update(hit_ids)
            return sorted(found)

        for texts in batches:
            yield texts.map(ids)

    return match


def matched_term_ids(text: Column | str, watch_terms: DataFrame) -> Column:
    """Array of the ids of the followed terms that occur in ``text``."""
    rows = watch_terms.where("term is not null").select("term_id", "term").distinct().toLocalIterator()
    found = [F.array().cast("array<bigint>")]
    while block := [(r.term_id, r.term) for r in islice(rows, TERMS_AT_ONCE)]:
        found.append(_term_matcher(block)(text))
    return F.array_distinct(F.concat(*found))


def term_matches(
    statuses: DataFrame, watch_terms: DataFrame, columns: list[str] | None = None, dedup: bool = True
) -> DataFrame:
    """(term_id, status_id, *columns): one row per followed term and matching status.

    No join: the terms travel with the plan, and each status is matched against all
    of them in one pass over its text. ``dedup`` drops copies of a status first; pass
    False for rows already distinct.
    """
    cols = list(columns or [])
    posts = statuses
    if dedup:
        posts = distinct_statuses(statuses, ["text"] + [c for c in cols if c != "text"])
    ids = matched_term_ids("text", watch_terms)
    matched = posts.select("status_id", *[c for c in cols if c != "status_id"], F.explode(ids).alias("term_id"))
    return matched.select("term_id", "status_id", *[c for c in cols if c != "status_id"])


def watch_term_matches(statuses: DataFrame, watch_terms: DataFrame) -> DataFrame:
    return term_matches(statuses, watch_terms)


def watch_term_window_sentiment(statuses: DataFrame, watch_terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per (term_id, window_end): matches and their lexicon classes."""
    posts = distinct_statuses(statuses, ["text", "received_at"])
    scored = lx.annotate(posts, lexicon)
    matched = term_matches(scored, watch_terms, ["received_at", "label"], dedup=False)
    return window_class_counts(with_windows(matched), ["term_id", "window_end"])
