"""Edge cases on small hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import lexicon as lx
from postpulse.functions.metrics import percent_half_up, percent_truncated_compat
from postpulse.plans import hashtags as ht
from postpulse.plans import keywords as kw
from postpulse.plans import summary as sm
from postpulse.sources.tables import STATUSES, TWEET_ANNOTATIONS
from tests.compare import assert_same, spark_rows

T0 = dt.datetime(2025, 3, 10, 0, 0, 0)


def statuses(spark, rows):
    """rows: (status_id, seconds after T0, text)."""
    data = [
        (sid, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s), 1, "u", text, "en", None, None, None)
        for sid, s, text in rows
    ]
    return spark.createDataFrame(data, STATUSES)


def lexicon(spark):
    return spark.createDataFrame(
        [("love", "positive"), ("great", "positive"), ("good", "positive"), ("kind", "positive"), ("hate", "negative"), ("bad", "negative")],
        "term string, polarity string",
    )


def test_percent_rounding(spark):
    df = spark.createDataFrame([(29, 71), (1, 7), (23, 17), (1, 7), (0, 0), (2, 0)], "p long, n long")
    got = df.select(percent_half_up("p", "n").alias("h"), percent_truncated_compat("p", "n").alias("c")).collect()
    assert [(r.h, r.c) for r in got] == [(29, 28), (13, 13), (58, 57), (13, 13), (None, None), (100, 100)]


def test_hashtag_pieces(spark):
    text = "#a  #A #a, #a # x#b end\n#c"
    got = ht.hashtag_occurrences(statuses(spark, [(1, 0, text), (1, 0, text), (2, 0, None)]))
    rows = sorted((r.position, r.tag) for r in got.collect())
    assert rows == [(0, "#a"), (2, "#A"), (3, "#a,"), (4, "#a"), (5, "#")]


def test_keyword_is_case_sensitive_substring(spark):
    st = statuses(spark, [(1, 0, "Bostonians"), (2, 0, "#Boston"), (3, 0, "boston"), (4, 0, None), (5, 0, "BOSTON")])
    assert sorted(r.status_id for r in kw.keyword_filter(st, "Boston").collect()) == [1, 2]


def test_lexicon_words(spark):
    texts = [
        (1, "I LOVE it, great!!"),
        (2, "Café hate can't"),
        (3, "   "),
        (4, None),
        (5, "good bad"),
        (6, "\u212aind love"),  # the Kelvin sign is not A-Z, so this is not "kind"
        (7, "lovely goodness"),
        (8, "bad\tbad\ngood"),
    ]
    df = spark.createDataFrame(texts, "id long, text string")
    got = lx.annotate(df, lexicon(spark), with_hits=True)
    rows = {r.id: (r.positive_hits, r.negative_hits, r.label) for r in got.collect()}
    assert rows == {
        1: (2, 0, "positive"),
        2: (0, 1, "negative"),
        3: (0, 0, None),
        4: (0, 0, None),
        5: (1, 1, "neutral"),
        6: (1, 0, "positive"),
        7: (0, 0, "neutral"),
        8: (1, 2, "negative"),
    }


def _word(i):
    return "w" + "".join(chr(97 + int(d)) for d in str(i))


def test_large_lexicon(spark):
    terms = spark.range(200_000).selectExpr(
        "concat('w', translate(id, '0123456789', 'abcdefghij')) term", "if(id % 2 = 0, 'positive', 'negative') polarity"
    )
    df = spark.createDataFrame([(f"{_word(4)} {_word(199_998)} {_word(7)} x",)], "text string")
    row = lx.annotate(df, terms, with_hits=True).first()
    assert (row.positive_hits, row.negative_hits, row.label) == (2, 1, "positive")


def test_many_followed_terms_and_the_empty_one(spark):
    terms = spark.createDataFrame(
        [(i, f"term{i}.") for i in range(1_001)] + [(2_000, ""), (2_001, None), (2_002, "term7.")], "term_id long, term string"
    )
    posts = spark.createDataFrame([(1, "a term7. b term1000."), (2, None), (3, "none")], "status_id long, text string")
    got = {(r.status_id, r.term_id) for r in kw.watch_term_matches(posts, terms).collect()}
    assert got == {(1, 7), (1, 1000), (1, 2000), (1, 2002), (3, 2000)}


def test_approximate_trending_keeps_windows_of_rare_tags(spark):
    posts = spark.range(300).selectExpr(
        "id status_id", "concat('#t', id) text", "timestamp_seconds(1700000000) received_at"
    )
    assert ht.trending_hashtags_approx(posts).select("window_end").distinct().count() == 300


def _annotations(spark, rows):
    """rows: (_id, model, list of labels or None)."""

    def sent(labels):
        if labels is None:
            return None
        return [("category", 0, 1, lab, ("0", "0.5", "0.5")) for lab in labels]

    data = [(i, m, T0, sent(labs)) for i, m, labs in rows]
    return spark.createDataFrame(data, TWEET_ANNOTATIONS)


def test_summary_counts_documents_with_both_labels_in_both(spark):
    ann = _annotations(
        spark,
        [("a", "m", ["positive"]), ("b", "m", ["positive"]), ("c", "m", ["positive"]), ("d", "m", ["positive", "negative"]),
         ("d", "m", ["positive", "negative"]), ("e", "m", []), ("f", "m", None), ("g", "other", ["negative"])],
    )
    got = {r.metric: r.value for r in sm.annotation_summary(ann, "m").collect()}
    assert got == {"Number_Negative_Sentiments": 1, "Number_positive_Sentiments": 4, "Percentage of Positive Sentiments": 80}


def test_summary_of_nothing(spark):
    ann = _annotations(spark, [("a", "m", ["neutral"])])
    got = {r.metric: r.value for r in sm.annotation_summary(ann, "m").collect()}
    assert got == {"Number_Negative_Sentiments": 0, "Number_positive_Sentiments": 0, "Percentage of Positive Sentiments": None}


def test_sliding_window_of_one_tag(spark):
    st = statuses(spark, [(1, 0, "#x"), (1, 0, "#x")])
    got = ht.hashtag_sliding_counts(st).collect()
    ends = sorted(int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() - T0.replace(tzinfo=dt.timezone.utc).timestamp()) for r in got)
    assert ends == list(range(1, 301)) and all(r.n == 1 for r in got)


def test_ties_rank_by_tag(spark):
    tags = " ".join(f"#t{i:02d}" for i in range(11))
    top = ht.trending_hashtags(statuses(spark, [(1, 10, tags)])).where(F.col("window_end") == F.lit(T0 + dt.timedelta(seconds=11)))
    assert [(r.rank, r.tag) for r in top.orderBy("rank").collect()] == [(i + 1, f"#t{i:02d}") for i in range(10)]


def test_keyword_in_six_windows(spark):
    st = statuses(spark, [(1, 120, "to Boston")])
    ends = sorted(r.window_end for r in kw.keyword_windows(st, "Boston").collect())
    assert ends == [T0 + dt.timedelta(minutes=m) for m in (5, 10, 15, 20, 25, 30)]
