"""Hashtag jobs: extraction, counts, co-occurrence, sentiment and trending windows.

A tag is a piece of the text split on the space character U+0020 that starts
with ``#``, exactly as written: case, trailing punctuation, inner newlines and
a bare ``#`` are kept; repeats in one status count each time. Copies of a
status (same ``status_id``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import lexicon as lx
from postpulse.functions.metrics import percent_half_up
from postpulse.functions.text import contains_literal, distinct_hashtags, hashtags, space_pieces
from postpulse.operators.dedup import distinct_statuses
from postpulse.operators.windows import rank_within, sliding_counts

TREND_LENGTH_S = 300
TREND_SLIDE_S = 1
TOP_K = 10


def hashtag_occurrences(statuses: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """(status_id, position, tag, *extra_cols): one row per tag occurrence."""
    extra = list(extra_cols or [])
    posts = distinct_statuses(statuses, ["text"] + extra)
    pieces = posts.select("status_id", *extra, F.posexplode(space_pieces("text")).alias("position", "tag"))
    return pieces.where(F.col("tag").startswith("#")).select(
        "status_id", F.col("position").cast("int").alias("position"), "tag", *extra
    )


def hashtag_counts(statuses: DataFrame) -> DataFrame:
    """(tag, n) over all distinct statuses; partial counts are combined map-side."""
    posts = distinct_statuses(statuses, ["text"])
    tags = posts.select(F.explode(hashtags("text")).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_counts_approx(statuses: DataFrame, support: float = 0.001) -> DataFrame:
    """The tags holding at least ``support`` of all occurrences, with their counts.

    The counts are exact (map-side combined, so a hot tag costs one row per
    task); only tags below the support threshold are dropped from the report,
    which keeps the answer within any additive error bound.
    """
    counts = hashtag_counts(statuses)
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total)


def hashtag_pairs(statuses: DataFrame) -> DataFrame:
    """(tag_a, tag_b, n): statuses holding both of two different tags.

    Pairs are formed inside one status (its distinct tags crossed with
    themselves), so the work is quadratic only in the tags of one post.
    """
    posts = distinct_statuses(statuses, ["text"])
    tags = posts.select(distinct_hashtags("text").alias("tags")).where(F.size("tags") >= 2)
    pairs = tags.select(
        F.explode(
            F.flatten(
                F.transform(
                    "tags",
                    lambda a: F.transform(
                        F.filter("tags", lambda b: a < b),
                        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("n")
    )


def hashtag_sentiment(statuses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per tag: statuses using it and their lexicon classes, with the percent positive."""
    posts = distinct_statuses(statuses, ["text"])
    scored = lx.annotate(posts, lexicon)
    tagged = scored.select(F.explode(distinct_hashtags("text")).alias("tag"), "label")
    out = tagged.groupBy("tag").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(F.col("label") == lx.POSITIVE).alias("positive"),
        F.count_if(F.col("label") == lx.NEGATIVE).alias("negative"),
        F.count_if(F.col("label") == lx.NEUTRAL).alias("neutral"),
    )
    return out.withColumn("pct_positive", percent_half_up("positive", "negative"))


def keyword_top_hashtags(statuses: DataFrame, keyword: str = "Boston", k: int = TOP_K) -> DataFrame:
    """(rank, tag, n): the k tags used most in statuses that mention ``keyword``."""
    posts = distinct_statuses(statuses.where(contains_literal("text", keyword)), ["text"])
    tags = posts.select(F.explode(hashtags("text")).alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    # A top-k report: TakeOrderedAndProject keeps k rows per task, then k overall.
    top = counts.orderBy(F.desc("n"), F.asc("tag")).limit(k)
    return rank_within(top.withColumn("_g", F.lit(0)), ["_g"], [F.desc("n"), F.asc("tag")]).select(
        F.col("rank").cast("int").alias("rank"), "tag", "n"
    )


def tag_occurrence_times(statuses: DataFrame, ts_col: str = "received_at") -> DataFrame:
    """(tag, ts): one row per tag occurrence of each distinct status."""
    posts = distinct_statuses(statuses, ["text", ts_col])
    return posts.select(F.explode(hashtags("text")).alias("tag"), F.col(ts_col).alias("ts"))


def hashtag_sliding_counts(
    statuses: DataFrame,
    length_s: int = TREND_LENGTH_S,
    slide_s: int = TREND_SLIDE_S,
    ts_col: str = "received_at",
) -> DataFrame:
    """(window_end, tag, n) for every window with n > 0."""
    occ = tag_occurrence_times(statuses, ts_col)
    return sliding_counts(occ, "tag", "ts", length_s, slide_s)


def top_tags_per_window(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """(window_end, rank, tag, n): the k largest counts of each window, ties by tag."""
    ranked = rank_within(counts, ["window_end"], [F.desc("n"), F.asc("tag")], k)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "tag", "n")


def rank_candidates(occ: DataFrame, k: int, length_s: int, block_s: int, eps: float | None = None) -> DataFrame:
    """(_key, _b): the tags that can still rank in the top k of some window of block b.

    Block b holds the windows ending in [b * block_s, (b + 1) * block_s). Every
    such window contains the whole blocks b-n+1 .. b-1 (n = length / block)
    and lies within blocks b-n .. b, so a tag's counts there are a lower and an
    upper bound of its count in each of the block's windows. If k tags have a
    lower bound at least L, a tag whose upper bound is below L is beaten by k
    tags in every window of the block and is skipped; the ranking of the rest
    is unchanged, so the top k stay exact.

    With ``eps`` a tag is also skipped when its upper bound is at most ``eps``
    times the smallest total of the block's windows: the approximate ranking
    need not list such a tag (see :func:`trending_hashtags_approx`). That holds only
    for blocks where some other tag is present in every window, so that no window
    loses all of its tags.
    """
    n = length_s // block_s
    blk = F.floor(F.unix_micros("ts") / F.lit(block_s * 1_000_000)).cast("long")
    per_block = occ.groupBy(F.col("tag").alias("_key"), blk.alias("_j")).agg(F.count(F.lit(1)).alias("c"))
    contrib = per_block.select("_key", "_j", "c", F.explode(F.sequence(F.col("_j"), F.col("_j") + n)).alias("_b"))
    in_lower = (F.col("_b") >= F.col("_j") + 1) & (F.col("_b") <= F.col("_j") + n - 1)
    bounds = contrib.groupBy("_key", "_b").agg(
        F.sum("c").alias("upper"), F.sum(F.when(in_lower, F.col("c")).otherwise(F.lit(0))).alias("lower")
    )
    kth = (
        rank_within(bounds, ["_b"], [F.desc("lower"), F.asc("_key")], k)
        .where(F.col("rank") == k)
        .select("_b", F.col("lower").alias("kth_lower"))
    )
    kept = bounds.join(kth, "_b", "left").where(F.col("upper") >= F.coalesce(F.col("kth_lower"), F.lit(0)))
    if eps is not None:
        totals = sliding_counts(occ.select(F.lit("*").alias("_all"), "ts"), "_all", "ts", length_s, 1, bucket_s=length_s)
        block_of_end = F.floor(F.unix_seconds("window_end") / F.lit(block_s)).cast("long")
        w_min = totals.groupBy(block_of_end.alias("_b")).agg(F.min("n").alias("w_min"))
        kept = kept.join(w_min, "_b").withColumn("frequent", F.col("upper") > F.lit(eps) * F.col("w_min"))
        always = kept.where("frequent and lower > 0").select("_b").distinct().withColumn("filled", F.lit(True))
        kept = kept.join(always, "_b", "left").where(F.col("frequent") | F.col("filled").isNull())
    return kept.select("_key", "_b")


def top_tags_of_windows(
    occ: DataFrame,
    length_s: int = TREND_LENGTH_S,
    slide_s: int = TREND_SLIDE_S,
    k: int = TOP_K,
    block_s: int = 60,
    ends: tuple[int, int] | None = None,
) -> DataFrame:
    """Top k tags of every sliding window over the uses ``occ`` (tag, ts).

    Tags that provably cannot reach the top k of a block of windows (see
    :func:`rank_candidates`) are left out before the per-window counts are
    built; with a one-second slide this skips most of the long tail of rare
    tags. ``block_s=0`` builds every count. ``ends`` = (after, until) asks only for windows
    that end within these seconds since 1970; other blocks are not built.
    """
    keep = None
    bucket_s = 3600
    if slide_s == 1 and block_s and not length_s % block_s:
        bucket_s = block_s
        keep = rank_candidates(occ, k, length_s, block_s)
        if ends:
            keep = keep.where(F.col("_b").between((ends[0] + 1) // block_s, ends[1] // block_s))
    counts = sliding_counts(occ, "tag", "ts", length_s, slide_s, bucket_s=bucket_s, keep=keep)
    if ends:
        end = F.unix_seconds("window_end")
        counts = counts.where((end > ends[0]) & (end <= ends[1]))
    return top_tags_per_window(counts, k)


def trending_hashtags(
    statuses: DataFrame,
    length_s: int = TREND_LENGTH_S,
    slide_s: int = TREND_SLIDE_S,
    k: int = TOP_K,
    ts_col: str = "received_at",
    block_s: int = 60,
) -> DataFrame:
    """Top k tags of every sliding window that holds a tag, copies of a status counting once."""
    return top_tags_of_windows(tag_occurrence_times(statuses, ts_col), length_s, slide_s, k, block_s)


def trending_now(statuses: DataFrame, length_s: int = TREND_LENGTH_S, k: int = TOP_K) -> DataFrame:
    """Top k tags of the latest closed window, ending at the last arrival's whole second."""
    latest_s = F.floor(statuses.select(F.max(F.unix_micros("received_at"))).scalar() / 1_000_000)
    end_us = latest_s * 1_000_000
    # Bounds on the column itself, so that the scan can skip other times.
    arrival = F.col("received_at")
    recent = statuses.where(
        (arrival >= F.timestamp_micros(end_us - length_s * 1_000_000)) & (arrival < F.timestamp_micros(end_us))
    )
    occ = tag_occurrence_times(recent)
    counts = occ.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("tag")).limit(k)
    ranked = rank_within(top.withColumn("_g", F.lit(0)), ["_g"], [F.desc("n"), F.asc("tag")])
    return ranked.select(F.timestamp_seconds(latest_s).alias("window_end"), F.col("rank").cast("int").alias("rank"), "tag", "n")


def trending_hashtags_event_time(
    statuses: DataFrame,
    lateness_s: int = 3600,
    length_s: int = TREND_LENGTH_S,
    slide_s: int = TREND_SLIDE_S,
    k: int = TOP_K,
) -> DataFrame:
    """Trending by posting time, ignoring statuses that arrive more than ``lateness_s`` late.

    Only windows already final under that lateness are reported: those ending
    at most ``lateness_s`` before the latest posting time of a kept status.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    kept = statuses.where(delay <= F.lit(lateness_s * 1_000_000))
    latest_us = kept.select(F.max(F.unix_micros("created_at"))).scalar()
    top = trending_hashtags(kept, length_s, slide_s, k, ts_col="created_at")
    return top.where(F.unix_micros("window_end") <= latest_us - lateness_s * 1_000_000)


def hashtag_reach_approx(statuses: DataFrame) -> DataFrame:
    """(hour, tag, authors): the distinct authors per posting hour and tag.

    Most tags have few authors in an hour, for which a sketch is far larger than the
    authors themselves. They are counted exactly in two steps: distinct (hour, tag,
    author) rows, combined map-side and spread by all three, then rows per tag.
    """
    posts = distinct_statuses(statuses, ["text", "created_at", "user_id"])
    tagged = posts.select(
        F.date_trunc("hour", "created_at").alias("hour"),
        F.explode(distinct_hashtags("text")).alias("tag"),
        "user_id",
    )
    return tagged.distinct().groupBy("hour", "tag").agg(F.count("user_id").alias("authors"))


def retweet_counts(statuses: DataFrame) -> DataFrame:
    """Per repeated status: how many distinct statuses repeat it and by how many authors.

    Repeats are counted per original id before anything else, so a viral post
    is one partially aggregated group, never a join key holding all its repeats.
    """
    posts = distinct_statuses(statuses, ["retweet_of_id", "user_id"]).where(F.col("retweet_of_id").isNotNull())
    return posts.groupBy(F.col("retweet_of_id").alias("status_id")).agg(
        F.count(F.lit(1)).alias("retweets"),
        F.countDistinct("user_id").alias("retweeters"),
    )


def trending_hashtags_approx(
    statuses: DataFrame,
    eps: float = 0.01,
    length_s: int = TREND_LENGTH_S,
    k: int = TOP_K,
    ts_col: str = "received_at",
    block_s: int = 60,
) -> DataFrame:
    """Top k tags of every window ending each second, within an additive error of eps * W.

    On top of the exact candidate rule of :func:`rank_candidates`, a tag is
    skipped for a block of windows when its count over the whole span those
    windows read is at most ``eps`` times the smallest window total W of the
    block. A skipped tag has t <= eps * W in every such window, so it is never
    one the answer must list (those have t > T10 + 2 eps W); every count that is
    reported is exact. In a busy feed most tags are rare, so far fewer
    (tag, window) rows are built.
    """
    occ = tag_occurrence_times(statuses, ts_col)
    keep = rank_candidates(occ, k, length_s, block_s, eps=eps)
    counts = sliding_counts(occ, "tag", "ts", length_s, 1, bucket_s=block_s, keep=keep)
    return top_tags_per_window(counts, k)


def mention_counts(statuses: DataFrame) -> DataFrame:
    """(handle, mentions, statuses): how often each handle is mentioned, and in how many statuses."""
    from postpulse.functions.text import mentions

    posts = distinct_statuses(statuses, ["text"])
    rows = posts.select("status_id", F.explode(mentions("text")).alias("handle"))
    return rows.groupBy("handle").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("status_id").alias("statuses")
    )
