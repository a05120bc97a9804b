"""Influence of authors: how much an author is repeated by authors who are repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.dedup import distinct_statuses
from postpulse.session import run_dir

DAMPING = 0.85
#: Largest relative error of an author's influence.
TOLERANCE = 1e-4


def repeat_counts(statuses: DataFrame) -> DataFrame:
    """(repeater, author, n): how many of an author's statuses another author repeats.

    Repeats of one status are counted per repeater before they meet the status, so a viral
    one costs a row per repeater.
    """
    posts = distinct_statuses(statuses, ["user_id", "retweet_of_id"])
    repeats = posts.where("retweet_of_id is not null").groupBy("retweet_of_id", F.col("user_id").alias("repeater")).count()
    owners = posts.select(F.col("status_id").alias("retweet_of_id"), F.col("user_id").alias("author"))
    known = repeats.join(owners.hint("merge"), "retweet_of_id").where("repeater != author")
    return known.groupBy("repeater", "author").agg(F.sum("count").alias("n"))


def author_influence(statuses: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(user_id, repeats, influence) of every author; influence sums to 1.

    An author passes on the share ``damping`` of their influence to the authors that they
    repeat, in proportion to the repeats; all other influence is spread evenly. Up to
    the common factor, influence is therefore 1 plus what arrives over one repeat, over two
    and so on. Each round adds the next of these terms; once none exceeds ``tolerance``, the
    terms left out change no author's influence by a larger share than that. The terms are
    joined by shuffles: as broadcasts, those of all rounds would go through the driver.
    """
    spark = statuses.sparkSession
    folder = run_dir(spark, "author_influence")
    repeat_counts(statuses).write.parquet(f"{folder}/repeats")
    repeats = spark.read.parquet(f"{folder}/repeats")
    all_repeats = repeats.groupBy("repeater").agg(F.sum("n").alias("total"))
    repeats.join(all_repeats.hint("merge"), "repeater").select("repeater", "author", (damping * F.col("n") / F.col("total")).alias("share")).write.parquet(
        f"{folder}/shares"
    )
    shares = spark.read.parquet(f"{folder}/shares")

    passed, number = shares.groupBy("author").agg(F.sum("share").alias("term")), 0
    while True:
        passed.write.parquet(f"{folder}/terms/round={number}")
        term = spark.read.parquet(f"{folder}/terms/round={number}")
        if (term.agg(F.max("term")).first()[0] or 0) <= tolerance:
            break
        sent = shares.join(term.withColumnRenamed("author", "repeater").hint("merge"), "repeater")
        passed, number = sent.groupBy("author").agg(F.sum(F.col("share") * F.col("term")).alias("term")), number + 1

    arrived = spark.read.parquet(f"{folder}/terms").groupBy("author").agg(F.sum("term").alias("arrived"))
    counts = repeats.groupBy("author").agg(F.sum("n").alias("repeats"))
    authors = statuses.select(F.col("user_id").alias("author")).distinct()
    weight = authors.join(counts.hint("merge"), "author", "left").join(arrived.hint("merge"), "author", "left").select(
        F.col("author").alias("user_id"), F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"),
        (1 + F.coalesce("arrived", F.lit(0.0))).alias("weight"),
    )
    total = weight.agg(F.sum("weight")).scalar()
    return weight.select("user_id", "repeats", (F.col("weight") / total).alias("influence"))
