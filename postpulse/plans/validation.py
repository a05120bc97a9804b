"""Validation of the labelled corpus: typed clean rows and a quarantine with reasons.

Rules, checked in order; a row's reason is the first rule it breaks:

1. ``bad_polarity`` - polarity null or not 0, 2 or 4;
2. ``blank_text``   - text null or only white space;
3. ``bad_date``     - date null or not 'EEE MMM dd HH:mm:ss zone yyyy'.

Both outputs come from one pass that tags every row with its reason; every
input row lands in exactly one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import is_blank
from postpulse.functions.timeparse import parse_corpus_date
from postpulse.session import shared_dir


def with_reason(raw: DataFrame) -> DataFrame:
    posted_at = parse_corpus_date("date")
    reason = (
        F.when(F.col("polarity").isNull() | ~F.col("polarity").isin(0, 2, 4), F.lit("bad_polarity"))
        .when(is_blank("text"), F.lit("blank_text"))
        .when(posted_at.isNull(), F.lit("bad_date"))
    )
    return raw.withColumn("posted_at", posted_at).withColumn("reason", reason)


def valid_labelled(raw: DataFrame) -> DataFrame:
    tagged = with_reason(raw).where(F.col("reason").isNull())
    return tagged.select(
        "_id",
        F.col("polarity").cast("int").alias("polarity"),
        "text",
        "posted_at",
        F.col("ids").try_cast("long").alias("source_id"),
        "query",
        "user",
    )


def labelled_quarantine(raw: DataFrame) -> DataFrame:
    return with_reason(raw).where(F.col("reason").isNotNull()).select("_id", "reason")


def write_validated(raw: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write ``clean`` and ``quarantine`` tables under ``out_dir`` from one tagged pass.

    The tagged rows are checkpointed once so the two writes do not parse the
    input twice.
    """
    shared_dir(raw.sparkSession)
    tagged = with_reason(raw).checkpoint(eager=True)
    clean = valid_labelled(tagged.drop("posted_at", "reason"))
    clean.write.mode(mode).parquet(os.path.join(out_dir, "clean"))
    tagged.where(F.col("reason").isNotNull()).select("_id", "reason").write.mode(mode).parquet(
        os.path.join(out_dir, "quarantine")
    )
