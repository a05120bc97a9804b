"""Removal of boilerplate lines that spread over many sites.

The number of distinct sites of each line comes from HyperLogLog sketches, which
merge while lines are aggregated by hash. Lines whose estimate lies near the
threshold are counted exactly before anything is removed.

Defined results: a null text stays null; blank lines stay; a null site adds
nothing to a line's spread; repeated rows stay repeated. A document without any
other line is a copy of a page rather than a page with boilerplate: it stays whole,
for near-duplicate removal to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SITES = 10
#: Sketches of 2^9 registers err by about 5 %; estimates within 25 % are recounted.
SKETCH_BITS = 9
NEAR = 0.25


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _site_lines(docs: DataFrame) -> DataFrame:
    """(id, site, line_hash) of every distinct line with content in a document."""
    line = F.explode(F.array_distinct(_lines(F.col("text")))).alias("line")
    return (
        docs.select("id", "site", line)
        .where(F.trim("line") != "")
        .select("id", "site", F.xxhash64("line").alias("line_hash"))
    )


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(line_hash) of the lines in ``docs`` (id, site, text) found on at least
    ``min_sites`` distinct sites."""
    lines = _site_lines(docs)
    spread = (
        lines.groupBy("line_hash")
        .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
        .select("line_hash", F.hll_sketch_estimate("sites").alias("estimate"))
        .where(F.col("estimate") >= min_sites * (1 - NEAR))
        .checkpoint()
    )
    clear = F.col("estimate") > min_sites * (1 + NEAR)
    counted = (
        lines.join(spread.where(~clear), "line_hash", "left_semi")
        .select("line_hash", "site")
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("site").alias("n_sites"))
    )
    return (
        spread.where(clear)
        .select("line_hash")
        .unionByName(counted.where(F.col("n_sites") >= min_sites).select("line_hash"))
    )


def document_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(id, spread): the widespread lines' hashes of each document in ``docs`` (id,
    site, text) that has any."""
    return (
        _site_lines(docs)
        .where(F.col("id").isNotNull())
        .join(widespread_lines(docs, min_sites), "line_hash")
        .groupBy("id")
        .agg(F.collect_set("line_hash").alias("spread"))
    )


def without_lines(text: Column, spread: Column) -> Column:
    """``text`` without the lines whose hashes are in ``spread`` (null: none), or whole
    where only blank lines would remain."""
    kept = F.array_join(
        F.filter(
            _lines(text),
            lambda line: ~F.array_contains(spread, F.xxhash64(line)) | (F.trim(line) == ""),
        ),
        "\n",
    )
    has_own = F.trim(kept, F.lit(" \n")) != ""
    return F.when(spread.isNotNull() & has_own, kept).otherwise(text)


def remove_widespread_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """``docs`` with all its columns, ``text_col`` without boilerplate lines."""
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(text_col).alias("text")
    )
    found = document_boilerplate(rows, min_sites).alias("found")
    text = without_lines(F.col(f"docs.{text_col}"), F.col("found.spread"))
    return (
        docs.alias("docs")
        .join(found, F.col(f"docs.{id_col}") == F.col("found.id"), "left")
        .select(*(text.alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns))
    )
