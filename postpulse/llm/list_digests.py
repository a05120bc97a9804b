"""Digests of long sorted lists that no task holds as a whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers that are written as one piece of text.
PIECE = 1_000


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring numbers of one list as comma-joined text, with the first number."""
    for batch in batches:
        new = (batch["key"] != batch["key"].shift()).cumsum()
        piece = batch.groupby(new, sort=False).cumcount() // PIECE
        grouped = batch.groupby([new, piece], sort=False)
        yield pd.DataFrame(
            {
                "key": grouped["key"].first(),
                "first": grouped["value"].first(),
                "text": grouped["value"].agg(lambda v: ",".join(map(str, v))),
            }
        )


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, digest = None, None
    for batch in batches:
        done = []
        for next_key, text in zip(batch["key"], batch["text"], strict=True):
            if next_key == key:
                digest.update(b"," + text.encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = next_key, hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=["key", "sha256"])
    if digest:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "sha256"])


def sorted_list_digests(rows: DataFrame) -> DataFrame:
    """(key, sha256) of ``rows`` (key string, value long): the SHA-256 of each key's values
    in ascending order, comma-joined. A key's values are sorted and written in many tasks;
    the last step reads the pieces of text one after another."""
    in_order = rows.select("key", "value").repartitionByRange("key", "value").sortWithinPartitions("key", "value")
    pieces = in_order.mapInPandas(_pieces, "key string, first long, text string")
    by_key = pieces.repartition(F.col("key")).sortWithinPartitions("key", "first")
    return by_key.mapInPandas(_digests, "key string, sha256 string")
