"""Byte-level BPE encoding and decoding of whole texts.

Short texts are encoded in one piece. Long ones are cut into overlapping chunks
that are pre-tokenised in parallel; neighbouring chunks are stitched at a
boundary that both found in their overlap, and the resulting pieces are encoded
on their own. Ids travel as packed little-endian unsigned 32-bit integers.

Defined results: a null or empty text has no ids (an empty binary); repeated
rows stay repeated; a null id is kept.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.tables import stored
from postpulse.llm.vocab import SPLIT_PATTERN, rank_encoding, released

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512


def encode(
    docs: DataFrame,
    rank_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """One row per document: ``id_col`` and ``ids`` (packed token ids)."""
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    is_long = F.char_length("text") > chunk_chars
    id_type = texts.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("ids", T.BinaryType())])
    short = texts.where(~is_long).mapInArrow(_encoder(rank_file), schema)
    # Long texts are keyed by content, so copies are encoded once.
    long = texts.where(is_long).withColumn("key", F.sha2("text", 256))
    encoded = encode_long(long.select("key", "text"), rank_file, chunk_chars, overlap_chars)
    long = long.select("id", "key").join(encoded, "key").select("id", "ids")
    return short.unionByName(long).withColumnRenamed("id", id_col)


def encode_long(
    texts: DataFrame, rank_file: str, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Ids per distinct ``key`` of (key, text), by overlapping chunks."""
    chunks = (
        texts.dropDuplicates(["key"])
        .mapInArrow(
            _cutter(chunk_chars, overlap_chars), "key string, seq int, n_chunks int, chunk string"
        )
        .repartition("key", "seq")
        .mapInArrow(
            _boundary_finder(chunk_chars, overlap_chars),
            "key string, seq int, n_chunks int, chunk string, head array<int>, tail array<int>",
        )
    )
    in_text = Window.partitionBy("key").orderBy("seq")
    # A boundary found from both sides is where the two chunks' pre-tokens agree again.
    stitched = chunks.withColumn(
        "start", F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))
    ).withColumn("stop", F.lead("start").over(in_text))
    # A chunk without a common boundary belongs to the piece before it.
    pieces = stitched.withColumn("piece", F.count("start").over(in_text)).select(
        "key",
        "piece",
        "seq",
        F.expr(
            "substring(chunk, coalesce(start, 0) + 1,"
            f" coalesce(stop + {chunk_chars},"
            f" if(seq + 1 = n_chunks, char_length(chunk), {chunk_chars})) - coalesce(start, 0))"
        ).alias("part"),
    )
    whole = pieces.groupBy("key", "piece").agg(
        F.array_sort(F.collect_list(F.struct("seq", "part"))).alias("parts")
    )
    ids = whole.select(
        F.struct("key", "piece").alias("id"), F.array_join(F.col("parts.part"), "").alias("text")
    ).mapInArrow(_encoder(rank_file), "id struct<key: string, piece: long>, ids binary")
    joined = F.array_sort(F.collect_list(F.struct("id.piece", F.hex("ids").alias("ids"))))
    return ids.groupBy("id.key").agg(F.unhex(F.array_join(joined["ids"], "")).alias("ids"))


def encode_and_decode(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``encode``, and beside the ids the bytes that they stand for (``decoded``).

    The ids are stored in between. In one pass, every task would run two Python
    workers at once, each with its own vocabulary.
    """
    encoded = stored(encode(docs, rank_file, id_col, text_col), "token_ids")
    return encoded.withColumn("decoded", decoded(F.col("ids"), rank_file))


def decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that packed ``ids`` stand for."""

    @F.pandas_udf(T.BinaryType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with released(rank_encoding):
            tokens = rank_encoding(rank_file)

            def text(packed: bytes | None) -> bytes | None:
                return packed and tokens.decode_bytes(np.frombuffer(packed, "<u4").tolist())

            for packed in batches:
                yield packed.map(text)

    return decode(ids)


def _encoder(rank_file: str):
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with released(rank_encoding):
            encoding = rank_encoding(rank_file)
            for batch in batches:
                ids = [
                    encoding.encode_to_numpy(text.as_py(), disallowed_special=()).astype("<u4").tobytes()
                    for text in batch.column(1)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(ids, pa.binary())], names=["id", "ids"]
                )

    return encode_batches


def _cutter(chunk_chars: int, overlap_chars: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                starts = range(0, len(text), chunk_chars)
                chunks = [text[s : s + chunk_chars + overlap_chars] for s in starts]
                n = len(chunks)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([key] * n),
                        pa.array(range(n), pa.int32()),
                        pa.array([n] * n, pa.int32()),
                        pa.array(chunks, pa.string()),
                    ],
                    names=["key", "seq", "n_chunks", "chunk"],
                )

    return cut


def _boundary_finder(chunk_chars: int, overlap_chars: int):
    """Adds the pre-token boundaries in a chunk's first and last overlap, as
    offsets into the overlap. Only a boundary between a non-space and a space is
    offered: no pre-token spans one, and the pattern's look-ahead for spaces
    reads the same on either side of it."""

    def boundaries(text: str) -> list[int]:
        import regex

        ends = (m.end() for m in regex.finditer(SPLIT_PATTERN, text))
        return [e for e in ends if e < len(text) and text[e].isspace() and not text[e - 1].isspace()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = batch.column(3).to_pylist()
            found = [boundaries(chunk) for chunk in chunks]
            head = [[e for e in ends if e < overlap_chars] for ends in found]
            tail = [[e - chunk_chars for e in ends if e >= chunk_chars] for ends in found]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(head, kind), pa.array(tail, kind)],
                names=["key", "seq", "n_chunks", "chunk", "head", "tail"],
            )

    return find
