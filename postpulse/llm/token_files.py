"""Token-id files: compressed ids of whole documents, in ascending id order.

A file set is a Parquet folder with one row per segment. A segment holds the ids
of consecutive documents: a frequency table that its blocks share, the blocks
(each decodable on its own, with checkpoints and a checksum), and the documents'
ids and lengths. Spark's committer writes the rows, so lost executors and
repeated tasks leave no partial files, and any store that Spark reads will do.

Defined results: a null or empty text gives only the end id; repeated rows stay
repeated, side by side; null document ids come first; an empty table gives an
empty file set.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm import rans
from postpulse.llm.vocab import json_tokenizer

SEGMENT_IDS = 1 << 21
BLOCK_IDS = 1 << 19
#: Words whose ids a worker remembers, and characters of text it splits at once.
CACHED_WORDS = 1_200_000
SPLIT_CHARS = 2_000_000

BLOCK = (
    "struct<n_ids: int, lanes: int, crc32: long, payload: binary,"
    " checkpoints: array<struct<step: int, word: int, states: binary>>>"
)


def segment_schema(id_type: str) -> str:
    return (
        "part int, part_start long, n_ids long, table_bits int, table binary,"
        f" doc_ids array<{id_type}>, doc_lengths array<long>, blocks array<{BLOCK}>"
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_ids: int = SEGMENT_IDS,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Encode every whole text, append ``end_id``, and write the files to ``path``.

    The tokenizer must drop white space and treat the words around it apart.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    in_order = texts.repartitionByRange("id").sortWithinPartitions("id")
    schema = segment_schema(texts.schema["id"].dataType.simpleString())
    segments = in_order.mapInArrow(
        _segment_writer(
            T._parse_datatype_string(schema), tokenizer_file, end_id, segment_ids, block_ids
        ),
        schema,
    )
    segments.write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id_col``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers)."""
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per written partition: bounded by the number of tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        segments.groupBy("part")
        .agg(F.sum("n_ids").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    docs = segments.mapInArrow(
        _segment_reader, f"part int, id {id_type}, start long, n_tokens long, ids binary"
    )
    return docs.join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = json_tokenizer(tokenizer_file)
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian unsigned 32-bit integers."""
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        split = [self.words(text) for text in texts]
        self.learn(set().union(*split).difference(self.known))
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    def words(self, text: str) -> list[str]:
        """The tokenizer ignores case, letter by letter, but for two things: a sigma's lower
        case depends on its neighbours, and special tokens are looked for in the text as it
        is written. Texts with a sigma, or with such a token in capitals, keep their case."""
        lower = text if "\u03a3" in text else text.lower()
        if any(lower.count(token) != text.count(token) for token in self.special):
            lower = text
        return lower.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")

    def learn(self, words: set[str]) -> None:
        """Encode new words. Letters and the punctuation after them are split from each
        other by the tokenizer too, so each such part is encoded once."""
        compound, whole = [], set()
        for word in words:
            if word.isalpha():
                whole.add(word)
                continue
            stem = word.rstrip(string.punctuation)
            if stem.isalpha() and len(stem) < len(word):
                rest = word[len(stem) :]
                compound.append((word, stem, rest))
                whole.add(stem)
                whole.add(rest)
            else:
                whole.add(word)
        whole = whole.difference(self.known)
        letters = [w for w in whole if w.isalpha() and (w.isascii() or _one_pretoken(w))]
        others = list(whole.difference(letters))
        # Words of letters alone are one pre-token each: many are encoded as one text,
        # and the tokens that end a word show where to cut.
        lines = [" ".join(letters[i : i + 1000]) for i in range(0, len(letters), 1000)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for line in encoded for i in line.ids], "<u4")
        cuts = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        packed = ids.tobytes()
        for word, begin, end in zip(letters, [0, *cuts], cuts, strict=False):
            self.known[word] = packed[begin:end]
        for word, own in zip(
            others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True
        ):
            self.known[word] = np.array(own.ids, "<u4").tobytes()
        for word, stem, rest in compound:
            self.known[word] = self.known[stem] + self.known[rest]


def _one_pretoken(letters: str) -> bool:
    """Whether a word of letters still is one after the tokenizer's normalisation."""
    return unicodedata.normalize("NFC", letters.lower()).isalpha()


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One per worker, for all of its tasks."""
    return WordEncoder(tokenizer_file)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts, about SPLIT_CHARS of text at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= SPLIT_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def _segment_writer(
    schema: T.StructType, tokenizer_file: str, end_id: int, segment_ids: int, block_ids: int
):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        part = TaskContext.get().partitionId()
        encoder, end = word_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        doc_ids, packed, size, done = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(packed), "<u4")
            table = rans.Table.of(ids)
            row = {
                "part": part,
                "part_start": done,
                "n_ids": len(ids),
                "table_bits": table.bits,
                "table": table.to_bytes(),
                "doc_ids": doc_ids,
                "doc_lengths": [len(p) // 4 for p in packed],
                "blocks": [
                    rans.encode_block(ids[i : i + block_ids], table)
                    for i in range(0, len(ids), block_ids)
                ],
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for ids, texts in _groups(batches):
            for doc_id, own in zip(ids, encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                packed.append(own + end)
                size += len(packed[-1]) // 4
                if size >= segment_ids:
                    yield segment()
                    done += size
                    doc_ids, packed, size = [], [], 0
        if packed:
            yield segment()

    return write


def _segment_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            decoder = rans.Decoder(
                rans.Table.from_bytes(row["table_bits"].as_py(), row["table"].as_py())
            )
            ids = np.concatenate([decoder.decode(block.as_py()) for block in row["blocks"]]).tobytes()
            lengths = row["doc_lengths"].values.to_numpy()
            ends = np.cumsum(lengths)
            starts = ends - lengths
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"].as_py()] * n, pa.int32()),
                    row["doc_ids"].values,
                    pa.array(starts + row["part_start"].as_py()),
                    pa.array(lengths),
                    pa.array(
                        [ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()
                    ),
                ],
                names=["part", "id", "start", "n_tokens", "ids"],
            )
