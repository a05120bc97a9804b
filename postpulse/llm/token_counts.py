"""Token counts of whole texts without producing token ids.

A byte-level BPE tokenizer splits each pre-token on its own, so the number of
pieces is counted once per distinct pre-token of the collection and joined to
the pre-token frequencies of every document. The most frequent pre-tokens (a
fixed number) travel to the workers as a dictionary; all others are joined by a
shuffle.

Defined results: a null or empty text has 0 bytes and 0 tokens; repeated rows
stay repeated; a null id is kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.vocab import SPLIT_PATTERN, json_tokenizer
from postpulse.session import shared_dir

#: Pre-tokens that are looked up in a dictionary instead of being joined, and the
#: longest of them in characters: together they bound what is sent to the workers.
FREQUENT = 150_000
FREQUENT_CHARS = 40
#: Distinct pre-tokens that a worker gathers before it hands on their counts.
HELD = 250_000


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = FREQUENT,
) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` and ``n_tokens``."""
    shared_dir(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    pieces = piece_counts(texts, tokenizer_file).checkpoint()
    known = {
        row.pretoken: row.n_pieces
        for row in pieces.where(F.char_length("pretoken") <= FREQUENT_CHARS)
        .orderBy(F.desc("n"), "pretoken")
        .limit(frequent)
        .select("pretoken", "n_pieces")
        .toLocalIterator()
    }
    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.select(
        "id", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("n_bytes"), "text"
    ).mapInArrow(
        _frequencies(tokenizer_file, known),
        f"id {id_type}, text_hash long, n_bytes long, pretoken string, n long",
    )
    # Rows without a pre-token carry a document's bytes and its already known pieces. They
    # match nothing, and the second key deals them over all tasks of the join.
    own = F.when(F.col("pretoken").isNull(), F.xxhash64("id", "text_hash")).otherwise(F.octet_length("pretoken"))
    joined = found.withColumn("deal", own).join(
        pieces.select("pretoken", "n_pieces", F.octet_length("pretoken").cast("long").alias("deal")),
        ["pretoken", "deal"],
        "left",
    )
    per_text = joined.groupBy("id", "text_hash").agg(
        F.count("n_bytes").alias("copies"),
        F.max("n_bytes").alias("n_bytes"),
        F.sum(F.col("n") * F.coalesce("n_pieces", F.lit(1))).alias("n_tokens"),
    )
    return per_text.select(
        F.col("id").alias(id_col),
        "n_bytes",
        F.expr("n_tokens div copies").alias("n_tokens"),
        F.explode(F.expr("array_repeat(0, int(copies))")).alias("copy"),
    ).drop("copy")


def piece_counts(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each distinct pre-token of ``text`` with its frequency and number of pieces."""
    counted = texts.select("text").mapInArrow(_distinct(tokenizer_file), "pretoken string, n long")
    return (
        counted.groupBy("pretoken")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(_piece_counter(tokenizer_file), "pretoken string, n long, n_pieces long")
    )


def _splitter(tokenizer_file: str):
    """Pre-tokens of a text. Special strings are cut out first, as the tokenizer does."""
    import regex

    specials = [t.content for t in json_tokenizer(tokenizer_file).get_added_tokens_decoder().values()]
    # White_Space leaves out the control characters that the module counts as spaces.
    pattern = SPLIT_PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}")
    words = regex.compile(pattern.replace(r"(?!\S)", r"(?!\P{White_Space})"))
    special = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None

    def split(text: str) -> list[str]:
        if special is None or not any(s in text for s in specials):
            return words.findall(text)
        out = []
        for i, part in enumerate(special.split(text)):
            out += [part] if i % 2 else words.findall(part)
        return out

    return split


def _distinct(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held = _splitter(tokenizer_file), Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(split(text.as_py()))
                if len(held) > HELD:
                    yield _counts(held)
                    held = Counter()
        yield _counts(held)

    return count


def _counts(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
        names=["pretoken", "n"],
    )


def _piece_counter(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = json_tokenizer(tokenizer_file)
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(
                batch.column(0).to_pylist(), add_special_tokens=False
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(map(len, encoded), pa.int64())],
                names=["pretoken", "n", "n_pieces"],
            )

    return count


def _frequencies(tokenizer_file: str, known: dict[str, int]):
    """Per document one row with the pieces of its known pre-tokens, and one row
    for each of its other pre-tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = _splitter(tokenizer_file)
        for batch in batches:
            rows, sizes, pretokens, numbers = [], [], [], []
            for row, (n_bytes, text) in enumerate(
                zip(batch.column(2).to_pylist(), batch.column(3), strict=True)
            ):
                total, first = 0, len(rows)
                rows.append(row)
                sizes.append(n_bytes)
                pretokens.append(None)
                numbers.append(0)
                for pretoken, n in Counter(split(text.as_py())).items():
                    pieces = known.get(pretoken)
                    if pieces is None:
                        rows.append(row)
                        sizes.append(None)
                        pretokens.append(pretoken)
                        numbers.append(n)
                    else:
                        total += n * pieces
                numbers[first] = total
            at = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(at),
                    batch.column(1).take(at),
                    pa.array(sizes, pa.int64()),
                    pa.array(pretokens, pa.string()),
                    pa.array(numbers, pa.int64()),
                ],
                names=["id", "text_hash", "n_bytes", "pretoken", "n"],
            )

    return count
