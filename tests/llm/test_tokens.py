"""Token ids, counts and files against the tokenizer libraries and exact round trips."""

import random
import zlib

import numpy as np
import pytest

from postpulse.llm import byte_bpe, rans, token_counts, token_files
from postpulse.llm.vocab import json_tokenizer, rank_encoding, vocabulary_path

# Texts made up for these tests; the last ones hold what tokenizers stumble over.
TEXTS = [
    None,
    "",
    " ",
    "\n\n \t x",
    "Plain words, and MORE words.",
    "Plain words, and MORE words.",
    "it's we'll 'tis ''s don't.'",
    "a<|endoftext|> b <|endoftext|><|startoftext|>c <|endoftext",
    "A<|ENDOFTEXT|> B <|EndOfText|>C <|endoftext|>D<|STARTOFTEXT|",
    "İstanbul ΣΑΣ é क़ ß ﬁ ẞ",
    "tabs\tand\x0bodd\x1cspaces\x85here too wide \x1f",
    "123 4567a b8 ٤٥ ½",
    "\U0001f600\U0001f468‍\U0001f469 ok\u0000null",
    "x" * 3000,
    ("long text with many words " * 400) + "  \n  end",
]


def frame(spark, texts=TEXTS):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    # Columns named like those inside the operators.
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def random_texts(n, seed=3):
    rng = random.Random(seed)
    pieces = ["the", "Word", " ", "  ", "\n", "'s", "'", ".", "!?", "7", "42", "é", "́", "中", "_", "\t", "<|endoftext|>", "　", "\x1d"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 60))) for _ in range(n)]


def test_byte_bpe_equals_library(spark):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    texts = TEXTS + random_texts(150)
    for chunk, overlap in ((32_768, 512), (40, 12)):
        ids = byte_bpe.encode(frame(spark, texts), path, chunk_chars=chunk, overlap_chars=overlap)
        out = ids.withColumn("back", byte_bpe.decoded(ids["ids"], path)).collect()
        assert len(out) == len(texts)
        for row in out:
            text = texts[row.doc_id] or ""
            assert np.frombuffer(row.ids, "<u4").tolist() == rank_encoding(path).encode_ordinary(text)
            assert bytes(row.back) == text.encode()


@pytest.mark.parametrize("frequent", [0, 20])
def test_counts_equal_library(spark, frequent):
    path = vocabulary_path("byte_bpe_50k.json")
    texts = TEXTS + random_texts(150)
    docs = frame(spark, texts)
    out = token_counts.count_tokens(docs.unionByName(docs.where("doc_id = 4")), path, frequent=frequent)
    rows = out.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = json_tokenizer(path).encode(text, add_special_tokens=False).ids
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(ids)), text


def test_token_files_hold_every_document_in_order(spark, scratch):
    path = vocabulary_path("word_bpe_49k.json")
    texts = TEXTS + random_texts(150)
    docs = frame(spark, texts).repartition(5)
    token_files.write_token_files(docs, f"{scratch}/ids", path, 2, segment_ids=500, block_ids=128)
    start = 0
    for row in token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect():
        ids = json_tokenizer(path).encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2], texts[row.doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        start += len(ids) + 1


def test_empty_tables(spark, scratch):
    none = frame(spark).limit(0)
    assert byte_bpe.encode(none, vocabulary_path("byte_bpe_50k.tiktoken")).isEmpty()
    assert token_counts.count_tokens(none, vocabulary_path("byte_bpe_50k.json")).isEmpty()
    token_files.write_token_files(none, f"{scratch}/none", vocabulary_path("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").isEmpty()


@pytest.mark.parametrize("n", [1, 63, 64, 5000, 300_001])
def test_coder_round_trip_and_random_access(n):
    ids = (np.random.default_rng(n).pareto(0.5, n) * 3).clip(0, 49_000).astype("<u4")
    table = rans.Table.of(ids)
    assert table.frequencies.sum() == 1 << table.bits
    decoder = rans.Decoder(rans.Table.from_bytes(table.bits, table.to_bytes()))
    block = rans.encode_block(ids, table)
    assert (decoder.decode(block) == ids).all() and block["crc32"] == zlib.crc32(ids.tobytes())
    for first in (0, n // 3, n - 1):
        assert (decoder.decode(block, first, first + 70) == ids[first : first + 70]).all()


def test_damaged_block_is_noticed():
    ids = np.arange(4000, dtype="<u4") % 91
    table = rans.Table.of(ids)
    block = rans.encode_block(ids, table)
    block["payload"] = block["payload"][:40] + b"\0\0\0\0" + block["payload"][44:]
    with pytest.raises(ValueError, match="checksum"):
        rans.Decoder(table).decode(block)
