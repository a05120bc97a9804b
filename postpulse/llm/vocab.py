"""Vocabulary files: where they lie and how a Python worker loads them once."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def rank_encoding(path: str):
    """The tiktoken encoding of a rank file, without special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(tok): int(rank) for tok, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@contextmanager
def released(loader) -> Iterator[None]:
    """Forget at the end of a task what ``loader`` keeps. Workers live on between tasks,
    and an idle one would hold its vocabulary beside those of the stages after it."""
    try:
        yield
    finally:
        loader.cache_clear()


@lru_cache(maxsize=2)
def json_tokenizer(path: str):
    """The tokenizers-library tokenizer of a .json file, one thread per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)
