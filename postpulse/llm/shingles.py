"""Hashes of words and word shingles, computed with numpy over Arrow text columns.

Words are runs of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes hashed at once
TEXTS_AT_ONCE = 500  # texts whose word hashes are held at once

_random = np.random.default_rng(20_240_229)
_FOLD = np.arange(256)
_FOLD[65:91] += 32
_BYTE = _random.integers(1, 1 << 64, 256, np.uint64)[_FOLD]
_PLACE = _random.integers(1, 1 << 64, 64, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: For words of letters and digits alone: all ASCII characters but these divide.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = [not chr(i).isalnum() for i in range(128)]
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS = [_powers(_BASE, PIECE), _powers(pow(_BASE, -1, 1 << 64), PIECE)]


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to hold all their word hashes."""
    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(first, TEXTS_AT_ONCE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(
    texts: pa.Array, dividers: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words begin (one more entry
    than texts). ``dividers`` marks the bytes between words. Null texts have none."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, starts = [], []
    at = 0
    while at < len(data):
        end = _word_break(data, offsets, at, dividers)
        piece = data[at:end]
        solid = ~dividers[piece]
        edge = np.zeros(len(piece) + 1, bool)
        edge[offsets[(offsets >= at) & (offsets <= end)] - at] = True
        edge[[0, -1]] = True
        before = np.concatenate([[False], solid])
        after = np.concatenate([solid, [False]])
        begin = np.flatnonzero(after & (edge | ~before))
        stop = np.flatnonzero(before & (edge | ~after))
        powers, inverses = _POWERS if len(piece) <= PIECE else (
            _powers(_BASE, len(piece)),
            _powers(pow(_BASE, -1, 1 << 64), len(piece)),
        )
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * powers[: len(piece)], out=sums[1:])
        hashes.append(mixed((sums[stop] - sums[begin]) * inverses[begin]))
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _word_break(data: np.ndarray, offsets: np.ndarray, at: int, dividers: np.ndarray) -> int:
    """The end of the next piece: a place where no word goes on."""
    size = PIECE
    while at + size < len(data):
        spaces = np.flatnonzero(dividers[data[at : at + size]])
        text = offsets[np.searchsorted(offsets, at + size, "right") - 1]
        end = max(at + int(spaces[-1]) + 1 if len(spaces) else at, int(text))
        if end > at:
            return end
        size *= 2
    return len(data)


def grams(hashes: np.ndarray, words: int) -> np.ndarray:
    """The hash of every run of ``words`` neighbouring words."""
    n = len(hashes) - words + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n] * _PLACE[0]
    for i in range(1, words):
        total += hashes[i : i + n] * _PLACE[i]
    return mixed(total)


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """Per text its distinct shingle hashes in ascending order. A text of fewer
    words is one shingle; one without words has none."""
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        yield from _shingle_sets(texts[first : first + TEXTS_AT_ONCE], words)


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    hashes, starts = word_hashes(texts)
    every = grams(hashes, words)
    for begin, end in zip(starts[:-1], starts[1:], strict=True):
        if end - begin >= words:
            yield np.unique(every[begin : end - words + 1])
        elif end > begin:
            own = hashes[begin:end] * _PLACE[: end - begin]
            yield mixed(own.sum(dtype=np.uint64, keepdims=True) + _PLACE[32 + end - begin])
        else:
            yield np.empty(0, np.uint64)
