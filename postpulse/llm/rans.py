"""A static range coder for blocks of token ids (asymmetric numeral system).

One frequency table serves many blocks. Each block interleaves ``lanes``
independent coder states, so a whole row of ids is coded at once with numpy, and
keeps the states at regular checkpoints, from which decoding can start.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LOW = np.uint64(1 << 31)  # a state below this takes in the next 32-bit word
WORD = np.uint64(32)
MAX_LANES = 2048
CHECKPOINT_STEPS = 128


@dataclass(frozen=True)
class Table:
    """Frequencies that sum to ``2 ** bits``; ``symbols`` are sorted ids."""

    bits: int
    symbols: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols].astype(np.float64)
        # Every id that occurs gets one slot, the rest is dealt in proportion.
        bits = max(12, int(len(symbols)).bit_length() + 4)
        spare = (1 << bits) - len(symbols)
        frequencies = 1 + np.floor(counts * (spare / counts.sum())).astype(np.int64)
        frequencies[counts.argmax()] += (1 << bits) - frequencies.sum()
        return cls(bits, symbols.astype("<u4"), frequencies.astype("<u4"))

    def to_bytes(self) -> bytes:
        gaps = np.diff(self.symbols, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(np.concatenate([gaps, self.frequencies]).tobytes(), 1)

    @classmethod
    def from_bytes(cls, bits: int, data: bytes) -> Table:
        gaps, frequencies = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(bits, np.cumsum(gaps, dtype=np.uint32), frequencies)

    def ranks(self) -> np.ndarray:
        """The place in the table of each id that is in it."""
        out = np.zeros(int(self.symbols[-1]) + 1, np.uint32)
        out[self.symbols] = np.arange(len(self.symbols))
        return out

    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies, dtype=np.uint64) - self.frequencies


def encode_block(ids: np.ndarray, table: Table) -> dict:
    """Code ``ids`` (at least one, all in ``table``) as one independent block."""
    n = len(ids)
    lanes = max(1, min(MAX_LANES, n // 64))
    steps = -(-n // lanes)
    rank = table.ranks()[ids]
    rank = np.concatenate([rank, np.full(steps * lanes - n, rank[-1])]).reshape(steps, lanes)
    frequency = table.frequencies.astype(np.uint64)[rank]
    start = table.starts()[rank]
    bits = np.uint64(table.bits)
    limit = frequency << (np.uint64(63) - bits)
    state = np.full(lanes, LOW)
    words: list[np.ndarray] = []
    marks = []  # (step, words written after it, states from which it is decoded)
    written = 0
    for step in range(steps - 1, -1, -1):
        full = state >= limit[step]
        if full.any():
            words.append(state[full].astype("<u4"))
            written += len(words[-1])
            state = np.where(full, state >> WORD, state)
        quotient, rest = np.divmod(state, frequency[step])
        state = (quotient << bits) + rest + start[step]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((step, written, state.astype("<u8").tobytes()))
    payload = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
    return {
        "n_ids": n,
        "lanes": lanes,
        "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
        "checkpoints": [
            {"step": step, "word": written - after, "states": states}
            for step, after, states in marks[::-1]
        ],
        "payload": payload.tobytes(),
    }


class Decoder:
    """Decodes the blocks of one table."""

    def __init__(self, table: Table):
        self.bits = np.uint64(table.bits)
        self.mask = np.uint64((1 << table.bits) - 1)
        self.symbols = table.symbols
        self.frequencies = table.frequencies.astype(np.uint64)
        self.starts = table.starts()
        self.slots = np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.frequencies)

    def decode(self, block: dict, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive), from the checkpoint before ``first``.

        A whole block is held against its checksum; ValueError if it differs."""
        n, lanes = block["n_ids"], block["lanes"]
        last = n if last is None else min(last, n)
        if first >= last:
            return np.empty(0, "<u4")
        mark = [m for m in block["checkpoints"] if m["step"] * lanes <= first][-1]
        words = np.frombuffer(block["payload"], "<u4")
        state = np.frombuffer(mark["states"], "<u8").astype(np.uint64)
        at, begin = mark["word"], mark["step"]
        end = -(-last // lanes)
        out = np.empty((end - begin, lanes), np.uint32)
        for step in range(end - begin):
            slot = state & self.mask
            rank = self.slots[slot]
            out[step] = rank
            state = self.frequencies[rank] * (state >> self.bits) + slot - self.starts[rank]
            low = np.flatnonzero(state < LOW)
            if at + len(low) > len(words):
                raise ValueError("a block of token ids ends early and cannot match its checksum")
            if len(low):
                state[low] = (state[low] << WORD) | words[at : at + len(low)]
                at += len(low)
        ids = self.symbols[out.ravel()[first - begin * lanes : last - begin * lanes]]
        if (first, last) == (0, n) and zlib.crc32(ids.tobytes()) != block["crc32"]:
            raise ValueError("a block of token ids does not match its checksum")
        return ids
