"""Document fingerprints by winnowing.

Every run of ``gram`` words is hashed; of each window of ``window`` neighbouring
hashes the smallest is kept, the rightmost one of equals. Two texts that share a
run of ``window + gram - 1`` words therefore share a fingerprint hash, and the
kept positions say where. Only built-in functions run over the texts.

Defined results: a null text counts as empty; a text without words has an empty
fingerprint; a text of fewer words than ``gram`` has one hash over all of them;
the likeness of two empty fingerprints is 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW_GRAMS = 8


def fingerprint(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """array<struct<hash: bigint, position: int>>: the kept hashes in text order;
    positions count words from 0."""
    words = F.filter(
        F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != ""
    )
    return _let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _kept(hashes, gram, window))


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _kept(hashes: Column, gram: int, window: int) -> Column:
    n_grams = F.greatest(F.size(hashes) - (gram - 1), F.lit(1))
    # A gram's hash combines its word hashes; words beyond a short text are null.
    grams = F.transform(
        F.sequence(F.lit(0), n_grams - 1),
        lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(gram))),
    )

    # Structs compare by hash, then by the negated position: of equal hashes the
    # rightmost is the smallest.
    placed = F.transform(
        grams, lambda hash_, at: F.struct(hash_.alias("hash"), (-at).alias("back"))
    )
    starts = F.greatest(n_grams - (window - 1), F.lit(1))

    def changes(minima: Column) -> Column:
        """Neighbouring windows mostly share their smallest hash; keep it once."""
        return F.filter(
            minima,
            lambda m, i: (i < starts) & ((i == 0) | (m["back"] != F.get(minima, i - 1)["back"])),
        )

    kept = F.transform(
        _smallest_ahead(placed, 1, window, changes),
        lambda k: F.struct(k["hash"].alias("hash"), (-k["back"]).alias("position")),
    )
    return F.when(F.size(hashes) > 0, kept).otherwise(
        F.array().cast("array<struct<hash:bigint,position:int>>")
    )


def _smallest_ahead(minima: Column, reach: int, window: int, then) -> Column:
    """``then`` of each element's smallest among the ``window`` elements from it on,
    given the smallest among ``reach``: each step up to doubles the reach."""

    def widen(known: Column) -> Column:
        if reach == window:
            return then(known)
        step = min(reach, window - reach)
        wider = F.transform(known, lambda m, i: F.least(m, F.get(known, i + step)))
        return _smallest_ahead(wider, reach + step, window, then)

    return _let(minima, widen)


def as_text(hashes: Column) -> Column:
    """A fingerprint's hashes as text: hexadecimal, in text order."""
    return F.array_join(F.transform(hashes, lambda hash_: F.hex(hash_)), " ")


def likeness(one: Column, other: Column) -> Column:
    """Shared share (0 to 1) of the distinct hashes of two fingerprints."""
    shared = F.size(F.array_intersect(one, other))
    both = F.size(F.array_union(one, other))
    return F.when(both == 0, F.lit(1.0)).otherwise(shared / both)
