"""Training documents that contain test items, edited copies included.

Rare runs of three words are the seeds that join documents to test items. A run of an
item is left out only where the runs beside it are far rarer in the documents, as with
everyday phrases. Each unchanged stretch of ``STRETCH`` words thus keeps a seed, however
often the item was copied. Where a document has a seed, and enough of the item's words around it to reach
the least score, the passage is aligned with the item's words (Smith-Waterman), which
scores copies with replaced, added or missing words as well.

Test items stay distributed like the documents. Workers get only a filter of fixed size
that tells which runs can belong to an item; what passes it is joined.

Defined results: null and empty texts match nothing, nor do items of fewer than
three words; repeated items and repeated documents each give their own rows; a
null id is kept; a text of any length is searched as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.shingles import PUNCTUATION, grams, in_slices, word_hashes
from postpulse.llm.tables import stored

SEED_WORDS = 3
#: Unchanged words in a row that always hold a seed.
STRETCH = 5
#: A run this many times as frequent as its neighbours is no seed. Copies of one edited
#: form make the runs that it kept more frequent too, but seldom by so much.
FAR_RARER = 100
MATCH, MISMATCH, GAP = 2, -1, -1
#: The share of an item's full score from which a passage counts as its copy.
MIN_SCORE = 0.5
#: The filter of runs has 2^FILTER_BITS bits (1 MB). A benchmark that fills it costs
#: time, as more runs have to be joined, but no results.
FILTER_BITS = 23


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """One row per document and test item found in it: ``id_col``, ``item_col``,
    ``score`` (share of a full match), and the passage's ``first_word`` and
    ``end_word``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    id_type, item_type = (f.schema[0].dataType.simpleString() for f in (texts, items))
    items = stored(
        items.withColumn("nth", F.monotonically_increasing_id()).mapInArrow(
            _read_items, f"item {item_type}, nth long, words binary, runs array<bigint>"
        ),
        "test_items",
    )
    seeds = stored(_rare_seeds(items, texts), "test_item_seeds")
    passages = stored(
        texts.withColumn("doc", F.monotonically_increasing_id()).mapInArrow(
            _seed_finder(_run_filter(seeds)),
            f"id {id_type}, doc long, words binary, runs array<bigint>, places array<int>",
        ),
        "seeded_documents",
    )
    begins = (
        passages.select("doc", F.inline(F.arrays_zip("runs", "places")).alias("run", "place"))
        .join(seeds, "run")
        .groupBy("doc", "nth")
        .agg(F.sort_array(F.collect_set(F.col("place") - F.col("at"))).alias("begins"))
    )
    wanted = (
        begins.join(items.select("nth", "item", "words"), "nth")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("item", "words", "begins")).alias("items"))
    )
    found = (
        passages.select("doc", "id", "words")
        .join(wanted, "doc")
        .select("id", "words", "items")
        .mapInArrow(
            _aligner(min_score),
            f"id {id_type}, item {item_type}, score double, first_word int, end_word int",
        )
    )
    return found.select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "score", "first_word", "end_word"
    )


def _rare_seeds(items: DataFrame, texts: DataFrame) -> DataFrame:
    """(nth, run, at): the runs of each item that are not far more frequent in ``texts``
    than others in the same stretch, and their places in the item."""
    runs = items.select("nth", F.posexplode("runs").alias("at", "run"))
    frequency = (
        texts.select("text")
        .mapInArrow(_run_counter(_run_filter(runs)), "run long, n long")
        .groupBy("run")
        .agg(F.sum("n").alias("n"))
    )
    in_order, others = Window.partitionBy("nth").orderBy("at"), STRETCH - SEED_WORDS
    return (
        runs.join(frequency, "run", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        # The rarest run of the stretch that begins here, then the best stretch for each run.
        .withColumn("rarest", F.min("n").over(in_order.rowsBetween(0, others)))
        .withColumn("rarest", F.max("rarest").over(in_order.rowsBetween(-others, 0)))
        .where(F.col("n") <= FAR_RARER * (F.col("rarest") + 1))
        .select("nth", "run", "at")
    )


def _run_filter(runs: DataFrame) -> bytes:
    """A Bloom filter of the column ``run``. Spark merges its bits, two for each run, into
    at most 2^FILTER_BITS / 64 rows."""
    bits = runs.select(
        F.explode(
            F.array(
                F.shiftrightunsigned("run", 64 - FILTER_BITS),
                F.col("run").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)),
            )
        ).alias("bit")
    )
    merged = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    )
    rows = merged.toArrow()
    out = np.zeros((1 << FILTER_BITS) // 64, np.int64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out.tobytes()


class _Filter:
    """Finds the places of runs that may be known; most are not."""

    def __init__(self, bits: bytes):
        self.maybe = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").view(bool)

    def places(self, runs: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.maybe[runs >> np.uint64(64 - FILTER_BITS)])
        return at[self.maybe[runs[at] & np.uint64((1 << FILTER_BITS) - 1)]]


def _known_runs(texts: pa.Array, known: _Filter) -> tuple[np.ndarray, ...]:
    """Word hashes, the texts' first words, and the runs that may be known: their hash,
    place and text. Runs that cross into the next text are none."""
    hashes, starts = word_hashes(texts, PUNCTUATION)
    runs = grams(hashes, SEED_WORDS)
    places = known.places(runs)
    text = np.searchsorted(starts, places, "right") - 1
    inside = places + SEED_WORDS <= starts[text + 1]
    places, text = places[inside], text[inside]
    return hashes, starts, runs[places].view(np.int64), places, text


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _read_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        hashes, starts = word_hashes(batch.column("text"), PUNCTUATION)
        words = np.split(hashes, starts[1:-1])
        runs = [grams(w, SEED_WORDS).view(np.int64) for w in words]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("item"),
                batch.column("nth"),
                pa.array([w.tobytes() for w in words], pa.binary()),
                _lists(np.concatenate([np.empty(0, np.int64), *runs]), np.array([len(r) for r in runs], np.int64)),
            ],
            names=["item", "nth", "words", "runs"],
        )


def _run_counter(known: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Filter(known)
        for batch in in_slices(batches):
            runs, n = np.unique(_known_runs(batch.column(0), lookup)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n, pa.int64())], names=["run", "n"])

    return count


def _seed_finder(known: bytes):
    """The word hashes of the documents that have seeds, and where the seeds are."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _Filter(known)
        for batch in in_slices(batches):
            hashes, starts, runs, places, text = _known_runs(batch.column("text"), lookup)
            hit, sizes = np.unique(text, return_counts=True)
            rows = pa.array(hit, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(rows),
                    batch.column("doc").take(rows),
                    pa.array([hashes[starts[t] : starts[t + 1]].tobytes() for t in hit], pa.binary()),
                    _lists(runs, sizes),
                    _lists((places - starts[text]).astype(np.int32), sizes),
                ],
                names=["id", "doc", "words", "runs", "places"],
            )

    return search


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment's score and its end (exclusive) in ``passage``."""
    place = np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        np.maximum(row, above + GAP, out=row)
        np.maximum(row, 0, out=row)
        # Words of the passage that are skipped: the best start further left.
        row = np.maximum.accumulate(row - GAP * place) + GAP * place
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
        above = row
    return best, end


def _aligner(min_score: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, nth = [], 0
            for row, (words, items) in enumerate(zip(batch.column("words"), batch.column("items"), strict=True)):
                hashes = np.frombuffer(words.as_py(), np.uint64)
                for item in items:
                    own = np.frombuffer(item["words"].as_py(), np.uint64)
                    best = _best_passage(own, hashes, item["begins"].as_py(), min_score)
                    if best[0] >= min_score:
                        rows.append((row, nth, *best))
                    nth += 1
            row, nth, score, first, end = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row, pa.int64())),
                    batch.column("items").flatten().field("item").take(pa.array(nth, pa.int64())),
                    pa.array(score, pa.float64()),
                    pa.array(first, pa.int32()),
                    pa.array(end, pa.int32()),
                ],
                names=["id", "item", "score", "first_word", "end_word"],
            )

    return search


def _best_passage(
    item: np.ndarray, hashes: np.ndarray, begins: list[int], min_score: float
) -> tuple[float, int, int]:
    """The best score over all places where ``item`` may begin; places closer than
    half an item are looked at together. Passages that cannot reach ``min_score``,
    as too few of their words are the item's, are left out."""
    slack = len(item) // 2 + 2
    best = (0.0, 0, 0)
    group = [begins[0]]
    for begin in [*begins[1:], None]:
        if begin is not None and begin - group[-1] <= slack:
            group.append(begin)
            continue
        low = max(0, group[0] - slack)
        high = min(len(hashes), group[-1] + len(item) + slack)
        passage = hashes[low:high]
        if np.isin(passage, item).sum() >= min_score * len(item):
            score, stop = align(item, passage)
            share = score / (MATCH * len(item))
            if share > best[0]:
                # Read backwards from its end, the same alignment ends where it begins.
                _, size = align(item[::-1], passage[:stop][::-1])
                best = (share, stop - size + low, stop + low)
        group = [begin]
    return best
