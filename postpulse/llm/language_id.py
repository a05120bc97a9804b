"""Language identification with a small recurrent network over bytes.

Two gated recurrent layers, one per direction, read the UTF-8 bytes of a text in
windows of fixed length and give every byte position a probability per language;
a document's probabilities are the mean over its positions. The network is
trained with numpy by backpropagation through time on excerpts of labelled
documents, at most ``SAMPLE`` per language.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
rows without a label are never learned from, and where no row has one, every text is
``und`` with score 0; repeated rows stay repeated.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WINDOW = 128  # bytes that are read in one go
HIDDEN = 8  # units per direction
SAMPLE = 500  # labelled documents per language
SHARES = 64  # tasks that choose among the labelled documents of a language
EXCERPT = 512  # characters of each that are learned from
STEPS, BATCH, RATE = 300, 128, 0.02
AT_ONCE = 1024  # windows that are labelled at once


@dataclass
class Network:
    """``inputs`` holds what each byte adds to the gates (2 x 256 x 3 HIDDEN),
    ``recurrent`` what the last state adds (2 x HIDDEN x 3 HIDDEN), ``outputs`` and
    ``bias`` turn both states of a position into a score per language."""

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 1) -> Self:
        random = np.random.default_rng(seed)
        shapes = (
            (2, 256, 3 * HIDDEN), (2, HIDDEN, 3 * HIDDEN), (2 * HIDDEN, len(languages)), (len(languages),)
        )
        return cls(languages, *(random.normal(0, 0.3, s).astype(np.float32) for s in shapes))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def states(self, codes: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """The state after each byte of ``codes`` (WINDOW x n), forwards (way 0) or
        backwards (way 1). ``keep`` gathers what training needs of each step."""
        table, recurrent = self.inputs[way], self.recurrent[way]
        out = np.empty((*codes.shape, HIDDEN), np.float32)
        state = np.zeros((codes.shape[1], HIDDEN), np.float32)
        for t in range(len(codes))[:: 1 - 2 * way]:
            given = table[codes[t]]
            recalled = state @ recurrent
            gates = np.clip((given[:, : 2 * HIDDEN] + recalled[:, : 2 * HIDDEN]) * 0.25 + 0.5, 0, 1)
            stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            drive = given[:, 2 * HIDDEN :] + reset * recalled[:, 2 * HIDDEN :]
            new = drive / (1 + np.abs(drive))
            if keep is not None:
                keep.append((t, state, recalled[:, 2 * HIDDEN :], gates, drive, new))
            state = new + stay * (state - new)
            out[t] = state
        return out

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """WINDOW x n x languages."""
        both = np.concatenate([self.states(codes, 0), self.states(codes, 1)], axis=-1)
        return _softmax(both @ self.outputs + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def gradients(net: Network, codes: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss over all positions and its gradient for each of the weights."""
    kept: tuple[list, list] = ([], [])
    both = np.concatenate([net.states(codes, way, kept[way]) for way in (0, 1)], axis=-1)
    guess = _softmax(both @ net.outputs + net.bias)
    true = np.take_along_axis(guess, np.broadcast_to(labels[None, :, None], (*codes.shape, 1)), -1)
    loss = float(-np.log(true + 1e-9).mean())
    error = guess
    np.put_along_axis(error, np.broadcast_to(labels[None, :, None], (*codes.shape, 1)), true - 1, -1)
    error /= codes.size
    flat = error.reshape(-1, error.shape[-1])
    found = [np.zeros_like(w) for w in net.weights]
    found[2] = both.reshape(len(flat), -1).T @ flat
    found[3] = flat.sum(0)
    into_states = error @ net.outputs.T
    for way in (0, 1):
        own = into_states[..., way * HIDDEN : (way + 1) * HIDDEN]
        later = np.zeros_like(own[0])
        for t, before, recalled, gates, drive, new in reversed(kept[way]):
            stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            d_state = own[t] + later
            d_drive = d_state * (1 - stay) / (1 + np.abs(drive)) ** 2
            d_gates = np.concatenate([d_state * (before - new), d_drive * recalled], axis=1)
            d_gates *= 0.25 * ((gates > 0) & (gates < 1))
            d_recalled = np.concatenate([d_gates, d_drive * reset], axis=1)
            found[1][way] += before.T @ d_recalled
            np.add.at(found[0][way], codes[t], np.concatenate([d_gates, d_drive], axis=1))
            later = d_state * stay + d_recalled @ net.recurrent[way].T
    return loss, found


def fit(excerpts: list[tuple[str, str]], steps: int = STEPS, seed: int = 1) -> Network:
    """Train on (language, text) excerpts; every language has the same weight."""
    languages = sorted({language for language, _ in excerpts})
    if not languages:
        return Network.new([])
    windows: list[list[bytes]] = [[] for _ in languages]
    for language, text in excerpts:
        data = text.encode()
        cuts = range(0, max(len(data) - WINDOW, 0) + 1, WINDOW)
        windows[languages.index(language)] += [data[i : i + WINDOW].ljust(WINDOW) for i in cuts]
    codes = [np.frombuffer(b"".join(w), np.uint8).reshape(-1, WINDOW) for w in windows]
    random, net = np.random.default_rng(seed), Network.new(languages, seed)
    mean = [np.zeros_like(w) for w in net.weights]
    square = [np.zeros_like(w) for w in net.weights]
    for step in range(1, steps + 1):
        labels = random.integers(0, len(languages), BATCH)
        batch = np.stack([codes[k][random.integers(len(codes[k]))] for k in labels])
        _, found = gradients(net, np.ascontiguousarray(batch.T), labels)
        rate = RATE * (1 - step / (steps + 1))
        for w, m, s, g in zip(net.weights, mean, square, found, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def labelled_excerpts(
    docs: DataFrame, text_col: str, label_col: str, sample: int = SAMPLE
) -> list[tuple[str, str]]:
    """At most ``sample`` excerpts per label, chosen and placed by the text's hash."""
    rows = docs.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")).where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    chosen = F.xxhash64("text")
    start = F.pmod(chosen, F.greatest(F.char_length("text") - EXCERPT, F.lit(1))) + 1
    rows = rows.select(
        "label", chosen.alias("chosen"), F.substring("text", start.cast("int"), F.lit(EXCERPT)).alias("part")
    )
    some = rows.withColumn("share", F.pmod("chosen", F.lit(SHARES)))
    # The first rows of every share, then the first of these: no task sorts a whole language.
    for group in (["label", "share"], ["label"]):
        order = Window.partitionBy(*group).orderBy("chosen", "part")
        some = some.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= sample)
    return sorted((r.label, r.part) for r in some.select("label", "part").toLocalIterator())


def identify(
    docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col`` and the fields of ``predicted``."""
    found = docs.select(F.col(id_col), predicted(F.col(text_col), net).alias("found"))
    return found.select(id_col, "found.*")


def predicted(text: Column, net: Network) -> Column:
    """A struct of ``lang_pred``, ``score`` (the pooled probability of that language)
    and ``position_share``, the share of byte positions that are labelled with it."""

    if not net.languages:
        nothing = F.lit(0.0)
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), nothing.alias("score"), nothing.alias("position_share"))

    @F.pandas_udf("lang_pred string, score double, position_share double")
    def label(texts: pd.Series) -> pd.DataFrame:
        known = [t is not None and any(map(str.isalpha, t)) for t in texts]
        pooled, labels = pooled_labels(net, [t if k else "" for t, k in zip(texts, known, strict=True)])
        best, rows = pooled.argmax(axis=1), np.arange(len(texts))
        names = [net.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return pd.DataFrame(
            {
                "lang_pred": pd.Series(names, dtype=object),
                "score": np.clip(pooled[rows, best], 0, 1),
                "position_share": labels[rows, best],
            }
        )

    return label(text)


def pooled_labels(net: Network, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per text the mean probability of each language over all positions, and the
    share of positions labelled with it."""
    pooled = np.zeros((2, len(texts), len(net.languages)), np.float64)
    windows: list[bytes] = []
    owners: list[int] = []

    def flush() -> None:
        lengths = np.array([len(w) for w in windows])
        codes = np.frombuffer(b"".join(w.ljust(WINDOW) for w in windows), np.uint8)
        codes = np.ascontiguousarray(codes.reshape(-1, WINDOW).T)
        found = net.probabilities(codes)
        found *= (np.arange(WINDOW)[:, None] < lengths)[..., None]
        np.add.at(pooled[0], owners, found.sum(axis=0))
        top = (found >= found.max(axis=-1, keepdims=True)) & (found > 0)
        np.add.at(pooled[1], owners, top.sum(axis=0))
        windows.clear()
        owners.clear()

    sizes = np.ones((len(texts), 1))
    for nth, own in enumerate(texts):
        text = own.encode()
        sizes[nth] = max(1, len(text))
        for start in range(0, len(text), WINDOW):
            windows.append(text[start : start + WINDOW])
            owners.append(nth)
            if len(windows) == AT_ONCE:
                flush()
    if windows:
        flush()
    return pooled[0] / sizes, pooled[1] / sizes
