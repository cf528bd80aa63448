"""Quality scores from a generalised additive model with pairwise interactions."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.rules import measure
from fraudlake.llm.sampling import sample_per_class
from fraudlake.llm.words import NOT_SPACE, Texts, byte_set, map_texts, span_hashes

TRAINING_TEXTS = 10_000  # labelled texts of each class that the model learns from, at most
BINS = 24
PAIRS = 6
ROUNDS = 60
RATE = 0.2

DIGITS = byte_set((ord("0"), ord("9")))
MARKS = byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def features(texts: Texts) -> np.ndarray:
    """One row of length-free measurements for each text."""
    m = measure(texts)
    starts, ends, first = texts.spans(NOT_SPACE)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = np.stack([text.astype(np.uint64), span_hashes(texts.data, starts, ends)])
    order = np.lexsort((words[1], words[0]))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (words[:, order][:, 1:] != words[:, order][:, :-1]).any(0)
    run = np.flatnonzero(fresh)
    largest = np.zeros(len(first) - 1)
    np.maximum.at(largest, text[order[run]], np.diff(np.append(run, len(order))))
    again = np.zeros(len(starts))
    again[1:] = (words[1][1:] == words[1][:-1]) & (text[1:] == text[:-1])
    sums = lambda flags, offsets: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=float)])[offsets])
    n, chars = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1)
    return np.stack(
        [
            np.log1p(m["n_words"]),
            m["word_chars"] / n,
            m["n_symbols"] / n,
            m["n_dup_lines"] / np.maximum(m["n_lines"], 1),
            m["n_repeat_words"] / n,
            m["n_upper"] / np.maximum(m["n_upper"] + m["n_lower"], 1),
            m["n_lines"] / n,
            np.bincount(text[order[run]], minlength=len(n)) / n if len(order) else np.zeros(len(n)),
            largest / n,
            sums(again, first) / n,
            sums(DIGITS[texts.data], texts.offsets) / chars,
            sums(MARKS[texts.data], texts.offsets) / chars,
        ],
        axis=1,
    )


@dataclass
class AdditiveModel:
    """A lookup table over the bins of each feature and of each chosen pair."""

    cuts: list[np.ndarray]
    bias: float = 0.0
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, i], "right") for i, c in enumerate(self.cuts)], axis=1)

    def total(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(len(bins), self.bias)
        for at, table in self.tables.items():
            out += table[tuple(bins[:, i] for i in at)]
        return out


def _leaf(grad: np.ndarray, hess: np.ndarray) -> tuple[float, float]:
    """Newton step of a leaf and the loss it saves."""
    g, h = grad.sum(), hess.sum() + 1.0
    return -g / h, g * g / h


def shallow_tree(grad: np.ndarray, hess: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """A tree over a table of bins, cut along any of its axes: step for each cell, and gain."""
    step, best = _leaf(grad, hess)
    table = np.full(grad.shape, step)
    if not depth:
        return table, best
    choice = None
    for axis in range(grad.ndim):
        others = tuple(i for i in range(grad.ndim) if i != axis)
        g, h = np.cumsum(grad.sum(others)), np.cumsum(hess.sum(others))
        gains = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
        if len(gains) and gains.max() > best + 1e-9:
            best, choice = gains.max(), (axis, int(gains.argmax()) + 1)
    if choice is None:
        return table, best
    axis, at = choice
    parts = [
        shallow_tree(g, h, depth - 1)
        for g, h in zip(np.split(grad, [at], axis), np.split(hess, [at], axis), strict=True)
    ]
    return np.concatenate([p[0] for p in parts], axis), parts[0][1] + parts[1][1]


def fit_additive(x: np.ndarray, y: np.ndarray, pairs: int = PAIRS, rounds: int = ROUNDS) -> AdditiveModel:
    """Boost shallow trees in turn over the features, then over the pairs that gain most."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x[:, i], quantiles)) for i in range(x.shape[1])])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model.bias = float(np.log(share / (1 - share)))
    bins = model.bins(x)
    total = np.full(len(y), model.bias)

    def tree(at: tuple[int, ...], depth: int) -> tuple[np.ndarray, float]:
        p = 1 / (1 + np.exp(-total))
        shape = tuple(len(model.cuts[i]) + 1 for i in at)
        cell = np.ravel_multi_index(tuple(bins[:, i] for i in at), shape)
        size = int(np.prod(shape))
        sums = [np.bincount(cell, v, size).reshape(shape) for v in (p - y, p * (1 - p))]
        return shallow_tree(*sums, depth)

    def boost(chosen: list[tuple[int, ...]], depth: int) -> None:
        for _ in range(rounds):
            for at in chosen:
                step = RATE * tree(at, depth)[0]
                model.tables[at] = model.tables.get(at, 0) + step
                total[:] += step[tuple(bins[:, i] for i in at)]

    boost([(i,) for i in range(x.shape[1])], 2)
    gains = {at: tree(at, 2)[1] for at in combinations(range(x.shape[1]), 2)}
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs], 2)
    return model


def train_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> AdditiveModel:
    """Learn from a bounded sample of ``labels`` (``doc_id, quality``) and their texts.

    Only the measurements of the sampled texts come to the driver. Without
    labels every text scores one half.
    """
    chosen = sample_per_class(labels, "quality", limit)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def compute(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        return [pa.array(features(texts).tolist(), pa.list_(pa.float64()))]

    sample = map_texts(rows, "x array<double>", compute, keep=("quality",)).toArrow()
    if not len(sample):
        return AdditiveModel([])
    x = np.array(sample["x"].to_pylist())
    return fit_additive(x, sample["quality"].to_numpy().astype(float))


def score_quality(documents: DataFrame, model: AdditiveModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and a ``score`` from 0 to 1 for the whole text of each input row.

    A null or empty text is scored by its measurements, which are all 0.
    """

    def compute(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        x = features(texts)
        total = model.total(model.bins(x)) if model.cuts else np.zeros(len(x))
        return [pa.array(1 / (1 + np.exp(-total)))]

    return map_texts(documents, "score double", compute, keep)
