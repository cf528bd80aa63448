"""Language identification by a bidirectional recurrent network over bytes."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.llm import worker
from fraudlake.llm.sampling import sample_per_class
from fraudlake.llm.words import LOWER, Texts, byte_set, map_texts, ranges, span_hashes

UNDETERMINED = "und"
TRAINING_TEXTS = 3000  # labelled texts that the network learns from, at most
TRAINING_RUNS = 200_000  # runs of letters that it learns from, at most
LONGEST = 12  # bytes that the network reads at once; longer runs are read in parts
HIDDEN = 16
STEPS = 300
BATCH = 512
CACHED = 500_000  # runs whose labels one Python worker remembers

_ONE_HOT = np.eye(256, dtype=np.float32)
LETTERS = byte_set((ord("A"), ord("Z")), (ord("a"), ord("z")), (0x80, 0xFF))


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, then start, end and text offsets of runs of letters of at most ``LONGEST`` bytes."""
    starts, ends, first = texts.spans(LETTERS)
    parts = -(-(ends - starts) // LONGEST)
    number = ranges(np.zeros(len(parts), np.int64), parts)
    begin = np.repeat(starts, parts) + number * LONGEST
    end = np.minimum(begin + LONGEST, np.repeat(ends, parts))
    return LOWER[texts.data], begin, end, np.concatenate([[0], np.cumsum(parts)])[first]


def byte_table(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The runs as rows of byte values, -1 after their end."""
    width = int((ends - starts).max(initial=1))
    at = starts[:, None] + np.arange(width)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)].astype(np.int64), -1)


@dataclass
class Network:
    """Two gated recurrent layers, one for each direction, and a softmax at every position."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> Network:
        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        weights = {"out": normal(2 * HIDDEN, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        for way in "fb":
            weights[f"{way}_in"] = normal(256, 3 * HIDDEN) * 8
            weights[f"{way}_gates"] = normal(HIDDEN, 2 * HIDDEN)
            weights[f"{way}_new"] = normal(HIDDEN, HIDDEN)
        return cls(languages, weights)

    def _forward(self, way: str, steps: np.ndarray) -> list[tuple]:
        """States of one direction; each step keeps what backpropagation needs."""
        w = self.weights
        state = np.zeros((steps.shape[1], HIDDEN), np.float32)
        kept = []
        for byte in steps:
            real = (byte >= 0)[:, None]
            drive = w[f"{way}_in"][byte]
            gates = 1 / (1 + np.exp(-(drive[:, : 2 * HIDDEN] + state @ w[f"{way}_gates"])))
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(drive[:, 2 * HIDDEN :] + (reset * state) @ w[f"{way}_new"])
            before, state = state, np.where(real, state + update * (new - state), state)
            kept.append((byte, real, before, update, reset, new, state))
        return kept

    def _run(self, table: np.ndarray) -> tuple[list, list, np.ndarray, np.ndarray]:
        """Both directions, the joined states and the log-probabilities at every position."""
        steps = table.T
        ahead, back = self._forward("f", steps), self._forward("b", steps[::-1])
        states = np.concatenate(
            [np.stack([k[-1] for k in ahead]), np.stack([k[-1] for k in back[::-1]])], axis=2
        )
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(2, keepdims=True)
        return ahead, back, states, scores - np.log(np.exp(scores).sum(2, keepdims=True))

    def label(self, table: np.ndarray) -> np.ndarray:
        """For each run and language: the sum of log-probabilities over positions, then positions won."""
        out = np.empty((len(table), 2 * len(self.languages)), np.float32)
        for low in range(0, len(table), 4096):
            part = table[low : low + 4096]
            logs = self._run(part)[3]
            real = (part.T >= 0)[:, :, None]
            won = logs == logs.max(2, keepdims=True)
            out[low : low + 4096] = np.concatenate([(logs * real).sum(0), (won & real).sum(0)], axis=1)
        return out

    def gradient(self, table: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over positions, by backpropagation through time."""
        ahead, back, states, logs = self._run(table)
        real = (table.T >= 0)[:, :, None]
        error = np.exp(logs)
        error[:, np.arange(len(table)), target] -= 1
        error *= real / np.float32(real.sum())
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["out"] = np.einsum("tnh,tnk->hk", states, error)
        grads["bias"] = error.sum((0, 1))
        into = error @ self.weights["out"].T
        self._backward("f", ahead, into[:, :, :HIDDEN], grads)
        self._backward("b", back, into[::-1, :, HIDDEN:], grads)
        return grads

    def _backward(self, way: str, kept: list[tuple], into: np.ndarray, grads: dict) -> None:
        w = self.weights
        carried = np.zeros_like(into[0])
        for (byte, real, before, update, reset, new, _), error in zip(reversed(kept), into[::-1]):
            total = carried + error
            inner = total * real
            d_new = inner * update * (1 - new * new)
            d_held = d_new @ w[f"{way}_new"].T
            d_update = inner * (new - before) * update * (1 - update)
            d_reset = d_held * before * reset * (1 - reset)
            d_gates = np.concatenate([d_update, d_reset], axis=1)
            grads[f"{way}_new"] += (reset * before).T @ d_new
            grads[f"{way}_gates"] += before.T @ d_gates
            grads[f"{way}_in"] += _ONE_HOT[byte].T @ np.concatenate([d_gates, d_new], axis=1)
            carried = total * ~real + inner * (1 - update) + d_held * reset + d_gates @ w[f"{way}_gates"].T


def train(runs: np.ndarray, target: np.ndarray, counts: np.ndarray, languages: list[str], seed: int = 1) -> Network:
    """Fit a network to runs drawn by how often they occur, with Adam."""
    rng = np.random.default_rng(seed)
    net = Network.fresh(languages, rng)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    share = counts / counts.sum()
    for step in range(1, STEPS + 1):
        pick = rng.choice(len(runs), BATCH, p=share)
        rate = 0.02 * min(1, 2 * (1 - (step - 1) / STEPS))
        table = runs[pick]
        for k, g in net.gradient(table[:, : (table >= 0).sum(1).max()], target[pick]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            net.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return net


def train_identifier(documents: DataFrame, limit: int = TRAINING_TEXTS) -> Network | None:
    """Learn languages from ``text`` and ``lang`` of a bounded sample of ``documents``.

    The sample holds about ``limit`` texts and, of their distinct runs, at most ``TRAINING_RUNS``,
    both shared evenly among the languages: of each, the most frequent runs. Rows without a language are ignored;
    without any labelled letters there is nothing to learn and the result is None.
    """
    known = documents.where("lang is not null and text is not null")
    share = max(1, known.select("lang").distinct().count())
    chosen = sample_per_class(known, "lang", max(1, limit // share)).select("doc_id").distinct()
    rows = known.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")

    def distinct_runs(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        data, starts, ends, first = letter_runs(texts)
        data = data.tobytes()
        runs = [
            [data[a:b] for a, b in zip(starts[low:high].tolist(), ends[low:high].tolist())]
            for low, high in zip(first[:-1], first[1:])
        ]
        return [pa.array(runs, pa.list_(pa.binary()))]

    counted = (
        map_texts(rows, "runs array<binary>", distinct_runs, keep=("lang",))
        .select("lang", F.explode("runs").alias("run"))
        .groupBy("lang", "run")
        .count()
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "run")))
        .where(F.col("place") <= max(1, TRAINING_RUNS // share))
        .drop("place")
        .toPandas()
        .sort_values(["count", "run", "lang"], ascending=[False, True, True], ignore_index=True)
    )
    if not len(counted):
        return None
    languages = sorted(counted["lang"].unique())
    target = counted["lang"].map(languages.index).to_numpy()
    lengths = counted["run"].str.len().to_numpy()
    data = np.frombuffer(b"".join(counted["run"]), np.uint8)
    ends = np.cumsum(lengths)
    counts = counted["count"].to_numpy(float)
    counts /= np.bincount(target, counts)[target]
    return train(byte_table(data, ends - lengths, ends), target, counts, languages)


class Labels:
    """Labels of the runs seen so far by their hash, so that a word is read once."""

    def __init__(self, net: Network):
        self.net = net
        self.hashes, self.values = np.zeros(0, np.uint64), np.zeros((0, 2 * len(net.languages)), np.float32)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        unique, one, every = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(unique, self.hashes, assume_unique=True))
        if len(self.hashes) + len(new) > CACHED and len(self.hashes):
            self.__init__(self.net)
            new = np.arange(len(unique))
        new = new[np.argsort((ends - starts)[one[new]], kind="stable")]  # similar lengths together
        at = one[new]
        parts = [
            self.net.label(byte_table(data, starts[at[i : i + 4096]], ends[at[i : i + 4096]]))
            for i in range(0, len(at), 4096)
        ]
        hashes = np.concatenate([self.hashes, unique[new]])
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], np.concatenate([self.values, *parts])[order]
        return self.values[np.searchsorted(self.hashes, unique)][every]


def identify_languages(documents: DataFrame, net: Network | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of whole texts.

    Returns the ``keep`` columns with ``lang_pred``, ``score`` (0 to 1) and
    ``lang_shares`` (each language's share of the labelled positions, for
    mixed texts) for each input row. The network labels every byte of every
    run of letters; a text takes the language with the highest mean
    log-probability. A null text, one without letters, or any text when there
    was nothing to learn is ``und`` with score 0.
    """
    languages = net.languages if net else []
    model, key = documents.sparkSession.sparkContext.broadcast(net), uuid4().hex

    def compute(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        count = len(texts.offsets) - 1
        data, starts, ends, first = letter_runs(texts)
        sums = np.zeros((count, 2 * len(languages)))
        if languages and len(starts):
            values = worker.keep(key, lambda: Labels(model.value)).find(data, starts, ends)
            full = np.diff(first) > 0
            sums[full] = np.add.reduceat(values, first[:-1][full], dtype=np.float64)
        logs, won = sums[:, : len(languages)], sums[:, len(languages) :]
        total = won.sum(1, keepdims=True)
        has_letters = total[:, 0] > 0
        plain = np.concatenate([[0], np.cumsum(LETTERS[texts.data] & (texts.data < 0x80))])[texts.offsets]
        for i in np.flatnonzero(has_letters & (np.diff(plain) == 0)):  # perhaps only signs, no letters
            text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode()
            has_letters[i] = any(map(str.isalpha, text))
        if languages:
            weight = np.exp(logs / np.maximum(total, 1) * 4)
            best, score = weight.argmax(1), weight.max(1) / weight.sum(1)
        else:
            best, score = np.zeros(count, int), np.zeros(count)
        names = [languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letters)]
        shares = [
            [(k, float(v)) for k, v in zip(languages, row)] if ok else []
            for row, ok in zip(won / np.maximum(total, 1), has_letters)
        ]
        return [
            pa.array(names, pa.string()),
            pa.array(np.where(has_letters, score, 0.0)),
            pa.array(shares, pa.map_(pa.string(), pa.float64())),
        ]

    return map_texts(documents, "lang_pred string, score double, lang_shares map<string, double>", compute, keep)
