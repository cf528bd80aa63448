"""Toxicity scores from weak supervision: many voters, a label model, a linear classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.language import LETTERS
from fraudlake.llm.sampling import sample_per_class
from fraudlake.llm.words import Texts, long_lists, map_texts, span_hashes

TRAINING_TEXTS = 2500  # labelled texts of each class that the model learns from, at most
STEMS = (4, 5, 6, 7)  # bytes of a word's beginning that are terms beside the whole word
NEARBY = 100  # words within which a second use of a term counts as repetition
CORRELATED = 0.3  # voters whose errors agree less count as independent
EVIDENCE = 12.0  # least log-likelihood ratio of a term for the toxic class


def text_terms(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word stems in lower case, text and place of each, and the words in each text."""
    texts = Texts(pc.utf8_lower(part.column("text")))
    starts, ends, first = texts.spans(LETTERS)
    data = texts.data
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes, places = [span_hashes(data, starts, ends)], [np.arange(len(starts))]
    for length in STEMS:
        longer = ends - starts > length
        hashes.append(span_hashes(data, starts[longer], starts[longer] + length))
        places.append(np.flatnonzero(longer))
    place = np.concatenate(places)
    return np.concatenate(hashes), text[place], place, np.diff(first)


def distinct_terms(hashes: np.ndarray, owners: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once for each text, by text; one used again nearby is a second term, its hash plus one.

    A stem of ordinary words may turn up now and then in any text, yet mark
    toxic texts by its repetition.
    """
    order = np.lexsort((places, hashes, owners))
    hashes, owners, places = hashes[order], owners[order], places[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    near = np.flatnonzero(~new[1:] & (np.diff(places) <= NEARBY)) + 1
    once = np.flatnonzero(new)
    again = once[np.unique(np.searchsorted(once, near, "right") - 1)]
    terms = np.concatenate([hashes[once], hashes[again] + np.uint64(1)])
    texts = np.concatenate([owners[once], owners[again]])
    order = np.argsort(texts, kind="stable")
    return terms[order], texts[order]


@dataclass
class ToxicityModel:
    """Sorted lexicon terms with their weights, the weights of the patterns, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    patterns: np.ndarray
    bias: float

    def score(self, part: pa.RecordBatch) -> np.ndarray:
        hashes, owners, places, words = text_terms(part)
        total, held = np.zeros(len(words)), np.zeros(len(words), np.int64)
        if len(self.terms):
            known = np.unique(np.concatenate([self.terms, self.terms - np.uint64(1)]))
            found = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            hashes, owners = distinct_terms(hashes[found], owners[found], places[found])
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            found = self.terms[at] == hashes
            total = np.bincount(owners[found], self.weights[at[found]], len(words))
            held = np.bincount(owners[found], minlength=len(words))
        total = total + patterns(held, words) @ self.patterns + self.bias
        return 1 / (1 + np.exp(-total))


def presence(terms: np.ndarray, hashes: np.ndarray, owners: np.ndarray, texts: int) -> np.ndarray:
    """Which lexicon terms each text holds, as 0 and 1."""
    out = np.zeros((texts, len(terms)), np.float32)
    if len(terms) and len(hashes):
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        found = terms[at] == hashes
        out[owners[found], at[found]] = 1
    return out


def patterns(terms: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Pattern voters on the number of terms: none at all, several, and many for the text's length."""
    return np.stack([terms == 0, terms >= 3, terms * 50 > np.maximum(words, 1)], axis=1).astype(np.float32)


def learn_lexicon(hashes: np.ndarray, owners: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Terms that toxic texts hold far more often than chance allows."""
    terms, inverse = np.unique(hashes, return_inverse=True)
    inside = np.bincount(inverse, toxic[owners], len(terms))
    outside = np.bincount(inverse, 1 - toxic[owners], len(terms))
    share, total = toxic.mean(), inside + outside
    rate = np.clip(inside / total, 1e-9, 1 - 1e-9)
    evidence = inside * np.log(rate / share) + outside * np.log((1 - rate) / (1 - share))
    odds = (inside + 0.5) / (outside + 0.5) * (1 - share) / share
    return terms[(odds >= 10) & (evidence >= EVIDENCE)]


def label_model(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the toxic label, from votes alone.

    Expectation maximisation estimates how often each voter speaks up under
    either label. Voters that agree beyond what the label explains are
    correlated; each counts the less, the more of its neighbours repeat it.
    """
    belief = np.where(votes[:, :-3].any(1), 0.9, 0.05)
    trust = np.ones(votes.shape[1])
    for _ in range(rounds):
        rates = [(votes.T @ w + 0.5) / (w.sum() + 1) for w in (belief, 1 - belief)]
        expected = np.outer(belief, rates[0]) + np.outer(1 - belief, rates[1])
        rest = votes - expected
        scale = np.sqrt((rest * rest).sum(0)) + 1e-9
        together = np.abs(rest.T @ rest / np.outer(scale, scale))
        trust = 1 / np.maximum(1, (together * (together > CORRELATED)).sum(0))
        speak = np.log(rates[0] / rates[1]) * trust
        silent = np.log((1 - rates[0]) / (1 - rates[1])) * trust
        odds = votes @ speak + (1 - votes) @ silent + np.log(prior / (1 - prior))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def logistic(x: np.ndarray, y: np.ndarray, ridge: float, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton steps; the last is the bias."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    w, keep = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    keep[-1, -1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + keep, x.T @ (p - y) + keep @ w)
    return w


def train_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from a bounded sample of ``labels`` (``doc_id, toxic``) and their texts.

    The labels choose the lexicon whose terms vote, and set the scale of the
    final score. What the classifier learns from are the label model's
    posteriors. Without labels of both classes every text scores the same low
    value.
    """
    chosen = sample_per_class(labels, "toxic", limit)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def terms(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        hashes, owners, places, words = text_terms(part)
        hashes, owners = distinct_terms(hashes, owners, places)
        return [pa.array(words), long_lists(hashes, np.searchsorted(owners, np.arange(len(words) + 1)))]

    sample = map_texts(rows, "words long, terms array<long>", terms, keep=("toxic",)).toArrow()
    toxic = sample["toxic"].to_numpy().astype(float)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(3), -5.0)
    lists = sample["terms"].combine_chunks()
    hashes = lists.flatten().to_numpy().view(np.uint64)
    owners = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    lexicon = learn_lexicon(hashes, owners, toxic)
    present = presence(lexicon, hashes, owners, len(toxic))
    votes = np.column_stack([present, patterns(present.sum(1), sample["words"].to_numpy())])
    belief = label_model(votes, toxic.mean())
    w = logistic(votes, belief, ridge=0.3)
    scale, shift = logistic((votes @ w[:-1] + w[-1])[:, None], toxic, ridge=0.01)
    w = w * scale
    return ToxicityModel(lexicon, w[:-4], w[-4:-1], float(w[-1] + shift))


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and a ``score`` from 0 to 1 for the whole text of each input row.

    A null or empty text holds no term and gets the low score of such texts.
    """

    def compute(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        return [pa.array(model.score(part).astype(float))]

    return map_texts(documents, "score double", compute, keep)
