"""Quality rules: each is evaluated once into a ledger, policies then read its bits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.words import (
    NOT_SPACE,
    Texts,
    byte_set,
    map_texts,
    span_hashes,
    whole_windows,
    window_hashes,
)

SYMBOLS = byte_set(*((ord(c), ord(c)) for c in "#*$%&|<>"))
NOT_LINE_END = ~byte_set((0x0A, 0x0A))
UPPER = byte_set((ord("A"), ord("Z")))
LOWER_CASE = byte_set((ord("a"), ord("z")))
REPEAT_WINDOW = 8

# A rule fails where its condition on the measurements holds. Its place is its
# bit, so rules are only ever added at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "repeated_lines": "n_dup_lines > 0 and 100 * n_dup_lines > 30 * n_lines",
    "mostly_capitals": "n_upper > n_lower",
}


@dataclass(frozen=True)
class Policy:
    """A named version of which rules reject a document."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
FILTER = Policy("filter-1", tuple(r for r in RULES if r != "repeated_lines"))
STRICT = Policy("strict-1", tuple(RULES))


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between the offsets of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def repeated_words(words: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a window that its text holds twice or more."""
    at = whole_windows(first, window)
    text = np.searchsorted(first, at, "right").astype(np.uint64)
    hashes = window_hashes(words, window)[at] if len(at) else np.zeros(0, np.uint64)
    order = np.lexsort((hashes, text))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[twice], 1)
    np.add.at(cover, at[twice] + window, -1)
    return np.cumsum(cover)[:-1] > 0


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """What the rules look at, for each text of a slice."""
    data = texts.data
    starts, ends, first = texts.spans(NOT_SPACE)
    words = span_hashes(data, starts, ends)
    heads = (data & 0xC0) != 0x80  # bytes that begin a character

    begin, end, line = texts.spans(NOT_LINE_END)
    filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    text = np.repeat(np.arange(len(line) - 1), np.diff(line))
    hashes = span_hashes(data, begin, end)
    order = np.lexsort((hashes, text))  # stable: an earlier line comes first
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])

    return {
        "n_words": np.diff(first),
        "word_chars": per_text(heads & NOT_SPACE[data], texts.offsets),
        "n_symbols": per_text(SYMBOLS[data], texts.offsets),
        "n_lines": per_text(filled, line),
        "n_dup_lines": per_text(again & filled, line),
        "n_repeat_words": per_text(repeated_words(words, first, REPEAT_WINDOW), first),
        "n_upper": per_text(UPPER[data], texts.offsets),
        "n_lower": per_text(LOWER_CASE[data], texts.offsets),
    }


MEASURED = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_upper long, n_lower long"
)


def ledger(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measurements and failure bits of every rule, one row for each input row.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines with
    a word that equal an earlier line of the text, ``n_repeat_words`` the words
    in 8-word windows found twice or more in it. Bit i of ``failures`` is the
    i-th of ``RULES``. A null or empty text measures 0 everywhere and so fails
    ``few_words`` alone.
    """

    def compute(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        return [pa.array(v.astype(np.int64)) for v in measure(texts).values()]

    bits = sum(
        (F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())), F.lit(0)
    )
    return map_texts(documents, MEASURED, compute, keep).withColumn("failures", bits.cast("long"))


def rejects(policy: Policy) -> Column:
    """Whether a ledger row breaks one of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(rows: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only it rejects.

    One pass over the ledger: equal bit patterns are counted first, so what is
    compared with the rules is at most one row for each pattern.
    """
    patterns = rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("broken")).count()
    bits = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in policy.rules))
    return (
        patterns.select("broken", "count", F.explode(bits).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("broken").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("broken") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )
