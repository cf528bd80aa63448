"""Benchmark passages in documents, found by one Aho-Corasick automaton."""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm import worker
from fraudlake.llm.words import LOWER, Texts, byte_set, map_texts

WINDOW = 10
AUTOMATON_BYTES = 2 << 20  # benchmark text in one automaton, which takes up to 100 times that; more text takes more scans

# Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
WORD = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NORMAL = np.where(WORD, LOWER, ord(" ")).astype(np.uint8)


def normal_words(data: bytes) -> list[bytes]:
    return data.translate(NORMAL.tobytes()).split()


class Passages:
    """An automaton over the numbers of the benchmark's words, which holds its items' windows.

    A window is ``window`` steps long, whatever its words, so the automaton
    takes a small part of what one over characters would. Each window has its
    length and the items that hold it.
    """

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], frozenset] = {}
        shared: dict[frozenset, frozenset] = {}  # most windows of an item have the same owners
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(text.encode())]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                key = tuple(words[i : i + window])
                found = owners.get(key, frozenset()) | {item}
                owners[key] = shared.setdefault(found, found)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        while owners:
            key, value = owners.popitem()
            self.automaton.add_word(key, (len(key), value))
        if self.numbers:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, tuple[int, frozenset]]]:
        """Last word, length and items of each window in a text."""
        if not words or not self.numbers:
            return []
        return list(self.automaton.iter(tuple([self.numbers.get(w, 0) for w in words])))


def _kept_passages(items: tuple[tuple[str | None, str], ...], window: int) -> Passages:
    """The automaton of a part of the benchmark; a worker keeps the latest one."""
    kept = worker.keep("passages", dict)
    if (items, window) not in kept:
        kept.clear()
        kept[items, window] = Passages(items, window)
    return kept[items, window]


def benchmark_parts(benchmark: DataFrame, limit: int = AUTOMATON_BYTES) -> list[tuple]:
    """The benchmark's items as (ID, text), in parts of about ``limit`` bytes."""
    parts, size = [[]], 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    for row in rows.distinct().toLocalIterator():
        if size + len(row.text) > limit and parts[-1]:
            parts.append([])
            size = 0
        parts[-1].append((row.item, row.text))
        size += len(row.text)
    return [tuple(sorted(p, key=str)) for p in parts]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Mark the words of each document that lie in a ``window``-word passage of a benchmark item.

    Returns the ``keep`` columns with ``n_words``, ``n_hit`` (words inside any
    passage), ``items`` (sorted IDs, as text, of the items with a passage
    there) and ``spans`` (begin and end of each hit run in characters of the
    original text), one row for each input row. An item with fewer words than
    a window is one passage; one without words has none. A null text has no
    words. A passage of an item without ID counts as hit but names no item.

    Each text is normalised and scanned once. The automaton holds the whole
    benchmark, which test sets keep small; beyond ``AUTOMATON_BYTES`` the
    documents are scanned once for each part and the hits are united, with a
    checkpoint between scans.
    """
    spark = documents.sparkSession
    keep = tuple(c for c in keep if c not in ("n_words", "n_hit", "items", "spans"))
    rows = documents.select(*dict.fromkeys([*keep, "text"]))
    parts = benchmark_parts(benchmark)
    for i, part in enumerate(parts):
        more = i < len(parts) - 1
        rows = _scan(rows, spark.sparkContext.broadcast(part), window, keep, i > 0, more)
        if more:  # one scan at a time, or a task would hold the automata of all parts at once
            rows = rows.checkpoint()
    return rows


def _scan(rows: DataFrame, items, window: int, keep: tuple, again: bool, more: bool) -> DataFrame:
    """Scan for one part of the benchmark and unite its hits with those found before."""

    def scan(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        passages = _kept_passages(items.value, window)
        before = [part.column(c).to_pylist() if again else None for c in ("spans", "items")]
        data, out = texts.data.tobytes(), []
        for i, (low, high) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
            text = data[low:high]
            words = normal_words(text)
            hits = passages.find(words)
            known = (before[0][i], before[1][i]) if again else ([], [])
            out.append((len(words), *_unite(text, words, hits, *known)))
        counts, n_hit, found, spans = zip(*out)
        return [
            pa.array(counts, pa.int64()),
            pa.array(n_hit, pa.int64()),
            pa.array(found, pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
        ]

    fields = "n_words long, n_hit long, items array<string>, spans array<struct<begin: long, end: long>>"
    return map_texts(
        rows, fields, scan, (*keep, "text") if more and "text" not in keep else keep, ["spans", "items"] if again else []
    )


def _unite(text: bytes, words: list[bytes], hits: list, spans: list, items: list) -> tuple[int, list, list]:
    """Hit words, items and character spans of one document."""
    if not hits and not spans:
        return 0, [], []
    inside = WORD[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    # characters before each byte, from the bytes that begin a character
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    marked = np.zeros(len(words), bool)
    for span in spans:
        marked |= (chars[starts] >= span["begin"]) & (chars[ends] <= span["end"])
    names = set(items)
    for last, (count, owners) in hits:
        marked[last - count + 1 : last + 1] = True
        names |= owners
    runs = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    found = [
        {"begin": int(chars[starts[a]]), "end": int(chars[ends[b - 1]])} for a, b in zip(runs[::2], runs[1::2])
    ]
    return int(marked.sum()), sorted(n for n in names if n is not None), found
