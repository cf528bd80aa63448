"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.words import (
    NOT_SPACE,
    Texts,
    map_texts,
    mix,
    slices,
    span_hashes,
    whole_windows,
    window_hashes,
)

LENGTH = 13

_EXCHANGED = "bucket int, settled boolean, hashes binary, ids binary"


class Windows:
    """Windows of ``length`` words in a slice of texts: text number, hash and anchor of each.

    The anchor is the smallest hash among the half-length windows inside it.
    Equal windows have equal anchors, and neighbours mostly share one.
    """

    def __init__(self, texts: Texts, length: int):
        self.starts, self.ends, self.first = texts.spans(NOT_SPACE)
        self.length = length
        self.words = span_hashes(texts.data, self.starts, self.ends)
        self.at = whole_windows(self.first, length)
        counts = np.maximum(np.diff(self.first) - length + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), counts)

    def anchors(self) -> np.ndarray:
        half = (self.length + 1) // 2
        least, span, wanted = window_hashes(self.words, half), 1, self.length - half + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            span += step
        return least[self.at]

    def hashes(self) -> np.ndarray:
        return window_hashes(self.words, self.length)[self.at]


def _blobs(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """One packed binary value of each column for each distinct key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    offsets = pa.py_buffer((np.append(begin, len(keys)) * 8).astype(np.int32))
    return keys[begin], [
        pa.Array.from_buffers(pa.binary(), len(begin), [None, offsets, pa.py_buffer(c[order])])
        for c in columns
    ]


def _grouped(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (hash, id) pairs in order, with the smallest and largest ID of each hash."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    if len(hashes):
        fresh = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])])
        hashes, ids = hashes[fresh], ids[fresh]
    begin = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
    sizes = np.diff(np.append(begin, len(hashes)))
    return hashes, ids, np.repeat(ids[begin], sizes), np.repeat(ids[begin + sizes - 1], sizes)


def _send(hashes: np.ndarray, ids: np.ndarray, buckets: int, later: bool) -> pa.RecordBatch:
    """Rows for the exchange: what other slices must know, and what this one settles.

    A hash needs no more than two of its documents to meet those of other
    slices, so a passage in very many documents stays a few entries a slice.
    """
    hashes, ids, low, high = _grouped(hashes, ids)
    settled = ids > low if later else (ids > low) & (ids < high)
    parts = []
    for done in (False, True):
        pick = settled == done
        spread = mix(ids[pick].view(np.uint64)) if done else hashes[pick]
        keys, (packed, owners) = _blobs((spread % np.uint64(buckets)).astype(np.int32), hashes[pick], ids[pick])
        parts.append(
            pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.full(len(keys), done)), packed, owners],
                ["bucket", "settled", "hashes", "ids"],
            )
        )
    return pa.concat_batches(parts)


def _gathered(batches: Iterator[pa.RecordBatch], *names: str) -> tuple[np.ndarray, ...]:
    """All hashes and IDs of a partition; with a flag column, those flagged follow apart."""
    parts: dict[bool, tuple[list, list]] = {False: ([], []), True: ([], [])}
    for batch in batches:
        flags = batch.column("settled").to_pylist() if "settled" in names else [False] * len(batch)
        for flag, hashes, ids in zip(flags, batch.column("hashes").to_pylist(), batch.column("ids").to_pylist()):
            parts[flag][0].append(np.frombuffer(hashes, np.uint64))
            parts[flag][1].append(np.frombuffer(ids, np.int64))
    return tuple(
        np.concatenate([np.zeros(0, kind), *found])
        for flag in (False, True)
        for found, kind in zip(parts[flag], (np.uint64, np.int64))
    )


def _repeated(sent: DataFrame, buckets: int, later: bool) -> DataFrame:
    """Hashes that occur in several documents, packed by document.

    ``later`` leaves out the document with the smallest ID. The answers travel
    packed by buckets of documents, so their rows do not grow with the number
    of partitions that each document's windows went to.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, done_hashes, done_ids = _gathered(batches, "settled")
        hashes, ids, low, high = _grouped(hashes, ids)
        found = ids > low if later else low < high
        hashes, ids = np.concatenate([hashes[found], done_hashes]), np.concatenate([ids[found], done_ids])
        home = (mix(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
        keys, packed = _blobs(home, hashes, ids)
        yield pa.RecordBatch.from_arrays([pa.array(keys), *packed], ["bucket", "hashes", "ids"])

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, _, _ = _gathered(batches)
        owners, (packed,) = _blobs(ids, hashes)
        yield pa.RecordBatch.from_arrays([pa.array(owners), packed], ["doc_id", "found"])

    return (
        sent.repartitionById(buckets, "bucket")
        .mapInArrow(settle, "bucket int, hashes binary, ids binary")
        .repartitionById(buckets, "bucket")
        .mapInArrow(by_document, "doc_id long, found binary")
    )


def _known(part: pa.RecordBatch) -> np.ndarray:
    """The packed hashes of each document, tied to its row in the slice."""
    rows = [r or b"" for r in part.column("found").to_pylist()]
    text = np.repeat(np.arange(len(rows), dtype=np.uint64), [len(r) // 8 for r in rows])
    return _tied(np.frombuffer(b"".join(rows), np.uint64), text)


def _tied(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def remove_repeats(documents: DataFrame, length: int = LENGTH, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut every word inside a ``length``-word window that starts in a document with a smaller ID.

    Returns the ``keep`` columns with ``text`` (what is left, white space
    between kept words as it was), ``n_words`` and ``n_removed`` for each
    input row. Windows are judged on the input, so the first document with a
    passage keeps it whole, however many others repeat it. Repeats inside one
    document, or in rows with the same ID, are left alone. A null text comes
    back empty with no words; a row without ``doc_id`` neither loses words nor
    takes them from others.

    Windows are compared in levels of doubling length. Half-length windows
    come first, thinned to one anchor for each run of full windows; only full
    windows whose anchor is repeated go on to the next level. Longer repeats
    consist of repeated windows of ``length``, so the levels end there.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _exchange(batches, length, buckets, anchors=True)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _exchange(batches, length, buckets, anchors=False)

    def cut(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        found = Windows(texts, length)
        known = _known(part)
        begin = found.at[np.isin(_tied(found.hashes(), found.text), known)] if len(known) else found.at[:0]
        cover = np.zeros(len(found.words) + 1, np.int64)
        np.add.at(cover, begin, 1)
        np.add.at(cover, begin + length, -1)
        gone = np.cumsum(cover)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.first])
        text = _without(texts, found, gone, removed > 0)
        return [pa.array(text, pa.string()), pa.array(np.diff(found.first)), pa.array(removed)]

    # both joins read the texts in one way, so that Spark shuffles them once
    rows = documents.select(*dict.fromkeys(["doc_id", *keep, "text"]))
    known, unknown = rows.where("doc_id is not null"), rows.where("doc_id is null")
    first = _repeated(known.select("doc_id", "text").mapInArrow(anchors, _EXCHANGED), buckets, later=False)
    second = _repeated(known.join(first, "doc_id").mapInArrow(windows, _EXCHANGED), buckets, later=True)
    rows = known.join(second, "doc_id", "left").unionByName(unknown, allowMissingColumns=True)
    return map_texts(rows, "text string, n_words long, n_removed long", cut, keep, also=["found"])


def _exchange(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int, anchors: bool
) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches):
        found = Windows(texts, length)
        if not len(found.at):
            continue
        hashes, text = found.anchors(), found.text
        if anchors:
            fresh = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])
            hashes, text = hashes[fresh], text[fresh]
        else:
            candidate = np.isin(_tied(hashes, text), _known(part))
            hashes, text = found.hashes()[candidate], text[candidate]
        yield _send(hashes, part.column("doc_id").to_numpy()[text], buckets, later=not anchors)


def _without(texts: Texts, found: Windows, gone: np.ndarray, touched: np.ndarray) -> list[str]:
    """Each text without the words in ``gone`` and the white space after them."""
    out = []
    data, offsets = texts.data.tobytes(), texts.offsets
    for i, change in enumerate(touched):
        low, high = found.first[i], found.first[i + 1]
        if not change:
            out.append(data[offsets[i] : offsets[i + 1]].decode())
            continue
        kept = np.flatnonzero(~gone[low:high]) + low
        # runs of kept words, each up to the start of the word that follows it
        last = np.append(found.starts[low + 1 : high], offsets[i + 1])
        begin = kept[np.append(True, np.diff(kept) > 1)[: len(kept)]]
        end = kept[np.append(np.diff(kept) > 1, True)[: len(kept)]]
        out.append(b"".join(data[found.starts[a] : last[b - low]] for a, b in zip(begin, end)).decode())
    return out
