"""Words, lines and their hashes over whole batches of texts, in numpy.

The jobs on word windows read a text column as one byte buffer and find word
boundaries, hashes and windows for all texts of a slice at once, so the work
per word stays in compiled loops. A slice holds a few megabytes of whole
texts; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fraudlake.llm.worker import release

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in the inclusive ``ranges``."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# White space is the ASCII space, tab, line feed, vertical tab, form feed and return.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


class Texts:
    """Texts of one slice: their bytes, and where each begins and ends."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = whole[ends[0] : ends[-1]]
        self.offsets = ends - ends[0]

    def lowered(self) -> np.ndarray:
        """The bytes with A-Z in lower case."""
        return LOWER[self.data]

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes in the table ``inside``: starts, ends, and per text its first run.

        A run never crosses from one text into the next.
        """
        kept = inside[self.data]
        edges = self.offsets[:-1][np.diff(self.offsets) > 0]
        start = kept.copy()
        start[1:] &= ~kept[:-1]
        start[edges] = kept[edges]
        end = kept.copy()
        end[:-1] &= ~kept[1:]
        last = edges[1:] - 1
        end[last] = kept[last]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into slices of whole texts with about ``limit`` bytes each."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False))
        low = 0
        while low < len(sizes):
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + limit, "right")))
            part = batch.slice(low, high - low)
            yield part, Texts(part.column(column))
            low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""

    def powers(base: int) -> np.ndarray:
        out = np.full(_BLOCK + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans come in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    power, inverse = _powers()
    low = 0
    while low < len(starts):
        high = int(np.searchsorted(ends, starts[low] + _BLOCK, "right"))
        if high <= low:  # one span longer than a block
            digest = blake2b(data[starts[low] : ends[low]].tobytes(), digest_size=8).digest()
            out[low] = int.from_bytes(digest, "little")
            low += 1
            continue
        first, size = starts[low], ends[high - 1] - starts[low]
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[first : first + size] + np.uint64(1)) * power[:size], out=sums[1:])
        begin, end = starts[low:high] - first, ends[low:high] - first
        out[low:high] = mix((sums[end] - sums[begin]) * inverse[begin])
        low = high
    return out


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` consecutive word hashes, by start.

    Windows that cross from one text into the next are included; see
    ``whole_windows``.
    """
    count = max(0, len(words) - length + 1)
    total = words[:count].copy()
    for i in range(1, length):
        total *= _STEP
        total += words[i : i + count]
    return mix(total + np.uint64(length))


def whole_windows(first: np.ndarray, length: int) -> np.ndarray:
    """Start positions of the windows that lie inside one text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return ranges(first[:-1], counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each start, ``count`` of them, one after another."""
    shift = np.repeat(starts - np.cumsum(counts) + counts, counts)
    return np.arange(len(shift)) + shift


def map_texts(
    df: DataFrame,
    fields: str,
    compute: Callable[[pa.RecordBatch, Texts], list[pa.Array]],
    keep: Iterable[str] = ("doc_id",),
    also: Iterable[str] = (),
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns of ``df`` and the new ``fields`` that ``compute`` gives for each slice.

    A kept column with the name of a new field gives way to it. ``compute``
    also sees the columns in ``also``.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    schema = StructType([df.schema[c] for c in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slices(batches, text):
            kept = [part.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays(kept + compute(part, texts), schema.names)
        release()

    return df.select(*dict.fromkeys([*keep, *also, text])).mapInArrow(run, schema)


def long_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An array<long> column from 64-bit values and the offsets of its rows."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
