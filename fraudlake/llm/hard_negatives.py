"""Hard negatives: rows of another label that come close to an anchor, but not as close as its positives.

The negatives of each positive lie in a window of scores below it, and the
windows of one anchor overlap. Their upper limits cut the scores into disjoint
slots. Each task keeps the best few rows of every slot; the best of a window
are then among those of its own slot and the slots below it, so one pass over
the rows answers all windows.

Anchors and rows are compared in blocks of integer vectors. Rows are dealt
over groups, each of which meets every block of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
_COMPONENTS = 1 << 18  # of the vectors in one block
_ROWS, _ANCHORS = 4096, 1024  # in one block
_GROUP = 1 << 20  # rows that meet each copy of the anchors
_LEAST_GROUPS = 16
_OPEN = 32  # anchor blocks whose best rows a task holds at once
_FAR = 1 << 60  # beyond any score
_SCORE_BITS = 56  # scores stay below this, so that a hundred of them fit 64 bits

_BLOCK = "dim int, ids array<long>, labels array<int>, vectors binary"


def _usable(rows: DataFrame) -> DataFrame:
    """Rows that take part: with ID and label, and a vector of finite components of a usable size."""
    size = F.lit(2.0 ** (_SCORE_BITS / 2)) / F.sqrt(F.size("embedding") + F.lit(1))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * SCALE + 1 < size))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), "embedding")
    return rows.dropna().where(usable)


def _blocks(rows: DataFrame, limit: int, scores: str = "") -> DataFrame:
    """Rows packed into blocks of vectors of one length, with the arrays of their ``scores`` column."""

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lists = part.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            for dim in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == dim)
                step = max(1, min(limit, _COMPONENTS // max(dim, 1)))
                for low in range(0, len(at), step):
                    some = part.take(pa.array(at[low : low + step]))
                    values = some.column("embedding").flatten().to_numpy(False).astype(np.float64)
                    columns = [
                        pa.array([dim], pa.int32()),
                        pa.array([some.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                        pa.array([some.column("label").to_pylist()], pa.list_(pa.int32())),
                        pa.array([np.floor(SCALE * values).astype(np.int32).tobytes()], pa.binary()),
                    ]
                    if scores:
                        columns.append(pa.array([some.column(scores).to_pylist()], pa.list_(pa.list_(pa.int64()))))
                    yield pa.RecordBatch.from_arrays(columns, names)

    schema = _BLOCK + (f", {scores} array<array<long>>" if scores else "")
    names = [field.split()[0] for field in schema.split(", ")]
    return rows.mapInArrow(pack, schema)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors; those that fit a double's 53 bits take the fast way."""
    highest = [int(np.abs(m).max(initial=0)) for m in (a, b)]
    if highest[0] * highest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class _Best:
    """The best rows of each slot of each anchor of one block, as far as a task has seen."""

    def __init__(self, anchors: dict, best: int):
        self.ids = np.array(anchors["ids"], np.int64)
        self.labels = np.array(anchors["labels"])
        self.vectors = np.frombuffer(anchors["vectors"], np.int32).reshape(len(self.ids), -1)
        self.best = best
        positives = anchors.get("positives")
        width = max(map(len, positives)) if positives else 1
        # Slots go down from the best positive's limit; anchors with fewer positives repeat an empty slot.
        self.upper = np.full((len(self.ids), width), _FAR if positives is None else -_FAR)
        self.lower = np.full((len(self.ids), width), -_FAR if positives is None else _FAR)
        self.wants_same = positives is None
        for i, scores in enumerate(positives or []):
            found = np.array(scores, np.int64)
            self.upper[i, : len(found)] = 90 * found // 100
            self.lower[i, : len(found)] = -(-30 * found // 100)
        self.rows = np.zeros((4, 0), np.int64)  # anchor, slot, score, ID

    def add(self, block: dict) -> None:
        ids, labels = np.array(block["ids"], np.int64), np.array(block["labels"])
        vectors = np.frombuffer(block["vectors"], np.int32).reshape(len(ids), -1)
        scores = _products(self.vectors, vectors)
        fits = (self.labels[:, None] == labels) == self.wants_same
        fits &= self.ids[:, None] != ids
        fits &= (scores >= self.lower.min(axis=1)[:, None]) & (scores <= self.upper[:, :1])
        anchor, row = np.nonzero(fits)
        score = scores[anchor, row]
        slot = (score[:, None] <= self.upper[anchor]).sum(axis=1) - 1
        keep = score >= self.lower[anchor, slot]
        new = np.stack([anchor, slot, score, ids[row]])[:, keep]
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[3], -rows[2], rows[1], rows[0]))]
        first = np.ones(rows.shape[1], bool)
        first[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        starts = np.flatnonzero(first)
        place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
        self.rows = rows[:, place < self.best]
        # A full slot takes no row below its last one.
        full = self.rows[:, place[place < self.best] == self.best - 1]
        self.lower[full[0], full[1]] = np.maximum(self.lower[full[0], full[1]], full[2])

    def result(self) -> pa.RecordBatch:
        anchor, slot, score, other = self.rows
        columns = [self.ids[anchor], slot.astype(np.int32), score, other]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "slot", "score", "other_id"])


def _nearest(blocks: DataFrame, anchors: DataFrame, groups: int, best: int) -> DataFrame:
    """The ``best`` rows of every slot of every anchor: ``anchor_id, slot, score, other_id, place``."""
    names = [c for c in anchors.columns if c != "dim"]
    every = anchors.select("dim", F.struct(*names).alias("anchors"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    dealt = blocks.select("dim", F.struct("ids", "labels", "vectors").alias("rows"), F.pmod(F.xxhash64(F.get("ids", F.lit(0))), F.lit(groups)).cast("int").alias("group"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, _Best] = {}
        for part in parts:
            for i in range(part.num_rows):
                own = part.column("anchors")[i]
                key = (own["ids"][0].as_py(), len(own["ids"]), len(own["vectors"].as_buffer()))
                if key not in held:
                    if len(held) == _OPEN:
                        yield held.pop(next(iter(held))).result()
                    held[key] = _Best(own.as_py(), best)
                held[key].add(part.column("rows")[i].as_py())
        yield from (found.result() for found in held.values())

    found = every.join(dealt, ["dim", "group"]).select("anchors", "rows")
    found = found.mapInArrow(run, "anchor_id long, slot int, score long, other_id long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10) -> DataFrame:
    """The closest rows of other labels that score 30 to 90 percent of an anchor's positives.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``. Components become
    whole numbers, floor(256 x), and a score is the inner product with the
    anchor; equal scores rank by ID. An anchor's positives are the closest
    other rows of its label. For each of them come the first ``negatives``
    rows of other labels inside its window, all if there are fewer. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; an anchor without positives has none.

    Rows take no part that lack ID, label or vector, or have a component that
    is null, not finite or so large that scores could leave 64 bits. Vectors
    are compared with those of their length. A repeated row counts again,
    except as an anchor, where the smallest row of an ID stands for it. Other
    columns are not read; an empty table gives no rows.
    """
    usable = _usable(rows)
    anchors = _usable(rows.where(is_anchor)).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = anchors.select("vec_id", "row.label", "row.embedding")
    groups = usable.count() // _GROUP + _LEAST_GROUPS
    blocks = _blocks(usable, _ROWS)
    near = _nearest(blocks, _blocks(anchors, _ANCHORS), groups, positives).drop("slot").checkpoint()
    scores = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("positives"))
    limited = anchors.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _nearest(blocks, _blocks(limited, _ANCHORS, "positives"), groups, negatives)
    positive = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("place").alias("positive"))
    negative = found.select("anchor_id", "slot", F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score"))
    # Slots count from 0: a positive's window begins in its own slot and goes on below.
    inside = (F.col("slot") >= F.col("positive") - 1) & (30 * F.col("positive_score") <= 100 * F.col("negative_score"))
    order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("negative_score"), "negative_id")
    return (
        positive.join(negative, "anchor_id")
        .where(inside)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
