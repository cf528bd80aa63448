"""Exact copies of texts, compared byte by byte in compressed radix tries.

Every task first merges the copies among its own rows, so a text that a third
of all documents repeat leaves each task once. What is left is dealt by length
and content hash, and a second trie merges the copies from different tasks.

A trie holds a limited number of bytes. Beyond it, every subtree beside the
path of the latest text leaves the trie. Before the shuffle this only means
that later copies form a group of their own, which the second trie merges.
There the texts arrive in byte order, so those subtrees are complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_BYTES = 32 << 20
_NODE_BYTES = 300  # about what a node takes beside its label
_ROWS = 2000
# A group with more than this share of all copies is joined from a broadcast: there are at most so many.
_LARGE = 1000


class Node:
    """The bytes that lead to a node from its parent, and what ends or continues there."""

    __slots__ = ("label", "children", "owner", "size")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.owner, self.size = None, 0


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` shares with ``text`` from ``at`` on, at least one."""
    low, high = 1, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A Patricia trie whose ends hold the owner and the number of copies of a text."""

    def __init__(self):
        self.root = Node(b"")
        self.held = 0
        self.path = [self.root]

    def find(self, text: bytes) -> Node:
        """The node where ``text`` ends, made where it is missing."""
        node, at, self.path = self.root, 0, [self.root]
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = Node(text[at:])
                self.held += len(child.label) + _NODE_BYTES
            elif not text.startswith(child.label, at):  # part of the label: split it
                cut = _shared(child.label, text, at)
                upper = Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.children[child.label[0]] = child
                self.held += _NODE_BYTES
                child = upper
            node.children[text[at]] = child
            node = child
            at += len(node.label)
            self.path.append(node)
        return node

    def release(self, everything: bool = False) -> Iterator[tuple[bytes, int | None, int]]:
        """Take all texts but the latest out of the trie, or that one too: text, owner, copies."""
        above = b""
        for node, following in zip(self.path, [*self.path[1:], None], strict=True):
            above += node.label
            if node.size and (following or everything):
                yield above, node.owner, node.size
                node.size = 0
            stack = [(above, child) for child in node.children.values() if child is not following]
            node.children = {following.label[0]: following} if following else {}
            while stack:
                start, child = stack.pop()
                text = start + child.label
                if child.size:
                    yield text, child.owner, child.size
                stack += [(text, grandchild) for grandchild in child.children.values()]
        self.held = sum(len(node.label) + _NODE_BYTES for node in self.path)


def _merge(rows: DataFrame, largest: bool, least: int = 1, limit: int = HELD_BYTES) -> DataFrame:
    """Groups of ``text, owner, size`` merged by text within each task; those of ``least`` copies or more."""
    better = max if largest else min

    def batches(groups: list[tuple]) -> pa.RecordBatch:
        text, owner, size = zip(*groups, strict=True)
        columns = [pa.array(text, pa.binary()), pa.array(owner, pa.int64()), pa.array(size, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["text", "owner", "size"])

    def packed(groups: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        ready, held = [], 0
        for group in groups:
            if group[2] >= least:
                ready.append(group)
                held += len(group[0])
            if len(ready) >= _ROWS or held > limit // 4:
                yield batches(ready)
                ready, held = [], 0
        if ready:
            yield batches(ready)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for part in parts:
            texts = part.column("text")
            for i, (owner, size) in enumerate(zip(part.column("owner").to_pylist(), part.column("size").to_pylist(), strict=True)):
                end = trie.find(texts[i].as_py())
                owners = [o for o in (end.owner if end.size else None, owner) if o is not None]
                end.owner = better(owners, default=None)
                end.size += size
                if trie.held > limit:
                    yield from packed(trie.release())
        yield from packed(trie.release(everything=True))

    return rows.mapInArrow(run, "text binary, owner long, size long")


def exact_copies(
    docs: DataFrame, text: str | Column = "text", largest: bool = True, limit: int = HELD_BYTES
) -> DataFrame:
    """One row for each document: its group of identical texts and the document that stays.

    ``text`` may be an expression that normalises the text before it is
    compared. The document with the largest ID of a group stays, or with the
    smallest. Returns ``doc_id, keep_id, group_size, kept, text_sha256``.

    A null text counts as an empty one. Texts of any length are compared
    whole. A document without ID counts as a copy but stays only among others
    without one; then ``keep_id`` is null. Rows that repeat both ID and text
    are copies of each other and stay or go together. Other columns are
    neither read nor returned.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")
    rows = docs.select(text.alias("text"), F.col("doc_id").cast("long").alias("owner"), F.lit(1).cast("long").alias("size"))
    groups = _merge(rows, largest, limit=limit).repartition(F.octet_length("text"), F.xxhash64("text"))
    copies = (
        _merge(groups.sortWithinPartitions("text"), largest, least=2, limit=limit)
        .select(F.sha2("text", 256).alias("text_sha256"), "owner", "size")
        .checkpoint()
    )
    total = copies.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") * _LARGE > total
    large = copies.where(is_large).select("text_sha256", F.struct("owner", "size").alias("large"))
    small = copies.where(~is_large).select(F.col("text_sha256").alias("key"), F.struct("owner", "size").alias("small"))
    # Documents of large groups have their group already; the next join deals them by ID.
    key = F.when(F.col("large").isNull(), F.col("text_sha256")).otherwise(F.concat_ws(" ", F.lit("in"), "doc_id"))
    group = F.coalesce("large", "small", F.struct(F.col("doc_id").alias("owner"), F.lit(1).cast("long").alias("size")))
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"))
        .join(F.broadcast(large), "text_sha256", "left")
        .withColumn("key", key)
        .join(small, "key", "left")
        .withColumn("group", group)
        .select(
            "doc_id",
            F.col("group.owner").alias("keep_id"),
            F.col("group.size").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("group.owner")).alias("kept"),
            "text_sha256",
        )
    )
