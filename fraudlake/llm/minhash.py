"""Near-duplicate documents by min-max hashing of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlake.llm.words import (
    NOT_SPACE,
    Texts,
    long_lists,
    map_texts,
    mix,
    span_hashes,
    whole_windows,
    window_hashes,
)
from fraudlake.operators.components import connected_components

WIDTH = 5  # words in a shingle
SIMILARITY = 75  # per cent of the union that linked documents share
BANDS = 24
PERMUTATIONS = 48  # each gives a minimum and a maximum, so 4 values to a band
SKETCH = 16  # 64-bit numbers in the parity sketch of a set
SLOT = 1000  # members of a bucket that one task compares with its leaders, about


def shingle_sets(texts: Texts, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the offsets of the texts in them.

    Words are runs without white space, A-Z in lower case. A text with fewer
    words than ``width`` has its whole word sequence as one shingle.
    """
    starts, ends, first = texts.spans(NOT_SPACE)
    words = span_hashes(texts.lowered(), starts, ends)
    counts = np.diff(first)
    sizes = np.where(counts < width, np.minimum(counts, 1), counts - width + 1)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(offsets[-1], np.uint64)
    short = (counts > 0) & (counts < width)
    whole = np.ones(len(out), bool)
    whole[offsets[:-1][short]] = False
    if len(words) >= width:
        out[whole] = window_hashes(words, width)[whole_windows(first, width)]
    for length in range(1, width):
        rows = counts == length
        if rows.any():
            out[offsets[:-1][rows]] = window_hashes(words, length)[first[:-1][rows]]
    for low, high in zip(offsets[:-1], offsets[1:]):
        out[low:high].sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[offsets[:-1][sizes > 0]] = True
    return out[fresh], np.concatenate([[0], np.cumsum(fresh)])[offsets]


def band_keys(shingles: np.ndarray, offsets: np.ndarray, bands: int, permutations: int) -> np.ndarray:
    """One row of band keys for each text with a non-empty set."""
    begin = offsets[:-1][np.diff(offsets) > 0]
    factors = mix(np.arange(1, permutations + 1, dtype=np.uint64)) | np.uint64(1)
    values = np.empty((len(begin), 2 * permutations), np.uint64)
    for i, factor in enumerate(factors):
        permuted = shingles * factor
        values[:, 2 * i] = np.minimum.reduceat(permuted, begin)
        values[:, 2 * i + 1] = np.maximum.reduceat(permuted, begin)
    values = values.reshape(len(begin), bands, -1)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(begin), 1))
    for i in range(values.shape[2]):
        keys = mix(keys + values[:, :, i])
    return keys


def parity_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each set and bit, whether an odd number of its shingles fall on the bit.

    A shingle that two sets share changes both sketches alike, so the sketches
    differ in at most as many bits as the sets differ in shingles.
    """
    out = np.zeros((len(offsets) - 1) * SKETCH, np.uint64)
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    place = mix(shingles) % np.uint64(64 * SKETCH)
    np.bitwise_xor.at(out, owners * SKETCH + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return out


def near_duplicates(
    documents: DataFrame,
    similarity: int = SIMILARITY,
    width: int = WIDTH,
    bands: int = BANDS,
    permutations: int = PERMUTATIONS,
) -> DataFrame:
    """Link documents whose shingle sets share ``similarity`` per cent of their union.

    Returns ``doc_id, n_shingles, component_id, kept`` for each input row:
    the smallest ``doc_id`` reachable over links, and whether it is the
    document's own. An empty or null text has no shingles and no links. A
    repeated row gets the same answer each time; a row without ``doc_id`` has
    no ``component_id`` and is kept.

    Equal sets are one node from the start, so any number of copies costs one
    comparison. Sets that share a band bucket are candidates; those that share
    enough on their full sets are links. First, every set is compared with two
    leaders of its bucket, the smallest ID and one that the bucket's key picks,
    which joins most groups. Then the bucket mates that are still in different
    components are compared, with some leaders and at last all with all. Two
    sets at the threshold share a bucket with probability 1 - 1e-4, and nearer
    ones almost surely.
    """

    def marks(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        shingles, offsets = shingle_sets(texts, width)
        sizes = np.diff(offsets)
        full = sizes > 0
        sums = np.zeros((2, len(sizes)), np.uint64)
        keys = np.zeros((0, bands), np.uint64)
        if len(shingles):
            begin = offsets[:-1][full]
            sums[0, full] = np.add.reduceat(mix(shingles), begin)
            sums[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), begin)
            keys = band_keys(shingles, offsets, bands, permutations)
        return [
            pa.array(sizes),
            *(pa.array(s.view(np.int64)) for s in sums),
            long_lists(keys.ravel(), np.concatenate([[0], np.cumsum(full * bands)])),
            long_lists(parity_sketches(shingles, offsets), np.arange(len(offsets)) * SKETCH),
        ]

    same = ["n_shingles", "sum_1", "sum_2"]
    rows = map_texts(
        documents, "n_shingles long, sum_1 long, sum_2 long, bands array<long>, sketch array<long>", marks
    ).checkpoint()
    known = rows.where("doc_id is not null and n_shingles > 0")
    nodes = known.groupBy(*same).agg(F.min("doc_id").alias("node"))

    keyed = known.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("band")
    )
    leaders = (
        keyed.groupBy("band")
        .agg(
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            F.min(F.col("doc_id").bitwiseXOR(F.col("band"))).bitwiseXOR(F.col("band")).alias("picked"),
        )
        .where("first <> last")
        .select("band", F.explode(F.array_distinct(F.array("first", "picked"))).alias("leader"))
    )
    pairs = (
        keyed.join(leaders, "band")
        .where("doc_id <> leader")
        .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
        .distinct()
        .checkpoint()
    )
    links = _confirmed(documents, pairs, similarity, width)
    reached = connected_components(links)
    for everyone in (False, True):
        more = _still_apart(known, keyed, reached, similarity, everyone).join(pairs, ["a", "b"], "left_anti").checkpoint()
        if more.isEmpty():
            continue
        links = _confirmed(documents, more, similarity, width)
        reached = connected_components(reached.toDF("a", "b").unionByName(links))
        pairs = pairs.unionByName(more)
    nodes = nodes.join(reached, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id")
    )
    alone = F.coalesce("component_id", "doc_id")
    return (
        rows.drop("bands", "sketch")
        .join(nodes, same, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), alone).alias("component_id"),
            F.coalesce(F.col("doc_id") == alone, F.lit(True)).alias("kept"),
        )
    )


def _still_apart(known: DataFrame, keyed: DataFrame, reached: DataFrame, similarity: int, everyone: bool) -> DataFrame:
    """Bucket mates in different components that may share enough, by sizes and sketches.

    With ``everyone``, these are all such pairs: one of the two is always
    outside the largest component of the bucket, so those outside it lead.
    Otherwise about the square root of a bucket's members lead, which joins
    large groups before all their pairs would count.
    """
    component = F.coalesce("component", "doc_id").alias("component")
    placed = keyed.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "band", component)
    buckets = (
        placed.groupBy("band", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("band")
        .agg(F.sum("n").alias("members"), F.count("*").alias("components"), F.max_by("component", "n").alias("largest"))
        .where("components > 1 and members > 2")  # two members have been compared
    )
    some = F.expr("pmod(xxhash64(doc_id, band), ceil(sqrt(members))) = 0")
    slots = F.ceil(F.col("members") / SLOT)
    mates = (
        placed.join(buckets, "band")
        .select(
            "doc_id",
            "band",
            "component",
            (F.col("component") != F.col("largest") if everyone else some).alias("leads"),
            slots.alias("slots"),
            F.pmod(F.xxhash64("doc_id"), slots).alias("slot"),
        )
        .distinct()
        .checkpoint()
    )
    sketches = known.select("doc_id", "n_shingles", "sketch").join(mates, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    mates = mates.join(sketches, "doc_id")
    leaders = mates.where("leads").select(
        "band",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)).alias("slot"),
        *(F.col(c).alias(f"leader_{c}") for c in ("doc_id", "component", "n_shingles", "sketch")),
    )
    bits = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("leader_sketch")[i])) for i in range(SKETCH))
    sizes = F.col("n_shingles") + F.col("leader_n_shingles")
    differing = F.greatest(bits, F.abs(F.col("n_shingles") - F.col("leader_n_shingles")))
    return (
        mates.join(leaders, ["band", "slot"])
        .where("component <> leader_component and (not leads or doc_id < leader_doc_id)")
        .where((100 - similarity) * sizes >= (100 + similarity) * differing)
        .select(F.least("doc_id", "leader_doc_id").alias("a"), F.greatest("doc_id", "leader_doc_id").alias("b"))
        .distinct()
    )


def _confirmed(documents: DataFrame, pairs: DataFrame, similarity: int, width: int) -> DataFrame:
    """The pairs that share enough of their full shingle sets."""

    def sets(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        return [long_lists(*shingle_sets(texts, width))]

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    wanted = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    shingles = map_texts(wanted, "shingles array<long>", sets).checkpoint()

    def side(name: str) -> DataFrame:
        return shingles.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return both.where(100 * shared >= similarity * union).select("a", "b")
