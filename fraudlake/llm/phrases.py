"""Collocations: word sequences that occur together more often than their parts suggest.

Frequent phrases are found shard by shard. A phrase with ``least`` occurrences
in all has its share of them in at least one shard, so each shard is mined
completely at a support lowered to its part of the corpus. The phrases found
in any shard are then counted exactly over all texts.

A phrase can only be frequent if its parts are. Words and pairs are mined
first, then each length after the shorter ones, whose frequent phrases are
marked in a bit table of fixed size. The table may let a rare phrase pass,
never stop a frequent one; the final count is over the phrases' own text and
settles which ones stay. The longest phrases have few candidates left by then
and are only counted.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.llm.words import (
    SLICE_BYTES,
    Texts,
    byte_set,
    map_texts,
    mix,
    ranges,
    span_hashes,
    whole_windows,
    window_hashes,
)

UNKNOWN_LANGUAGE = "und"
# Phrases end at these characters: . , ; : ! ? and line feed, vertical tab, form feed, return.
_BREAK = byte_set((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
_WORD = ~(_BREAK | byte_set((0x20, 0x20), (0x09, 0x09)))
_TABLE_BITS = 1 << 26  # 8 MB, whatever the corpus
_SHIFTS = (0, 14)  # a key of 40 bits has two places in the table
_COUNT_BITS = 24  # a mined key and its count share 64 bits; higher counts stay at the highest
_MOST = (1 << _COUNT_BITS) - 1
_PART_BYTES = 32 << 20  # text whose keys are added up at once
_GATHER = 1 << 19  # words whose text is put together at once
_COMMON = 10_000  # words with more than this share of all words are joined from a broadcast


class _Words:
    """The words of one slice, the pieces they stand in, and keys of their windows."""

    def __init__(self, part: pa.RecordBatch, texts: Texts):
        languages = part.column("lang").dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        self.starts, self.ends, first = texts.spans(_WORD)
        breaks = np.concatenate([[0], np.cumsum(_BREAK[texts.data])])
        opens = np.ones(len(self.starts), bool)
        opens[1:] = breaks[self.starts[1:]] > breaks[self.ends[:-1]]
        opens[first[:-1][np.diff(first) > 0]] = True
        self.pieces = np.append(np.flatnonzero(opens), len(opens))
        self.language = np.repeat(languages.indices.to_numpy(False), np.diff(first))
        data = texts.lowered()
        self.text = np.append(np.where(_WORD[texts.data], data, ord(" ")), np.uint8(ord(" ")))
        self.hashes = span_hashes(data, self.starts, self.ends)
        salts = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.languages]
        self.salts = np.array(salts, np.uint64)[self.language] if salts else np.zeros(0, np.uint64)

    def keys(self, length: int) -> np.ndarray:
        """A key of 40 bits for the window at each word, different for each language."""
        hashes = window_hashes(self.hashes, length)
        return mix(hashes ^ self.salts[: len(hashes)]) >> np.uint64(24)

    def windows(self, length: int, tables: dict[int, np.ndarray]) -> np.ndarray:
        """Where windows begin that lie in one piece and whose marked parts may all be frequent."""
        at = whole_windows(self.pieces, length)
        known = max((k for k in tables if k <= length), default=None)
        if known:
            marked = _marked(tables[known], self.keys(known))
            for i in range(length - known + 1):
                at = at[marked[at + i]]
        return at

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        """The text of the windows at ``at``, with one space between words."""
        words = (at[:, None] + np.arange(length)).ravel()
        sizes = self.ends[words] - self.starts[words] + 1
        sizes[length - 1 :: length] -= 1  # no space after the last word
        ends = np.cumsum(sizes)[length - 1 :: length]
        data = self.text[ranges(self.starts[words], sizes)]
        offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
        return pa.StringArray.from_buffers(len(at), offsets, pa.py_buffer(data))


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether both bits of each key are set."""
    found = np.ones(len(keys), bool)
    for shift in _SHIFTS:
        slots = keys >> np.uint64(shift) & np.uint64(_TABLE_BITS - 1)
        found &= (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
    return found


def _mark(keys: DataFrame) -> np.ndarray:
    """A table with two bits set for each key, put together by Spark in 64-bit parts."""
    slots = [F.shiftright("key", shift).bitwiseAND(F.lit(_TABLE_BITS - 1)) for shift in _SHIFTS]
    bits = keys.select(F.explode(F.array(*slots)).alias("slot"))
    parts = bits.groupBy(F.shiftright("slot", 6).alias("part")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
    found = parts.toArrow()
    table = np.zeros(_TABLE_BITS // 64, np.int64)
    table[found["part"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def _mine(docs: DataFrame, lengths: tuple[int, ...], tables, least: int, total: int) -> DataFrame:
    """Keys of the phrases of these ``lengths`` that reach the lowered support in some shard and may be frequent in all.

    A shard is a slice of whole texts. One with a tenth of the corpus may pass
    over phrases with up to a tenth of ``least - 1`` occurrences; all shards
    together then miss less than ``least`` of any phrase. In a corpus of many
    shards none may miss any, and their counts add up to the exact total.

    Keys travel in order, packed with their counts, in parts by their leading
    bits. A part holds the keys of about ``_PART_BYTES`` of text.
    """
    part_bits = max(4, (total // _PART_BYTES).bit_length())
    edges = np.arange(1, 1 << part_bits, dtype=np.uint64) << np.uint64(64 - part_bits)

    def count(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        words = _Words(part, texts)
        found = np.concatenate([words.keys(length)[words.windows(length, tables.value)] for length in lengths])
        keys, counts = np.unique(found, return_counts=True)
        missed = (least - 1) * min(len(texts.data), SLICE_BYTES) // total
        frequent = counts > missed
        packed = keys[frequent] << np.uint64(_COUNT_BITS) | np.minimum(counts[frequent], _MOST).astype(np.uint64)
        ends = np.concatenate([[0], np.searchsorted(packed, edges), [len(packed)]])
        offsets = pa.py_buffer((8 * ends).astype(np.int64))
        data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, offsets, pa.py_buffer(packed)])
        return [pa.array(np.arange(len(ends) - 1)), data.cast(pa.binary())]

    needed = min(least, _MOST) if (least - 1) * SLICE_BYTES < total else 1

    def add_up(part: pa.Table) -> pa.Table:
        packed = np.sort(np.frombuffer(b"".join(part["packed"].to_pylist()), np.uint64))
        keys = packed >> np.uint64(_COUNT_BITS)
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        sums = np.add.reduceat(packed & np.uint64(_MOST), first) if len(first) else packed
        return pa.table({"key": keys[first][sums >= needed].view(np.int64)})

    found = map_texts(docs, "part long, packed binary", count, keep=(), also=("lang",))
    return found.where(F.octet_length("packed") > 0).groupBy("part").applyInArrow(add_up, "key long")


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """Words and phrases of up to ``longest`` words with ``least`` occurrences or more, per language.

    Returns ``lang, length, phrase, n``; the row with length 0 counts all
    words of a language.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    context = docs.sparkSession.sparkContext
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    tables: dict[int, np.ndarray] = {}
    for lengths in [(1, 2), *((length,) for length in range(3, longest))]:
        table = _mark(_mine(docs, lengths, context.broadcast(dict(tables)), least, total))
        tables |= dict.fromkeys(lengths, table)
    marks = context.broadcast(tables)

    def count(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        words = _Words(part, texts)
        names = pa.array(words.languages, pa.string())
        sizes = np.bincount(words.language, minlength=len(names))
        found = [(names, np.zeros(len(names), int), pa.array([""] * len(names), pa.string()), sizes)]
        for length in range(1, longest + 1):
            at = words.windows(length, marks.value)
            for some in np.array_split(at, len(at) * length // _GATHER + 1):
                table = pa.table({"lang": words.language[some], "phrase": words.phrases(some, length)})
                table = table.group_by(["lang", "phrase"], use_threads=False).aggregate([([], "count_all")])
                table = table.sort_by("phrase")  # neighbours that begin alike take less room in the shuffle
                lang, phrase, n = (table[c].combine_chunks() for c in ("lang", "phrase", "count_all"))
                found.append((names.take(lang), np.full(len(n), length), phrase, n))
        return [pa.concat_arrays([pa.array(c) for c in column]) for column in zip(*found, strict=True)]

    counted = map_texts(docs, "lang string, length long, phrase string, n long", count, keep=(), also=("lang",))
    return (
        counted.groupBy("lang", "length", "phrase")
        .agg(F.sum("n").alias("n"))
        .where((F.col("length") == 0) & (F.col("n") > 0) | (F.col("length") > 0) & (F.col("n") >= least))
    )


def _with_count(cuts: DataFrame, counts: DataFrame, common: DataFrame, side: str, name: str) -> DataFrame:
    """Add how often the part in column ``side`` occurs.

    A common word is a part of very many phrases. There are few such words, so
    their counts come from a broadcast, and the join of the others deals these
    phrases by their own text.
    """
    known = common.select("lang", F.col("phrase").alias(side), F.col("n").alias("known"))
    rest = counts.where("length > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("found"))
    part = F.when(F.col("known").isNull(), F.col(side)).otherwise(F.concat(F.lit(" "), "phrase"))
    joined = cuts.join(F.broadcast(known), ["lang", side], "left").withColumn("part", part).join(rest, ["lang", "part"], "left")
    return joined.withColumn(name, F.coalesce("known", "found")).drop("known", "found", "part")


def collocations(
    docs: DataFrame, least: int = 30, longest: int = 4, best: int = 2000, covered: int = 80
) -> DataFrame:
    """The ``best`` phrases of each language by how firmly their parts belong together.

    A phrase of 2 to ``longest`` words with ``a`` occurrences (``least`` or
    more) is cut in two at each place; with ``l`` and ``r`` occurrences of the
    parts, the cut scores 2,000,000 a / (l + r), rounded down. The lowest cut
    counts, the first of equal ones. A phrase inside a longer one that occurs
    ``covered`` percent as often or more is left out. Returns
    ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the words of
    the language.

    Letters A-Z count as lower case, words end at spaces and tabs, and no
    phrase crosses ``. , ; : ! ?`` or a line break. A null text has no words,
    a null language is ``und``. Very long texts are read whole, repeated rows
    count again, and phrases with equal score and count rank in byte order.
    Other columns are not read; a table without frequent phrases gives none.
    """
    counts = frequent_phrases(docs, least, longest).checkpoint()
    phrases = counts.where("length > 1").select(
        "lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words")
    )

    def words(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), (F.col("length") - 1).cast("int"))).alias("cut"))
    cut, after = F.col("cut"), F.col("length").cast("int") - F.col("cut")
    cuts = cuts.select("lang", "phrase", "a", "cut", words(F.lit(1), cut).alias("left"), words(cut + 1, after).alias("right"))
    total = counts.where("length = 0").agg(F.sum("n")).first()[0] or 0
    common = counts.where((F.col("length") == 1) & (F.col("n") * _COMMON > total))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = _with_count(cuts, counts, common, side, name)
    exact = [F.col(c).cast("decimal(20,0)") for c in ("a", "l", "r")]
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * exact[0], exact[1] + exact[2])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))

    def inner(size: int) -> DataFrame:
        """The parts of ``size`` words of longer phrases."""
        starts = F.sequence(F.lit(1), (F.col("length") - size + 1).cast("int"))
        parts = F.transform(starts, lambda start: words(start, F.lit(size)))
        return phrases.where(F.col("length") > size).select("lang", "a", F.explode(parts).alias("phrase"))

    if longest > 2:
        around = reduce(DataFrame.unionByName, map(inner, range(2, longest)))
        around = around.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
        apart = F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True))
        scored = scored.join(around, ["lang", "phrase"], "left").where(apart)
    ranked = scored.select("lang", "phrase", "a", "low.l", "low.r", "low.score").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    )
    sizes = counts.where("length = 0").select("lang", "n")
    return ranked.where(F.col("rank") <= best).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
