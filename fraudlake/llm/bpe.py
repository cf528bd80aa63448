"""Byte-pair encoding with word ends, merged over a segment tree of pair ranks."""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fraudlake.llm import worker
from fraudlake.llm.words import Texts, map_texts

CACHED = 400_000  # encoded words that one Python worker remembers; then it starts anew

TOGETHER = 64  # bytes up to which words are merged side by side
ROWS = 2048  # words in one such table, so that it stays in the processor's cache

_ODD_SPACE = re.compile("[\x1c-\x1f]").search
_WORDS = re.compile(r"(?:[^\s]|[\x1c-\x1f])+").findall


def split_words(text: str) -> list[str]:
    """Runs without Unicode white space, to which U+001C to U+001F do not belong."""
    return _WORDS(text) if _ODD_SPACE(text) else text.split()


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Encoder:
    """Encodes as a BPE tokenizer file with lower case, NFC and word ends describes.

    ``model`` is the text of the JSON file. Words are cut by its split pattern
    at white space, which is dropped, so each word is encoded by itself and
    its ids are remembered.
    """

    def __init__(self, model: str):
        spec = json.loads(model)
        bpe = spec["model"]
        suffix = bpe.get("end_of_word_suffix")
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if bpe["type"] != "BPE" or not suffix or len(splits) != 1 or spec["decoder"] is not None:
            raise ValueError("only byte-level BPE files with word ends and no decoder are supported")
        vocab = bpe["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max(*vocab.values(), *special.values()))
        for token, number in {**vocab, **special}.items():
            self.tokens[number] = token
        self.inner = [vocab[c] for c in byte_characters()]
        self.final = [vocab[c + suffix] for c in byte_characters()]
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(bpe["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.merged.append(vocab[left + right])
        keys = np.fromiter(self.ranks, np.int64, len(self.ranks))
        self.order = np.argsort(keys)
        self.keys, self.merged_ids = keys[self.order], np.array(self.merged)
        self.pieces = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.special = {k: np.uint32(v).tobytes() for k, v in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")").split if special else None
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = dict(self.special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        split = [split_words(t) for t in texts]
        new = set().union(*split).difference(self.words)
        if len(self.words) + len(new) > CACHED:
            self.words.clear()
            new = set().union(*split)
        self._learn(new)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, joined by spaces, as a file without decoder says."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _learn(self, words: set[str]) -> None:
        """Encode words not seen before; their pieces are merged together."""
        pieces = {w: self._pieces(w) for w in words}
        new = set().union(*pieces.values()).difference(self.known)
        if len(self.known) + len(new) > CACHED:
            self.known = dict(self.special)
            new = set().union(*pieces.values()).difference(self.known)
        data = {p: p.encode() for p in new}
        short = [p for p, d in data.items() if len(d) <= TOGETHER]
        self.known.update(zip(short, self._merge_rows([data[p] for p in short])))
        for piece, d in data.items():
            if len(d) > TOGETHER:
                ids = [*map(self.inner.__getitem__, d[:-1]), self.final[d[-1]]]
                self.known[piece] = np.array(self.merge(ids), "<u4").tobytes()
        known = self.known.__getitem__
        self.words.update((w, b"".join(map(known, p))) for w, p in pieces.items())

    def _pieces(self, word: str) -> list[str]:
        if self.cut and "<" in word:
            parts = self.cut(word)
            return [x for p in parts for x in ([p] if p in self.special else self._normal(p))]
        return self._normal(word)

    def _normal(self, word: str) -> list[str]:
        if not word.isascii():
            # character by character, so that a sigma never takes its final form
            word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
        word = word.lower()
        return [word] if word.isalpha() else self.pieces(word)

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Merge many short pieces side by side, those of similar length together."""
        lengths = np.array([len(p) for p in pieces])
        out: list[bytes] = [b""] * len(pieces)
        width = 1
        while width <= TOGETHER:
            chosen = np.flatnonzero((lengths <= width) & (lengths > width // 2))
            for at in range(0, len(chosen), ROWS):
                rows = chosen[at : at + ROWS]
                ids = self._merge_table([pieces[r] for r in rows], width)
                kept = ids >= 0
                packed, ends = ids[kept].astype("<u4").tobytes(), 4 * np.cumsum(kept.sum(1))
                for row, low, high in zip(rows.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                    out[row] = packed[low:high]
            width *= 2
        return out

    def _merge_table(self, pieces: list[bytes], width: int) -> np.ndarray:
        """As ``merge``, one row for each piece: every step makes one merge in each open row."""
        count = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        every = np.arange(count)
        ids = np.full((count, width + 1), -1)
        ids[:, :width] = np.where(np.arange(width) < lengths[:, None], np.array(self.inner)[data], -1)
        ids[every, lengths - 1] = np.array(self.final)[data[every, lengths - 1]]
        none = len(self.merged) * width

        def leaf(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
            key = left << 32 | right
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            return np.where((self.keys[found] == key) & (right >= 0), self.order[found] * width + at, none)

        tree = np.full((count, 2 * width), none)
        tree[:, width:] = leaf(ids[:, :-1], ids[:, 1:], np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        rows = np.flatnonzero(tree[:, 1] < none)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            to = np.minimum(after[rows, gone], width)
            ids[rows, at], ids[rows, gone] = self.merged_ids[rank], -1
            after[rows, at], before[rows, to] = to, at
            first = before[rows, at]
            first = np.where(first < 0, at, first)
            own = leaf(ids[rows, at], ids[rows, to], at)
            left = np.where(first < at, leaf(ids[rows, first], ids[rows, at], first), own)
            nodes = np.stack([np.where(gone < width, gone, at), at, first]) + width
            tree[rows, nodes] = np.stack([np.where(gone < width, none, own), own, left])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            rows = rows[tree[rows, 1] < none]
        return ids

    def merge(self, ids: list[int]) -> list[int]:
        """Merge the leftmost pair of lowest rank until no pair has a rank.

        A leaf holds ``rank * leaves + position`` of the pair that begins
        there, so the root names the next merge. A merge changes three leaves.
        """
        count = len(ids)
        if count < 2:
            return ids
        leaves = 1 << (count - 2).bit_length()
        none = len(self.merged) * leaves
        ranks, merged = self.ranks, self.merged
        tree = [none] * (2 * leaves)
        for i in range(count - 1):
            rank = ranks.get(ids[i] << 32 | ids[i + 1])
            if rank is not None:
                tree[leaves + i] = rank * leaves + i
        for i in range(leaves - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))

        def put(at: int, value: int) -> None:
            at += leaves
            tree[at] = value
            while at > 1:
                other = tree[at ^ 1]
                if other < value:
                    value = other
                at >>= 1
                if tree[at] == value:
                    break
                tree[at] = value

        def pair(at: int, to: int) -> int:
            rank = ranks.get(ids[at] << 32 | ids[to])
            return none if rank is None else rank * leaves + at

        while tree[1] < none:
            rank, at = divmod(tree[1], leaves)
            gone = after[at]
            to = after[gone]
            ids[at], ids[gone] = merged[rank], -1
            after[at] = to
            if gone < count - 1:
                put(gone, none)
            if to < count:
                before[to] = at
                put(at, pair(at, to))
            else:
                put(at, none)
            if before[at] >= 0:
                put(before[at], pair(before[at], at))
        return [i for i in ids if i >= 0]


def encoder(model: str) -> Encoder:
    return worker.keep(("encoder", model), lambda: Encoder(model))


def read_model(path: str) -> str:
    """The tokenizer file's text; it is read once, where the job starts."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(
    documents: DataFrame, tokenizer: str, keep: tuple[str, ...] = ("doc_id",), decode: bool = True
) -> DataFrame:
    """Encode whole texts with the tokenizer file at ``tokenizer``, and decode them again.

    Returns the ``keep`` columns with ``n_tokens``, ``token_ids`` (packed
    little-endian unsigned 32-bit integers) and, unless ``decode`` is off,
    ``decoded`` for each input row. A null text counts as empty and has no
    tokens. Special tokens written out in a text become their own ids; none
    are added.
    """
    model = documents.sparkSession.sparkContext.broadcast(read_model(tokenizer))

    def compute(part: pa.RecordBatch, texts: Texts) -> list[pa.Array]:
        bpe = encoder(model.value)
        ids = bpe.encode([t or "" for t in part.column("text").to_pylist()])
        out = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
        if decode:
            out.append(pa.array([bpe.decode(i) for i in ids], pa.string()))
        return out

    fields = "n_tokens long, token_ids binary" + ", decoded string" * decode
    return map_texts(documents, fields, compute, keep)
