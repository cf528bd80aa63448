"""Exact copies against grouping in a dictionary, on texts made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fraudlake.llm.exact_copies import Trie, exact_copies

SCHEMA = "doc_id long, text string, owner string, size string, text_sha256 string"


def texts(rng, n=400):
    """Short texts over two letters, so that many are equal or begin alike."""
    made = ["".join(rng.choices("ab", k=rng.randint(0, 7))) for _ in range(n)]
    return made + ["a" * 50_000, "a" * 50_000, "a" * 50_000 + "b", "é", "é", "é ", None, "", " "]


@pytest.mark.parametrize("every", [1, 7, 10_000])
def test_released_groups_add_up(every):
    rng = random.Random(every)
    trie, expected, found = Trie(), {}, {}

    def take(groups):
        for text, owner, size in groups:
            found.setdefault(text, []).append((owner, size))

    for i, text in enumerate(texts(rng)):
        text = (text or "").encode()
        expected[text] = expected.get(text, 0) + 1
        end = trie.find(text)
        end.owner = end.owner if end.size else i
        end.size += 1
        if i % every == 0:
            take(trie.release())
    take(trie.release(everything=True))
    assert {text: sum(size for _, size in groups) for text, groups in found.items()} == expected
    assert not list(trie.release(everything=True))


def test_sorted_texts_leave_the_trie_complete():
    trie, found = Trie(), []
    made = sorted((t or "").encode() for t in texts(random.Random(5)))
    for text in made:
        trie.find(text).size += 1
        found += trie.release()
    found += trie.release(everything=True)
    assert len(found) == len(set(made))


@pytest.mark.parametrize("largest, limit", [(True, 1 << 20), (False, 2000)])
def test_exact_copies(spark, largest, limit):
    made = texts(random.Random(2))
    rows = [(i * 7 % 1009, t, "o", "s", "h") for i, t in enumerate(made)] + [(5000 + i, "hot", None, None, None) for i in range(300)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    stays = {text: (max if largest else min)(ids) for text, ids in groups.items()}
    found = {r["doc_id"]: tuple(r) for r in exact_copies(documents, largest=largest, limit=limit).collect()}
    assert found == {
        d: (d, stays[t or ""], len(groups[t or ""]), d == stays[t or ""], hashlib.sha256((t or "").encode()).hexdigest())
        for d, t, *_ in rows
    }


def test_normalised_texts_missing_ids_and_no_rows(spark):
    rows = [(1, "A b"), (2, "a B"), (None, "a b"), (None, "x"), (None, "x"), (4, "y"), (4, "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, exact_copies(documents, F.lower("text")).drop("text_sha256").collect()), key=str)
    assert found == sorted(
        [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)] + [(None, None, 2, True)] * 2 + [(4, 4, 2, True)] * 2, key=str
    )
    assert exact_copies(documents.limit(0)).count() == 0
