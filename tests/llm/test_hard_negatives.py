"""Hard negatives against scoring every pair, on vectors made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fraudlake.llm import hard_negatives as module
from fraudlake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def expected(rows, every, positives, negatives):
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and abs(x) < 1e5 for x in v)
    ]
    out = []
    for i, label, v in usable:
        if i % every:
            continue
        scored = [(-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i and len(w) == len(v)]
        for p, positive, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            inside = sorted(s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p)
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def rows(rng, n, dim=6):
    """Few distinct values, so that many scores are equal; and rows that take no part."""
    made = [(i, [rng.choice([-0.5, 0.0, 0.1, 0.25, 1.0]) for _ in range(dim)], rng.randrange(3), "s", "r") for i in range(n)]
    for i, v in [(7, None), (8, [None] * dim), (9, [math.nan] + [0.0] * (dim - 1)), (10, [math.inf] * dim), (13, [1e30] * dim), (20, [1.0, 0.5]), (21, [1.0, 1.0]), (22, [1.0, 0.4]), (23, [])]:
        made[i] = (i, v, 1 if i != 22 else 2, None, None)
    made[11] = (11, made[11][1], None, None, None)
    return made + [(None, [1.0] * dim, 1, None, None)]


@pytest.mark.parametrize("n, every, positives, negatives", [(400, 10, 5, 10), (60, 1, 3, 2), (60, 20, 100, 100)])
def test_hard_negatives(spark, monkeypatch, n, every, positives, negatives):
    monkeypatch.setattr(module, "_ROWS", 17)
    monkeypatch.setattr(module, "_ANCHORS", 3)
    monkeypatch.setattr(module, "_OPEN", 2)
    made = rows(random.Random(n), n)
    vectors = spark.createDataFrame(made, SCHEMA).repartition(4)
    found = hard_negatives(vectors, F.col("vec_id") % every == 0, positives, negatives)
    assert sorted(map(tuple, found.collect())) == expected(made, every, positives, negatives)


def test_large_components_are_exact(spark):
    rng = random.Random(1)
    made = [(i, [float(rng.randrange(20_000, 30_000)) for _ in range(50)], i % 2, "", "") for i in range(40)]
    found = hard_negatives(spark.createDataFrame(made, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(made, 10, 5, 10)


def test_no_rows_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    made = [(0, [1.0], 0, "", "")] * 2 + [(1, [1.0], 0, "", "")] * 2 + [(2, [0.5], 1, "", "")] * 2
    found = hard_negatives(spark.createDataFrame(made, SCHEMA), F.col("vec_id") == 0)
    assert sorted(r["rank"] for r in found.collect()) == [1, 1, 2, 2]
