"""Collocations against counting every phrase in dictionaries, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from fraudlake.llm import phrases
from fraudlake.llm.phrases import collocations
from fraudlake.llm.words import map_texts

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def expected(rows, least, longest, best):
    """Plain Python over all phrases of each language."""
    out, texts = [], {}
    for _, text, lang, *_ in rows:
        texts.setdefault(lang or "und", []).append(text or "")
    for lang, own in texts.items():
        f, n = Counter(), 0
        for text in own:
            text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            for piece in re.split("[.,;:!?\x0a-\x0d]", text):
                words = re.findall("[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {}
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(a, inside.get(p[i : i + k], 0))
        scored = []
        for p, a in frequent.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * inside.get(p, 0) < 80 * a:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    common = [f"{a}{b}" for a in "abcdé" for b in "xyz"]
    fixed = ["in spite of", "New  York\tcity", "a a a a", "of the of the"]
    made = []
    for i in range(300):
        text = ""
        for _ in range(rng.randint(0, 40)):
            text += rng.choice(fixed) if rng.random() < 0.3 else rng.choice(common)
            text += rng.choice([" "] * 12 + [". ", ",", "\n", "  ", "!?"])
        made.append((i, text, rng.choice(["en", "en", "de", None]), "p", 1))
    long = " ".join(rng.choices(common, k=30_000))
    return made + [made[3]] * 40 + [(900, None, "en", None, None), (901, "", None, None, None), (902, " .\t", "fr", None, None), (903, long, "en", None, None), (904, "z" * 9000, "de", None, None)]


@pytest.mark.parametrize("least, longest, best", [(5, 4, 50), (30, 4, 2000), (12, 3, 2000), (9, 2, 7)])
def test_collocations(spark, rows, least, longest, best):
    documents = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = collocations(documents, least, longest, best)
    assert sorted(map(tuple, found.collect())) == expected(rows, least, longest, best)


def test_a_corpus_of_many_shards(spark, rows, monkeypatch):
    """With small shards each counts every phrase; the result stays the same."""
    monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert sorted(map(tuple, collocations(documents, 10).collect())) == expected(rows, 10, 4, 2000)


def test_no_phrases(spark):
    documents = spark.createDataFrame([(1, "a b c", "en", None, None)], SCHEMA)
    assert collocations(documents).count() == 0
    assert collocations(documents.limit(0)).count() == 0


def test_the_texts_are_read_three_times(spark, rows, monkeypatch):
    """Words and pairs are mined together, triples next; the last reading counts these and the longest phrases."""
    readings = []
    monkeypatch.setattr(phrases, "map_texts", lambda *args, **kept: readings.append(1) or map_texts(*args, **kept))
    documents = spark.createDataFrame(rows, SCHEMA)
    assert phrases.frequent_phrases(documents, 30, 4).where("length = 4").count() > 0
    assert len(readings) == 3
