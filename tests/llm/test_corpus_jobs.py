"""Every corpus job against a brute-force version, on small rows made up for the tests."""

import collections
import os
import random
import re
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fraudlake.llm import bpe, contamination, language, minhash, quality, rules, substrings, token_counts, toxicity, worker
from fraudlake.llm.html_text import extract, extract_pages
from fraudlake.llm.sampling import sample_per_class
from fraudlake.operators.components import connected_components

SPACED = re.compile("[^\x20\x09-\x0d]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Extra columns have names that the jobs use for their own results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, found string, kept string"


def words(rng, n, letters="abcdefghij"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeats, and odd texts."""
    rng = random.Random(3)
    base, passage = words(rng, 60), words(rng, 20)
    out = [" ".join(base)] * 4
    for i in range(12):
        near = list(base)
        near[rng.randrange(60)] = f"new{i}"
        out.append(" ".join(near))
    out += [" ".join(words(rng, 15) + passage + words(rng, 15)) for _ in range(8)]
    out += [" ".join(words(rng, 40)) + "\nLine é ü.\nLine é ü.\n\n" for _ in range(8)]
    out += [None, "", "   \n\t", "one", "one", "One two THREE four", "x " * 400, "日本語 テキスト " * 9, "!!! 123", "é" * 5000]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 3 % 101, t, "en", "s", None, "s", "f", "k") for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[0], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).checkpoint()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def source(df):
    return {k: r["text"] or "" for k, r in by_id(df).items()}


def test_near_duplicates(documents):
    sets = {}
    for k, text in source(documents).items():
        w = SPACED.findall("".join(c.lower() if c.isascii() else c for c in text))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = minhash.near_duplicates(documents)
    assert found.count() == documents.count()
    assert {k: (r["n_shingles"], r["component_id"], r["kept"]) for k, r in by_id(found).items()} == {
        k: (len(s), group[k], group[k] == k) for k, s in sets.items()
    }


def test_copies_that_resemble_only_their_original(spark):
    """Made-up copies at 0.8 to an original with a middle ID, and at about 0.65 to each other."""
    rng = random.Random(7)
    base = [f"w{i}" for i in range(204)]
    rows = []
    for i in range(301):
        near = list(base)
        if i != 150:
            for at in rng.sample(range(4, 200, 5), 4):
                near[at] = f"own{i}"
        rows.append((i, " ".join(near)))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert [r["doc_id"] for r in found if r["kept"]] == [0]


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 900, dtype=np.uint64)
    for size in (1, 40, 400):
        a, b = (np.sort(rng.choice(pool, size, replace=False)) for _ in "ab")
        first, second = minhash.parity_sketches(np.concatenate([a, b]), np.array([0, size, 2 * size])).reshape(2, -1)
        assert 0 <= np.bitwise_count(first ^ second).sum() <= len(np.setxor1d(a, b))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {90: 80}


def test_repeated_passages(documents):
    w = {k: SPACED.findall(t) for k, t in source(documents).items()}
    first = {}
    for k in sorted(w):
        for i in range(len(w[k]) - 12):
            first.setdefault(tuple(w[k][i : i + 13]), k)
    expected = {}
    for k, own in w.items():
        gone = [False] * len(own)
        for i in range(len(own) - 12):
            if first[tuple(own[i : i + 13])] < k:
                gone[i : i + 13] = [True] * 13
        expected[k] = (len(own), sum(gone), [x for x, g in zip(own, gone) if not g])
    found = substrings.remove_repeats(documents)
    assert found.count() == documents.count()
    assert {k: (r["n_words"], r["n_removed"], SPACED.findall(r["text"])) for k, r in by_id(found).items()} == expected


def test_contamination(spark, documents, texts, monkeypatch):
    items = [(1, " ".join(texts[20].split()[20:33])), (2, "one TWO, three"), (None, "日本語"), (3, None), (4, "!?"), (1, "absent words"), (5, texts[0]), (6, " ".join(texts[-12].split()[:14]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(contamination.find_contamination(documents, benchmark))
    for k, text in source(documents).items():
        for span in found[k]["spans"]:
            inside = text[span["begin"] : span["end"]]
            assert inside == inside.strip() and inside
    hit = {k: (r["n_hit"], r["items"]) for k, r in found.items() if r["n_hit"]}
    plain = source(documents)
    assert sorted(v for k, v in hit.items() if "One two" in plain[k]) == [(3, ["2"])]
    assert [v for k, v in hit.items() if "日本語" in plain[k]] == [(9, [])]
    assert any(v[1] == ["1"] and v[0] >= 13 for v in hit.values())
    # every document against every window of every item
    word, lower = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"), {c: c + 32 for c in range(65, 91)}
    windows = set()
    for item, text in items:
        own = word.findall((text or "").translate(lower))
        windows |= {(tuple(own[i : i + 10]), item) for i in range(max(1, len(own) - 9)) if own}
    for k, text in plain.items():
        own = word.findall(text.translate(lower))
        spans = [(i, i + len(w), item) for w, item in windows for i in range(len(own)) if tuple(own[i : i + len(w)]) == w]
        expected = len({i for a, b, _ in spans for i in range(a, b)}), sorted({str(i) for _, _, i in spans if i is not None})
        assert (found[k]["n_words"], found[k]["n_hit"], found[k]["items"]) == (len(own), *expected)
    parts = contamination.benchmark_parts
    monkeypatch.setattr(contamination, "benchmark_parts", lambda b: parts(b, 1))
    again = by_id(contamination.find_contamination(documents, benchmark))
    assert {k: r[1:] for k, r in again.items()} == {k: r[1:] for k, r in found.items()}


def test_encoding_equals_the_tokenizer_library(documents):
    library = Tokenizer.from_file(TOKENIZER)
    for k, r in by_id(bpe.encode_texts(documents, TOKENIZER)).items():
        ids = library.encode(source(documents)[k], add_special_tokens=False).ids if r["n_tokens"] < 4000 else None
        if ids is not None:
            assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids
            assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encoding_of_odd_words():
    library, own = Tokenizer.from_file(TOKENIZER), bpe.Encoder(bpe.read_model(TOKENIZER))
    odd = ["don't I'LL", "a<|endoftext|>b", "ΑΣ İstanbul", "a\x1cb\x85c\xa0d", "½²3٣", "👍🏽👨‍👩‍👧", "x" * 200, "<|", "é́"]
    for text, ids in zip(odd, own.encode(odd)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_totals(spark, documents):
    lengths = [r["n_tokens"] for r in bpe.encode_texts(documents, TOKENIZER, decode=False).collect()]
    totals = token_counts.length_totals(token_counts.length_histogram(documents, TOKENIZER)).checkpoint()
    for r in totals.collect():
        assert r["documents_longer"] == sum(n > r["n_tokens"] for n in lengths)
        assert r["tokens_kept"] == sum(min(n, r["n_tokens"]) for n in lengths)
    for limit in (0, 7, 60, 10**6):
        assert token_counts.tokens_at_limit(totals, limit) == sum(min(n, limit) for n in lengths)


def test_ablation_equals_a_count_by_document(documents):
    rows = rules.ledger(documents)
    broken = [{r for i, r in enumerate(rules.RULES) if row["failures"] >> i & 1} & set(rules.FILTER.rules) for row in rows.collect()]
    expected = {r: (sum(r in b for b in broken), sum(b == {r} for b in broken)) for r in rules.FILTER.rules}
    found = {r["rule"]: (r["failing"], r["only_this"]) for r in rules.ablation(rows, rules.FILTER).collect()}
    assert found == expected and any(alone for _, alone in found.values())


def test_rule_measurements(documents):
    for k, r in by_id(rules.ledger(documents)).items():
        text = source(documents)[k]
        w = SPACED.findall(text)
        seen = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        twice = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = text.split("\n")
        again = sum(bool(SPACED.search(x)) and x in lines[:i] for i, x in enumerate(lines))
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), again, len(twice)
        )


def test_page_text(spark):
    page = """<body><header>Site</header><nav><a href="/">Home</a></nav><div class="ad">Buy</div><article><h1>A &amp; B</h1>
    <p>First  <b>bold</b> text of some length, so that it counts as prose.<p>Second paragraph, which nobody closed.</article>
    <section id=comments><p>I disagree</p></section><footer>End</footer><script>var a = "<p>no</p>";</script>"""
    expected = "A & B\n\nFirst bold text of some length, so that it counts as prose.\n\nSecond paragraph, which nobody closed."
    assert extract(page) == expected
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (2, "v", "")], "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in extract_pages(pages).collect()) == [0, 0, len(expected)]
    assert extract("<div>" * 3000 + "deep") == "deep"


def test_page_without_the_end_of_its_head():
    start = "<html><head><meta charset=utf-8><title>T</title>"
    for body in ("<body><p>Some text.</p></body>", "<p>Some text.</p>", "Some text."):
        assert extract(start + body) == "Some text."


def test_names_do_not_remove_the_article():
    article = "<h2 id=search-methods>Search</h2><p>Some text of the article.</p><section id=related-work><p>Earlier work.</p></section>"
    expected = "Search\n\nSome text of the article.\n\nEarlier work."
    comments = "<section id=comments><article><p>I disagree.</p></article></section>"
    for around in ('<div class="layout has-sidebar">{}</div>', "<form action=x>{}</form>", "<main>{}</main>"):
        page = around.format(f"<div class=sidebar>Other</div><article>{article}</article>{comments}")
        assert extract(f"<body>{page}</body>") == expected
    assert extract("<form><div class=ad>Buy</div><p>Some text of the page.</p></form>") == "Some text of the page."


@pytest.mark.parametrize(
    "part",
    [
        '<div class="side-by-side"><div>Left text.</div><div>Right text.</div></div>',
        '<p class="share-price">The price rose by <a href=x>five</a> per cent on Monday, after a long fall.</p>',
        '<table id="search-results"><tr><td>Found</td><td>12</td></tr></table>',
        '<div class="menu-of-the-day">Soup and bread</div>',
    ],
)
@pytest.mark.parametrize("tag", ["article", "main", "div id=content"])
def test_parts_named_after_their_subject_stay(part, tag):
    prose = "<p>" + "Some prose of the article. " * 8 + "</p>"
    gone = """<div class="comments-area"><p>I disagree with all of this.</p></div><div class="ad">Buy a kettle now.</div>
    <div class="share-bar">Share this: <a href=x>Mail</a> <a href=y>Print</a></div><ul class="social-links"><li><a href=x>Us</a></ul>"""
    page = f"<body><nav><a href=x>Home</a></nav><{tag}>{prose}{{}}{prose}</{tag.split()[0]}><footer>End</footer></body>"
    plain = " ".join(re.sub("<[^>]*>", " ", prose + part + prose).split())
    assert " ".join(extract(page.format(part + gone)).split()) == plain


def test_menu_on_a_page_of_plain_elements():
    text = "Some prose of the article, long enough to count. " * 5
    menu = '<div class="top"><a href=x>Home</a></div>'
    for body in (f"{menu}<div>{text}</div>", f"{menu}<div><p>{text}</p></div>", f"<div>{menu}<p>{text}</p></div>"):
        assert extract(f"<html><body>{body}</body></html>") == text.strip()


def test_paragraphs_beside_a_long_list_stay():
    parts = ["Heading", *(f"{i} " + "word " * 50 for i in range(4)), *(f"{i} " + "item " * 38 for i in range(10))]
    inside = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{p}</p>" for p in parts[1:5])
    inside += "<ul>" + "".join(f"<li>{p}</li>" for p in parts[5:]) + "</ul>"
    for tag in ("article", "main", "div id=content", "div"):
        page = f"<body><nav><a href=x>Home</a></nav><{tag}>{inside}</{tag.split()[0]}><footer>End</footer></body>"
        assert extract(page) == "\n\n".join(p.strip() for p in parts)


def test_learned_models(spark):
    """Two made-up languages, one made-up insult and one kind of junk, held out from training."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        w = words(rng, 40, "aeioulmn" if i % 2 else "krtzgsch")
        if i % 5 == 0:
            w[rng.randrange(40)] = "gremlin"
        if i % 7 == 0:
            w = [x + "###" for x in w]
        rows.append((i, " ".join(w), "xx" if i % 2 else "yy", int(i % 5 == 0), int(i % 7 != 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int").checkpoint()
    train, test = data.where("doc_id % 4 <> 0"), data.where("doc_id % 4 = 0")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 — !")], "doc_id long, text string")

    net = language.train_identifier(train)
    found = language.identify_languages(test, net, ("lang",)).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert {r["lang_pred"] for r in language.identify_languages(odd, net).collect()} == {"und"}
    assert {r["lang_pred"] for r in language.identify_languages(test, None).collect()} == {"und"}

    scores = toxicity.score_toxicity(test, toxicity.train_toxicity(train, train.select("doc_id", "toxic")), ("toxic",))
    assert all((r["score"] >= 0.7) == bool(r["toxic"]) for r in scores.collect())
    scores = quality.score_quality(test, quality.train_quality(train, train.select("doc_id", "quality")), ("quality",))
    assert all((r["score"] >= 0.5) == bool(r["quality"]) for r in scores.collect())
    none = train.select("doc_id", "toxic", "quality").limit(0)
    assert all(0 <= r["score"] < 0.7 for r in toxicity.score_toxicity(odd, toxicity.train_toxicity(train, none)).collect())
    assert {r["score"] for r in quality.score_quality(odd, quality.train_quality(train, none)).collect()} == {0.5}


def test_repeated_terms_are_terms_of_their_own():
    hashes, owners = np.array([7, 7, 7, 9, 9, 7], np.uint64), np.array([0, 0, 0, 0, 0, 1])
    places = np.array([0, 5, 9, 0, toxicity.NEARBY + 1, 0])
    terms, texts = toxicity.distinct_terms(hashes, owners, places)
    assert sorted(zip(texts.tolist(), terms.tolist())) == [(0, 7), (0, 8), (0, 9), (1, 7)]


def test_every_telling_term_votes():
    toxic = np.repeat([1.0, 0.0], 2000)
    hashes = np.repeat(np.arange(200, dtype=np.uint64), 10)
    assert len(toxicity.learn_lexicon(hashes, np.arange(2000), toxic)) == 0  # ten texts are too little evidence
    hashes = np.tile(hashes, 2)
    owners = np.concatenate([np.arange(2000), (np.arange(2000) + 10) % 2000])
    assert toxicity.learn_lexicon(hashes, owners, toxic).tolist() == list(range(200))


def test_training_sample_is_bounded_for_each_label(spark):
    """A common label is thinned to about the limit, a rare one stays whole; odd rows are left out."""
    rows = spark.range(20_000).selectExpr("id as doc_id", "if(id % 100 = 0, 1, 0) as toxic")
    rows = rows.union(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int"))
    found = {r["toxic"]: r["count"] for r in sample_per_class(rows, "toxic", 1000).groupBy("toxic").count().collect()}
    assert found[1] == 200 and abs(found[0] - 1000) < 200
    assert sample_per_class(rows.limit(0), "toxic", 10).count() == 0


def test_pipeline_stages(spark, documents, scratch):
    """Odd rows and an empty table pass through every stage; the columns stay."""
    spark.createDataFrame([(1, "one two three four")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for docs in (documents, documents.limit(0)):
        count = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            columns = docs.columns
            docs = stage(spark, docs, scratch).checkpoint()
            assert docs.count() <= count
            count = docs.count()
            if name != "encoding":
                assert docs.columns == columns
        assert "token_ids" in docs.columns


def test_documents_stay_without_language_labels(spark):
    rows = [(1, "Some text", None), (2, "日本語", None), (3, None, None), (4, "12 - !\n", None), (5, "12\nx", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2, 5}


def test_a_rare_language_among_many_is_learned(spark):
    """Made-up languages, one of them in three documents only; its runs are rarer than all others."""
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrst"
    rows = []
    for i in range(20):
        own = letters[i] + letters[(i * 7 + 3) % 20] + "uvwxyz"[i % 6]
        for k in range(3 if i == 19 else 40):
            rows.append((1000 * i + k, " ".join(words(rng, 30, own)), f"l{i}"))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language.train_identifier(documents)
    rare = documents.where("lang = 'l19'")
    assert {r["lang_pred"] for r in language.identify_languages(rare, net).collect()} == {"l19"}


def test_a_worker_keeps_only_the_latest_tool_while_it_is_used(monkeypatch):
    monkeypatch.setattr(worker, "IDLE_SECONDS", 0.2)
    made = []
    for key in ("a", "a", "b", "a"):
        worker.keep(key, lambda key=key: made.append(key) or key)
    assert made == ["a", "b", "a"]
    time.sleep(1)
    assert not worker._kept
    assert worker.keep("a", lambda: "again") == "again"
