"""Spelling variants and ranked search against brute force, and language prediction on texts that it never saw.

All texts here are made up for the test."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lotlens.llm import language, search, spelling

ROWS = "doc_id long, text string, lang string, word string, n int, score string"
EMPTY = "doc_id long, text string, lang string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# ---------------------------------------------------------------- spelling


@pytest.fixture(scope="module")
def words() -> list[str]:
    """Words that differ little, of five letters and more, some with letters beyond ASCII."""
    rng = random.Random(4)
    stems = ["".join(rng.choice("abeéß") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    found = set(stems)
    for stem in stems:
        for _ in range(6):
            k = rng.randrange(len(stem))
            found.add(stem[:k] + rng.choice("abeéß") * rng.randrange(3) + stem[k + 1 :])
    return sorted(found)


def brute_variants(counts: Counter, min_length: int, min_count: int) -> dict[str, tuple]:
    kept = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    links = {w: [] for w in kept}
    for a, b in itertools.combinations(kept, 2):
        if near(a, b):
            links[a].append(b)
            links[b].append(a)
    form = {}
    for w, others in links.items():
        best = min(others, key=lambda x: (-kept[x], x), default=None)
        form[w] = best if best and kept[best] >= 2 * kept[w] else None
    out = {}
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, kept[w], len(links[w]), kept.get(form[w]))
    return out


@pytest.mark.parametrize("min_length", [2, 5])
def test_variants_equal_brute_force(spark, words, min_length):
    rng = random.Random(5)
    rows = [(w, rng.randrange(1, 60)) for w in words for _ in range(2)] + [("a", 9), ("ab", 9), ("abc", 2), ("x" * 3000, 5), ("x" * 2999, 50), (None, 7), ("beeeb", None)]
    counts = Counter()
    for w, n in rows:
        if w and n:
            counts[w] += n
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n int").repartition(4), min_length).collect()
    expected = brute_variants(counts, min_length, 3)
    assert len(found) == len(expected) > 50
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
    assert sum(v[0] is not None and v[1] != v[0] for v in expected.values()) > 0  # some forms lead on


def test_words_of_documents(spark):
    texts = [(1, "Ab aB Éa×b it's x1y\n", None, "w", 1, "s"), (2, None, "en", "w", 1, "s"), (3, "", "en", "w", 1, "s"), (4, "яab 漢ab", "en", "w", 1, "s"), (5, "word " * 300_000, "en", "w", 1, "s")]
    docs = spark.createDataFrame(texts + texts[:1], ROWS)
    found = Counter({tuple(r): 1 for r in spelling.words_of_documents(docs).collect()})
    expected = {(i, w, n) for i, t, *_ in texts for w, n in Counter(re.findall("[a-zA-ZÀ-ÿ]+", "".join(c if c > "\x7f" else c.lower() for c in t or ""))).items()}
    assert set(found) == expected
    assert spelling.words_of_documents(docs, 3).where("length(word) < 3").isEmpty()


def test_no_words_give_no_groups(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []


# ---------------------------------------------------------------- search


def brute_ranks(docs: list, items: list, k: int) -> list[tuple]:
    def terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or "")))

    counted = [(i, terms(t)) for i, t in docs]
    documents, words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counted:
            length = 100 - 25 + 25 * c.total() * documents // max(words, 1)
            score = sum(q * math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t, q in terms(text).items() if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_ranks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = [f"{a}{b}" for a in "stvßя漢" for b in range(40)]
    shares = [1 / (k + 1) for k in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, shares, k=rng.randrange(1, 80)))) for i in range(700)]
    docs += [(1000, None), (1001, ""), (1002, "!?"), (1003, "S0-T1 s0 " * 20_000), (3, docs[3][1]), (1004, docs[3][1])]
    items = [(k, " ".join(rng.choices(vocabulary, k=12))) for k in range(15)] + [(20, None), (21, "absent"), (22, "S0 s0,T1"), (22, "v3")]
    frame = spark.createDataFrame([(i, t, None, "w", 1, "s") for i, t in docs], ROWS).repartition(3)
    asked = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, rank int")
    monkeypatch.setattr(search, "QUERY_BYTES", 900)  # several passes
    found = sorted(tuple(r) for r in search.best_documents(frame, asked, k=7).collect())
    assert found == brute_ranks(docs, items, 7)


def test_search_of_nothing(spark):
    docs, items = spark.createDataFrame([(1, "some text", "en")], EMPTY), spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert search.best_documents(docs.limit(0), items).collect() == []
    assert search.best_documents(docs, items.limit(0)).collect() == []


def test_tree_leaves_most_documents_unread():
    """Of documents in clearly different groups, a query reads the leaves of its own."""
    rng = np.random.default_rng(1)
    rows, groups = 2048, 16
    row = np.repeat(np.arange(rows), 40)
    term = rng.integers(0, 20, rows * 40) + 20 * (row % groups)
    pairs = np.unique(row * 1000 + term)
    row, term = np.divmod(pairs, 1000)
    tree = search.BallTree(row, term, np.full(len(row), 400_000), rows, np.ones(20 * groups))
    read = []
    tree.leaves = type("Leaves", (dict,), {"__getitem__": lambda self, k: (read.append(k), dict.__getitem__(self, k))[1]})(tree.leaves)
    queries = search.Queries([0], np.arange(20 * groups), np.array([0, 20]), np.arange(20), np.ones(20, np.int64))
    hits = [[]]
    search._block_search(tree, np.arange(rows), queries, np.full(20 * groups, 5000), hits, 5)
    exact = np.bincount(row, (term < 20) * 5000.0 * 400_000, rows)
    assert sorted(h[0] for h in hits[0]) == sorted(exact)[-5:]
    assert len(read) <= len(tree.leaves) // 2


# ---------------------------------------------------------------- language

SYLLABLES = {"aa": "ka lo mi tu ra ne so".split(), "bb": "sch ung ver ein ach tz".split(), "cc": "éa ço ñu ía ón ux".split()}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)).capitalize() + "."


def test_language_of_unseen_texts(spark):
    rng = random.Random(7)
    rows = [(k, sentence(rng, lang, rng.randrange(5, 200)), lang, "w", 1, "s") for k, lang in enumerate(list(SYLLABLES) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa", "w", 1, "s"), (901, "some", None, "w", 1, "s")], ROWS)
    model = language.train_on_sample(docs.where("doc_id % 5 != 1 or doc_id > 800"))
    assert model.languages == ["aa", "bb", "cc"]
    odd = [(1000, None), (1001, ""), (1002, " 12 — ?!"), (1003, "漢字"), (1004, sentence(rng, "bb", 200_000)), (1004, "ka")]
    asked = spark.createDataFrame([(i, t, None, "w", 1, "s") for i, t in odd], ROWS).union(docs)
    found = language.predict_languages(asked, model).collect()
    assert len(found) == len(rows) + 2 + len(odd)
    by_id = {r.doc_id: r for r in found if r.doc_id != 1004}
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and by_id[1000].score == 0
    assert by_id[1003].lang_pred in model.languages
    assert "bb" in {r.lang_pred for r in found if r.doc_id == 1004}
    assert all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in rows if r[0] % 5 == 1]
    assert np.mean([by_id[r[0]].lang_pred == r[2] for r in unseen]) > 0.97


def test_language_without_or_with_one_label(spark):
    docs = spark.createDataFrame([(1, "ka lo", "aa"), (2, "mi", None)], EMPTY)
    one = language.predict_languages(docs, language.train_on_sample(docs)).collect()
    assert {(r.lang_pred, r.score) for r in one} == {("aa", 1.0)}
    none = language.predict_languages(docs, language.train_on_sample(docs.where("lang is null"))).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    model = language.new_model(["a", "b", "c"])
    model.tables = [5 * w.astype(float) for w in model.tables]
    model.shift, model.out, model.bias = model.shift.astype(float), 5 * model.out.astype(float), model.bias.astype(float)
    found, labels = rng.integers(97, 104, (6, language.WINDOW + language._REACH)).astype(np.uint8), np.array([0, 1, 2, 0, 1, 2])

    def loss() -> float:
        return -model.evidence(model.responses(found)[0])[np.arange(6), labels].mean()

    slopes = language.gradients(model, found, labels)
    for w, g in zip([*model.tables, model.shift, model.out, model.bias], slopes, strict=True):
        at = np.unravel_index(np.abs(g).argmax(), w.shape)
        before = w[at]
        w[at] = before + 1e-5
        up = loss()
        w[at] = before - 1e-5
        down = loss()
        w[at] = before
        assert (up - down) / 2e-5 == pytest.approx(g[at], rel=1e-3)
    assert np.allclose(model.highest(found, model.by_pairs()), model.responses(found)[0], atol=1e-4)
