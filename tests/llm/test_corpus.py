"""Corpus operators on small made-up rows, against brute force, round trips and the tokenizer library."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lotlens.llm import decontamination, extraction, linededup, mixing, neardup, quality, sharding, tokencount, tokenfile, toxicity
from lotlens.llm.words import word_blocks

WORDS = "the of and a to river stone light house green quick table window market garden silver winter summer paper bridge".split()
ROWS = "doc_id long, text string, source string, lang string, kept string, key int"


def prose(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + str(rng.randrange(60)) * (rng.random() < 0.6) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, null, empty, blank, very short, and one very long text."""
    rng = random.Random(3)
    out: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "One", 6: " ".join(prose(rng, 30_000))}
    base = prose(rng, 120)
    for k in range(10, 40):
        copy = list(base)
        for _ in range(k % 6):
            copy[rng.randrange(len(copy))] = "changed"
        out[k] = " ".join(copy)
    for k in range(40, 60):
        out[k] = " ".join(prose(rng, 50))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as rows, with one row repeated, one without an id, and columns that share names with results."""
    rows = [(k, t, ["a", "b", None][k % 3], "en", "x", 1) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None, None, None, None)], ROWS).repartition(3)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for k, text in texts.items():
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    got = neardup.near_duplicates(docs, words=3, similarity=0.85).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_quality_statistics_equal_brute_force(docs, texts):
    ratios = quality.likelihood_ratios(docs, docs.where("doc_id >= 10").select("doc_id"))
    for row in quality.quality_report(docs, ratios).where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        words = text.split()
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)} if len(runs) < 1000 else None
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert again is None or row.n_repeat_words == len(again)
        assert row.base_failed or row.n_words >= 10
    assert quality.keep_good(docs, ratios).columns == docs.columns


def test_leaks_are_found_whole_and_edited(spark):
    rng = random.Random(5)
    items = [prose(rng, 30) for _ in range(5)]
    edited = [w if i % 6 else "other" for i, w in enumerate(items[1])]
    rows = [(1, " ".join([*prose(rng, 50), *items[0], *prose(rng, 9)])), (2, " ".join([*prose(rng, 20), *edited])), (3, " ".join(prose(rng, 400))), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_leaks(docs, bench).collect()}
    assert set(found) == {(1, 0), (2, 1)}
    assert (found[1, 0].score, found[1, 0].first_word, found[1, 0].last_word) == (1.0, 50, 79)
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {3, 4}
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_leak_with_every_third_word_changed(spark):
    rng = random.Random(8)
    items = [prose(rng, n) for n in (15, 30)]
    rows = [(k, " ".join([*prose(rng, 40), *(f"new{i}" if i % 3 == 2 else w for i, w in enumerate(item)), *prose(rng, 40)])) for k, item in enumerate(items)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, bench).collect()} == {(0, 0), (1, 1)}


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_sources(docs.repartition(5)).collect()))
    taken: dict = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(total == int(target) and target <= 2 * size for (size, target), total in taken.items())
    assert sum(t for _, t in taken) == pytest.approx(1.5 * sum(s for s, _ in taken))


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard_by_metadata(docs, ["lang", "source", "doc_id"], 7).collect()
    slots: dict = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count() and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_hilbert_curve_steps_to_a_neighbour():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = sharding.hilbert_index(points, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_page_text_is_the_article():
    # A made-up page.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home, sweet home.</a></nav><div class="cookie-notice">We use cookies, always.</div>
    <div id=main><h1>Title</h1><p>First, a li<b>n</b>e &amp; more.<p>Short.<div class="advert">Buy, now!</div><ul><li>One<li>Two</ul></div>
    <section class="comments"><p>I do not agree, at all, with this.</p></section><footer>&copy; us, 2020.</footer>"""
    assert extraction.main_text(page) == "Title First, a line & more. Short. One Two"
    assert [extraction.main_text(x) for x in (None, "", "<p>a<p>b", "<nav>x</nav>")] == ["", "", "a b", ""]


def test_elements_around_the_article_do_not_hide_it():
    # Made-up pages.
    text = "<h1>Title</h1><p>First, a line that is long enough.</p><p>Then, another line, as long.</p>"
    whole = "Title First, a line that is long enough. Then, another line, as long."
    side = '<div class="sidebar">Our news, daily.</div>'
    remarks = f'<div id="comments">{"<p>I do not agree, at all, with this.</p>" * 9}</div>'
    for page in (
        f'<body class="has-sidebar">{text}{side}</body>',
        f'<div class="content with-comments">{text}{side}</div>',
        f"<body><form action=/><nav>Home</nav><div>{text}</div>{side}</form></body>",
        f'<main role="main" class="no-sidebar"><article class="social">{text}</article></main>',
        f'<div class="content with-comments"><div>{text}</div>{remarks}</div>',
        f"<body><div>{text}</div>{remarks}</body>",
        f'<body><div class="ad">{"Buy, now! " * 30}</div><article>{text}</article></body>',
    ):
        assert extraction.main_text(page) == whole
    assert extraction.main_text('<div class="menu"><a href=/>Home, sweet home.</a></div>') == ""


def test_one_long_part_is_not_the_whole_article():
    # Made-up pages.
    line = "A long line of this part, with its marks, and more of it. "
    parts = {
        "ul": f"<ul>{f'<li>{line}' * 20}</ul>",
        "table": f"<table>{f'<tr><td>{line}</td></tr>' * 20}</table>",
        "section": f"<section>{f'<p>{line}</p>' * 20}</section>",
        "div": f"<div>{f'<p>{line}</p>' * 20}</div>",
        "pre": f"<pre>{line * 20}</pre>",
        "blockquote": f"<blockquote>{f'<p>{line}</p>' * 20}</blockquote>",
    }
    menu = "<ul><li><a href=/>Home</a><li><a href=/all>All</a></ul>"
    for part in parts.values():
        inner = f"<h1>Title</h1><p>Short intro.</p>{part}<section><h2>Next</h2><p>The end.</p></section>"
        whole = f"Title Short intro. {line * 20}Next The end."
        for page in (f"<body>{menu}<article>{inner}</article></body>", f"<body>{menu}<div>{inner}</div></body>", f"<body>{menu}{inner}</body>"):
            assert extraction.main_text(page) == whole


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(9)
    passage = "\n".join(" ".join(prose(rng, 9)) for _ in range(20))
    own = ["\n".join(" ".join(prose(rng, 9)) for _ in range(3)) for _ in range(3)]
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}"), (3, None), (4, passage), (5, "é\nlast line\n")]
    # A long line shared inside other texts goes; a short one stays.
    paragraph, remark = " ".join(prose(rng, 60)), "A remark that many make."
    rows += [(k, f"{' '.join(prose(rng, 30))}\n{paragraph}\n\n{' '.join(prose(rng, 30))}\n{remark}\n{' '.join(prose(rng, 30))}") for k in (6, 7)]
    got = {r.doc_id: r for r in linededup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[5].text == rows[4][1] and got[3].text == ""
    assert got[6].text == rows[5][1] and got[7].text == rows[6][1].replace(paragraph + "\n", "") and got[7].n_removed_lines == 1
    assert got[2].text == own[2] + "\n" and got[4].text == "" and got[2].n_removed_lines == got[4].n_removed_lines == 20


def test_repeated_headings_between_blank_lines_stay(spark):
    rng = random.Random(4)
    rows = [(k, "\n\n".join(x for part in ("Summary", "Methods", "Results") for x in (part, " ".join(prose(rng, 40))))) for k in range(6)]
    got = linededup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows)


def test_repeated_short_lines_go_whatever_surrounds_them(spark):
    rng = random.Random(12)

    def verse(lines: int, words: int = 9) -> list[str]:
        return [" ".join(rng.choice(WORDS)[:4] + str(rng.randrange(99)) for _ in range(words)) for _ in range(lines)]

    passages = [verse(6), verse(10, 8), [*verse(2), " ".join(prose(rng, 20)), *verse(3)], [*verse(3), "", *verse(3)]]
    rows, left = [], {}
    for k in range(40):
        head, tail = verse(3), verse(3)
        rows.append((k, "\n".join([*head, *passages[k % 4], *tail])))
        left[k] = rows[-1][1] if k < 4 else "\n".join([*head, *tail])
    # Of a line over and over, the first few stay: all others repeat them.
    rows.append((50, "\n".join(["row row row your boat"] * 30)))
    left[50] = "\n".join(["row row row your boat"] * 3) + "\n"
    got = linededup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == left


def test_network_gradients_and_unseen_texts():
    rng = np.random.default_rng(0)
    network = toxicity.Network()
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    inputs, there, labels = rng.normal(size=(5, 3, 3)), np.arange(5)[:, None] < np.array([5, 3, 1]), np.array([1.0, 0, 1])

    def loss() -> float:
        z = network.logits(network.project(inputs), there)
        return float(np.mean(np.logaddexp(0, z) - labels * z))

    for name, slope in network.gradients(inputs, there, labels).items():
        at = (0,) * slope.ndim
        network.p[name][at] += 0.01
        high = loss()
        network.p[name][at] -= 0.02
        assert (high - loss()) / 0.02 == pytest.approx(slope[at], abs=1e-3)
        network.p[name][at] += 0.01
    # Made-up labelled texts: a text counts as toxic if it has a word that begins with "vile".
    words = random.Random(1)
    made = [prose(words, 60) for _ in range(300)]
    marks = np.arange(300) % 3 == 0
    for k in np.flatnonzero(marks):
        made[k][words.randrange(60)] = "vile" + words.choice(WORDS)
    model = toxicity.train([" ".join(x) for x in made[:200]], marks[:200], epochs=5)
    (_, _, found), = word_blocks(pa.array([" ".join(x) for x in made[200:]]))
    assert ((model.logits(found) > 0) == marks[200:]).mean() > 0.9


needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
HARD = ["a  b   c\n\n d", "it's we're 'rex", "x <|endoftext|> y", "1234 été 你好 😀!", "x   y   z", "tail  \n", "", None]


@needs_tokenizers
def test_prefix_counts_equal_the_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), tokencount.TextCounter(path)
    for text in filter(None, HARD):
        (_, _, words), = word_blocks(pa.array([text]))
        changes = counter.changes(words).tobytes()
        for k in range(1, len(text) + 1):
            assert tokencount.tokens_in_prefix(changes, len(text[:k].encode())) == len(library.encode(text[:k], add_special_tokens=False).ids)
        assert tokencount.prefix_within(changes, len(text.encode())) == len(text.encode())


@needs_tokenizers
def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    docs = spark.createDataFrame(list(enumerate(HARD)), "doc_id long, text string").repartition(3)
    tokenfile.write_tokens(docs, str(tmp_path / "tokens"), path, 2)
    for row in tokenfile.read_documents(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        ids = [*library.encode(HARD[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    ids = np.random.default_rng(1).integers(0, 1 << 20, 3000).astype(np.uint32) >> np.arange(3000, dtype=np.uint32) % 20
    codes = tokenfile.pack(ids)
    assert (tokenfile.unpack(codes) == ids).all() and all(tokenfile.token_at(codes, k) == ids[k] for k in range(0, 3000, 7))


def test_empty_tables(docs):
    none = docs.limit(0)
    ratios = quality.likelihood_ratios(none, none.select("doc_id"))
    results = [quality.quality_report(none, ratios), neardup.near_duplicates(none), mixing.mix_sources(none), mixing.mixed_documents(none)]
    results += [sharding.shard_by_metadata(none, ["lang", "doc_id"], 4), linededup.drop_repeated_chunks(none)]
    assert [r.count() for r in results] == [0] * len(results)
    assert re.fullmatch("", extraction.main_text(None))
