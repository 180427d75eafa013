"""The corpus jobs and the pipeline over stored tables, each column against its own plain computation."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from lotlens.llm import jobs

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    """Stored documents by id, nulls and repeated texts among them."""
    return {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def by_id(df, stored) -> dict:
    """Rows of a result that has one for every document."""
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and found.keys() == stored.keys()
    return found


def test_source_mix_targets(spark, odd_dir, stored):
    found = by_id(jobs.source_mix(spark, odd_dir), stored)
    sizes, taken = defaultdict(int), defaultdict(int)
    for k, doc in stored.items():
        assert found[k].size == len(SPACE.findall(doc.text or ""))
        sizes[doc.source] += found[k].size
        taken[doc.source] += found[k].taken
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    # Fill up sources above their limit one round after another, and share out what they leave.
    full: set = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: 2 * sizes[s] if s in full else rest * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and target[s] > 2 * sizes[s]}
        if not above:
            break
        full |= above
    for k, doc in stored.items():
        assert found[k].source_size == sizes[doc.source] and found[k].target == pytest.approx(target[doc.source])
        assert 0 <= found[k].taken <= 2 * found[k].size
    assert all(abs(taken[s] - target[s]) < 1.001 for s in order)


def test_quality_counts(spark, odd_dir, stored):
    found = by_id(jobs.quality_verdicts(spark, odd_dir), stored)
    for k, doc in stored.items():
        text, row = doc.text or "", found[k]
        words = SPACE.findall(text)
        lines = Counter(line for line in text.split("\n") if SPACE.search(line))
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        again = len({i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(5)})
        failed = len(words) < 10 or 100 * again > 20 * len(words)
        wanted = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), again, failed)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == wanted, k
        assert not (row.kept and failed)
    assert sum(r.kept for r in found.values()) > len(found) / 4


def test_toxicity_and_language_columns(spark, odd_dir, stored):
    toxicity, language = by_id(jobs.toxicity_scores(spark, odd_dir), stored), by_id(jobs.document_languages(spark, odd_dir), stored)
    known = {doc.lang for doc in stored.values()} - {None}
    for k, doc in stored.items():
        number = zlib.crc32(str(k).encode())
        assert toxicity[k].held_out == (number % 5 == 0) and language[k].held_out == (number % 3 == 1)
        assert 0 <= toxicity[k].score <= 1 and toxicity[k].predicted == (toxicity[k].score >= 0.5)
        letters = any(c.isalpha() for c in doc.text or "")
        assert 0 <= language[k].score <= 1 and (language[k].lang_pred in known if letters else language[k].lang_pred == "und")


def test_shard_columns(spark, odd_dir, stored):
    found = by_id(jobs.document_shards(spark, odd_dir), stored)
    slots = defaultdict(list)
    for k, doc in stored.items():
        data, row = (doc.text or "").encode(), found[k]
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(jobs.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # Files can be skipped by language only if few shards hold each.
    held = defaultdict(set)
    for k, doc in stored.items():
        held[doc.lang].add(found[k].shard)
    assert sum(map(len, held.values())) < len(held) * jobs.SHARDS / 2


@needs_vocabulary
def test_token_jobs_equal_the_library(spark, odd_dir, stored):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    counter, writer = (Tokenizer.from_file(f"{folder}/{name}") for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    counts, files = by_id(jobs.token_counts(spark, odd_dir), stored), by_id(jobs.token_files(spark, odd_dir), stored)
    start = 0
    for k in sorted(stored):
        text = stored[k].text or ""
        n = len(counter.encode(text, add_special_tokens=False).ids)
        assert (counts[k].n_bytes, counts[k].n_tokens, counts[k].over_limit) == (len(text.encode()), n, n > 1024), k
        ids = np.array([*writer.encode(text, add_special_tokens=False).ids, jobs.END_OF_DOCUMENT], "<u4")
        assert (files[k].start, files[k].n_tokens, files[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes())), k
        start += len(ids)


def test_pipeline_stages_take_effect(spark, tmp_path):
    # Made-up documents: clean ones, noise, a near copy, and one that holds a benchmark item.
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("aeiou") + rng.choice("bdlmnrst") for _ in range(rng.randint(1, 4))) for _ in range(600)]

    def prose(n: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(n)]

    clean = {i: prose(120) for i in range(60)}
    item = prose(25)
    others = {100: [*clean[7][:-1], "changed"], 200: [*prose(50), *item, *prose(50)], 300: ["buy", "now"] * 60, 400: ["short"]}
    rows = [(k, " ".join(words), "en", f"s{k % 3}", 0) for k, words in (clean | others).items()] + [(500, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    everyone = set(clean) | {100, 200}
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [everyone, everyone - {100}, everyone - {100, 200}]

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard", "slot"]
    times = Counter(r.doc_id for r in result.collect())
    assert set(times) <= set(clean) and max(times.values()) == 2
    assert sum(times.values()) == pytest.approx(1.5 * len(clean), rel=0.1)
