"""Broken pages take time in proportion to their size, labels of one kind still give scores, and token ids survive a full store.

All pages and texts here are made up for the test."""

from __future__ import annotations

import os
import random
import time

import pyarrow as pa
import pytest

from lotlens.llm import extraction, tokenfile, toxicity
from lotlens.llm.words import text_blocks

LABELS = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "part,text",
    [("<a ", None), ("<div><p>", ""), ("<div><p>Some text here.", None), ("<b>x</i>", None), ("<a '>\" ", None), ("<!-- ", "")],
)
def test_broken_page_takes_no_square_of_its_size(part, text):
    def seconds(n: int) -> float:
        start = time.process_time()
        found = extraction.main_text(part * n)
        assert text is None or found == text
        return time.process_time() - start

    seconds(1000)
    small = min(seconds(4000) for _ in range(3))
    assert min(seconds(16_000) for _ in range(2)) < 9 * small + 0.2  # a square would be 16 times


def test_scores_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["one two three", "four five", None, "", "six " * 100])], "doc_id long, text string")
    for rows, expected in (([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1), (1, 1)], 1), ([(0, None), (None, 1)], 0)):
        model = toxicity.train_on_sample(docs, spark.createDataFrame(rows, LABELS))
        found = toxicity.score_toxicity(docs, model).collect()
        assert len(found) == 5 and all(0 <= r.score <= 1 and r.predicted == expected for r in found)


def test_token_ids_equal_the_library_when_the_store_is_full(monkeypatch):
    monkeypatch.setattr(tokenfile, "KNOWN_WORDS", 300)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, rng = tokenfile.WordIds(path), random.Random(1)
    letters = "ab'.,<|>!-5é×÷ñé≠  —漢 s'tre'll 'S ẞİς-_\n@#"
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(3000)] + ["DON'T x<|endoftext|>y rock'n'roll", "", None]
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        for _, _, data, offsets in text_blocks(pa.array(part, pa.string())):
            units = ids.units(data, offsets)
            tokens, sizes = ids.encode(units)
            ends = [0, *sizes.cumsum().tolist()]
            found = [tokens[ends[a] : ends[b]].tolist() for a, b in zip(units.first[:-1], units.first[1:], strict=True)]
            assert found == [e.ids for e in ids.tokenizer.encode_batch([t or "" for t in part], add_special_tokens=False)]
