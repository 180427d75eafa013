"""Quality rules for documents: text statistics with fixed bounds, then a likelihood ratio.

Each text is a bag of hashed character n-grams.  Two multinomials are counted over all documents:
one of the documents that are trusted, one of the raw corpus.  A document's score is its log-likelihood
ratio between the two, divided by its number of n-grams, and every document is held against the same bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import mix, split_words, text_blocks, windows
from lotlens.operators.joins import broadcast_if_small

#: Bits of an n-gram's hash, so the model has 2**16 entries whatever the size of the corpus.
GRAM_BITS = 16
GRAM = 4
#: Lowest mean log-likelihood ratio of a kept document, in nats per n-gram.  Good texts in a language that few trusted ones have reach -0.2.
KEEP_FROM = -0.3
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, np.int64)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = 1


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all byte n-grams of a block of texts, and the number of n-grams before each text."""
    if len(data) < GRAM:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    wide = data.astype(np.uint32)
    code = wide[: len(data) - GRAM + 1].copy()
    for k in range(1, GRAM):
        code |= wide[k : len(data) - GRAM + 1 + k] << np.uint32(8 * k)
    code *= np.uint32(0x9E3779B1)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x85EBCA77)
    code >>= np.uint32(32 - GRAM_BITS)
    inside = np.ones(len(code), bool)
    for k in range(1, GRAM):  # n-grams that would run into the next text
        edge = offsets[1:-1] - k
        inside[edge[(edge >= 0) & (edge < len(code))]] = False
    before = np.concatenate(([0], np.cumsum(inside)))
    return code[inside].astype(np.int64), before[np.minimum(offsets, len(code))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros(1 << GRAM_BITS, np.int64), np.zeros(1 << GRAM_BITS, np.int64)
    for batch in batches:
        good = np.asarray(batch.column(1).fill_null(False))
        for at, to, data, offsets in text_blocks(batch.column(0)):
            codes, first = _grams(data, offsets)
            raw += np.bincount(codes, minlength=len(raw))
            trusted += np.bincount(codes[np.repeat(good[at:to], np.diff(first))], minlength=len(raw))
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(trusted[seen])], ["gram", "raw", "trusted"])


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log of each hashed n-gram's share in the trusted documents over its share in all documents.

    ``trusted`` lists the ids of trusted documents.  An n-gram's count in them is held against the count to expect at its share of all
    documents, each with one more, so what few trusted documents cannot tell gives a ratio near 0; without any, all ratios are 0.
    """
    known = trusted.select(F.col(id_col).alias("doc")).where("doc is not null").distinct().withColumn("good", F.lit(True))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(broadcast_if_small(known), "doc", "left")
    counts = texts.select("text", "good").mapInArrow(_count, "gram long, raw long, trusted long")
    rows = counts.groupBy("gram").agg(F.sum("raw"), F.sum("trusted")).collect()  # 2**GRAM_BITS rows at most
    raw, found = np.zeros((2, 1 << GRAM_BITS))
    for gram, *both in rows:
        raw[gram], found[gram] = both
    expected = raw * (found.sum() / max(raw.sum(), 1))
    return np.log((found + 1) / (expected + 1))


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values by text; text r has ``values[first[r]:first[r + 1]]``."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def _statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, word characters, symbols, repeated lines and repeated words of each text of a block."""
    words = split_words(data, offsets)
    hashes = words.hashes()
    lead = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = _per_text(lead[words.end] - lead[words.start], words.first)
    symbols = _per_text(_IS_SYMBOL[data], offsets)

    # Lines: the text's start and each \n begin one.  A line's content is its words and white space.
    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    begin = begin[begin < len(data)]
    end = np.searchsorted(breaks, begin)
    end = np.minimum(np.append(breaks, len(data))[end], offsets[np.searchsorted(offsets, begin, "right")])
    row = np.searchsorted(offsets, begin, "right") - 1
    has_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end, row = begin[has_word], end[has_word], row[has_word]
    lines = type(words)(data, begin, end, np.searchsorted(begin, offsets), offsets)
    _, new = np.unique(mix(lines.hashes() + mix(row.astype(np.uint64))), return_index=True)
    old = np.ones(len(begin), np.int64)
    old[new] = 0
    dup_lines = _per_text(old, lines.first)

    runs, at, first = windows(words, hashes, REPEAT_WINDOW)
    run_row = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    _, group, times = np.unique(mix(runs + mix(run_row)), return_inverse=True, return_counts=True)
    again = at[times[group] > 1]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + REPEAT_WINDOW, -1)
    repeats = _per_text((np.cumsum(change[:-1]) > 0).astype(np.int64), words.first)
    return [words.counts, chars, symbols, dup_lines, repeats]


def _judge(data: np.ndarray, offsets: np.ndarray, ratios: np.ndarray, keep_from: float) -> list[np.ndarray]:
    stats = _statistics(data, offsets)
    n_words, repeats = stats[0], stats[4]
    codes, first = _grams(data, offsets)
    score = _per_text(ratios[codes], first) / np.maximum(np.diff(first), 1)
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    return [*stats, failed, score, ~failed & (score >= keep_from)]


def quality_report(docs: DataFrame, ratios: np.ndarray, keep_from: float = KEEP_FROM, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every document by its whole text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words`` (runs without white space),
    ``word_chars`` (their code points), ``n_symbols`` (of ``SYMBOLS``), ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_repeat_words`` (words within five-word runs that the
    text has more than once), ``base_failed`` (fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent of them repeated), ``score`` (mean log-likelihood ratio; 0
    for texts shorter than one n-gram) and ``kept``.  A null text counts as empty and so fails.
    Other columns of ``docs`` are not read.
    """
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_blocks(batch.column(1)):
                columns = _judge(data, offsets, ratios, keep_from)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), *map(pa.array, columns)], names)

    kind = dict(docs.dtypes)[id_col]
    counts = ", ".join(f"{name} long" for name in names[1:6])
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(report, f"doc_id {kind}, {counts}, base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, ratios: np.ndarray, keep_from: float = KEEP_FROM, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``quality_report`` keeps."""
    column = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in text_blocks(batch.column(column)):
                yield batch.slice(at, to - at).filter(pa.array(_judge(data, offsets, ratios, keep_from)[-1]))

    return docs.mapInArrow(keep, docs.schema)
