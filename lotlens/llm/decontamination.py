"""Finding benchmark items in training documents, edited copies included.

Runs of a few words, also with one word left out, that are rare by their words' frequencies are seeds.  A seed found in a
document proposes a place for its item there, and a Smith-Waterman alignment of the item with the words
around that place gives the score.  Whether a seed is rare depends on its words alone, not on how
often it is found, so an item copied into a large part of the corpus is found everywhere.

The items are searched in blocks of bounded size, each in one pass over the documents; documents
are not moved, and all proposals of a block of texts are aligned at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import Words, mix, windows, word_blocks

#: Places of a seed's words.  Any three of four words in a row are a seed, so a copy of seven or more words
#: of which two thirds are unchanged in their places has one.
SEEDS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
#: Highest chance of a seed at any given place of a text whose words are as frequent as in the items.
SEED_CHANCE = 1e-6
#: Lowest alignment score of a leak, as a share of the score of a full copy.
LEAK_FROM = 0.5
PENALTY = 0.5
#: Bytes of item text searched in one pass over the documents.
ITEM_BLOCK_BYTES = 16 << 20
ALIGN_CELLS = 1 << 21


def _seed_runs(words: Words, hashes: np.ndarray) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of seed: its places, and the hash, first word and text of all such runs."""
    for places in SEEDS:
        runs, start, first = windows(words, hashes, places[-1] + 1, short=places == SEEDS[0])
        if places != SEEDS[0]:
            runs = np.full(len(start), places[1], np.uint64)
            for k in places:
                runs = mix(runs + hashes[start + k])
        yield places, runs, start, np.repeat(np.arange(len(first) - 1), np.diff(first))


class ItemIndex:
    """Words and seeds of a block of items."""

    def __init__(self, texts: list[str | None]):
        found = [(at, w, w.hashes(plain=True)) for at, _, w in word_blocks(pa.array(texts, pa.string()))]
        self.words = np.concatenate([h for _, _, h in found] or [np.zeros(0, np.uint64)])
        self.first = np.concatenate(([0], np.cumsum(np.concatenate([w.counts for _, w, _ in found] or [np.zeros(0, np.int64)]))))
        _, same, times = np.unique(self.words, return_inverse=True, return_counts=True)
        rarity = -np.log(times / max(1, len(self.words)))[same] if len(self.words) else np.zeros(0)
        grams, places, items = [], [], []
        before = 0
        for at, w, h in found:
            own = np.append(rarity[before : before + len(h)], 0.0)
            for kind, runs, start, row in _seed_runs(w, h):
                info = sum(np.where(start + k < w.first[row + 1], own[np.minimum(start + k, len(h))], 0.0) for k in kind)
                # An item without rare runs keeps the rarest that it has.
                best = np.zeros(len(w.first) - 1)
                np.maximum.at(best, row, info)
                keep = info >= np.minimum(-math.log(SEED_CHANCE), best[row])
                grams.append(runs[keep])
                places.append((start - w.first[row])[keep])
                items.append(row[keep] + at)
            before += len(h)
        grams, places, items = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (grams, places, items))
        order = np.argsort(grams, kind="stable")
        self.grams, self.places, self.items = grams[order], places[order], items[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.grams.astype(np.uint64) >> np.uint64(44)] = True

    def proposals(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every seed among ``runs``: the run's number, and the seed's."""
        at = np.flatnonzero(self.seen[runs >> np.uint64(44)])
        low, high = (np.searchsorted(self.grams, runs[at], side) for side in ("left", "right"))
        times = high - low
        seed = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
        return np.repeat(at, times), seed


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of each row of ``items`` in the same row of ``texts`` (word hashes,
    padded with 0 and 1), and the place of the text word where the best alignment ends.

    An equal word counts 1; a changed, missing or added word costs ``PENALTY``.
    """
    slope = (np.arange(texts.shape[1] + 1) * PENALTY).astype(np.float32)
    score = np.zeros((len(texts), texts.shape[1] + 1), np.float32)
    best, end = np.zeros(len(texts), np.float32), np.zeros(len(texts), np.int64)
    for word in items.T:
        step = np.where(texts == word[:, None], np.float32(1), np.float32(-PENALTY))
        step += score[:, :-1]
        score -= np.float32(PENALTY)
        np.maximum(score[:, 1:], step, out=score[:, 1:])
        np.maximum(score, 0, out=score)
        score += slope  # words added to the text: the best earlier score, less the penalty for each
        np.maximum.accumulate(score, axis=1, out=score)
        score -= slope
        at = score.argmax(1)
        now = score[np.arange(len(at)), at]
        end = np.where(now > best, at - 1, end)
        best = np.maximum(best, now)
    return best, end


def _rows(words: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray, width: int, fill: int) -> np.ndarray:
    """``width`` words from each start, with ``fill`` where they are not within low to high."""
    at = start[:, None] + np.arange(width)
    inside = (at >= low[:, None]) & (at < high[:, None])
    return np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(fill))


def _leaks(index: ItemIndex, column: pa.Array, leak_from: float) -> Iterator[np.ndarray]:
    """Leaks in a column of texts: rows of text number, item number, score, first and last word."""
    lengths = np.diff(index.first)
    for at, _, words in word_blocks(column):
        hashes = words.hashes(plain=True)
        _, *found = zip(*_seed_runs(words, hashes), strict=True)
        runs, start, text = map(np.concatenate, found)
        run, seed = index.proposals(runs)
        if not len(run):
            continue
        row, item = text[run], index.items[seed]
        # Places of one item that lie within its length of each other share an alignment.
        part = (start[run] - words.first[row] - index.places[seed]) // lengths[item]
        row, item, part = np.unique(np.stack([row, item, part]), axis=1)
        order = np.argsort(lengths[item], kind="stable")
        row, item, part = row[order], item[order], part[order]
        found, to = [], 0
        while to < len(row):  # as many alignments at once as memory is set aside for
            a, to = to, to + 1
            while to < len(row) and (to - a) * 3 * lengths[item[to]] < ALIGN_CELLS:
                to = min(len(row), a + 2 * (to - a))
            r, i, n = row[a:to], item[a:to], lengths[item[a:to]]
            slack = n // 2 + 1
            begin = words.first[r] + part[a:to] * n - slack
            width = 2 * (n + slack)
            texts = _rows(hashes, begin, words.first[r], np.minimum(words.first[r + 1], begin + width), int(width.max()), 1)
            wanted = _rows(index.words, index.first[i], index.first[i], index.first[i + 1], int(n.max()), 0)
            score, end = align(wanted, texts)
            hit = np.flatnonzero(score >= leak_from * n)
            if len(hit):
                _, back = align(wanted[hit, ::-1], texts[hit, ::-1])
                head = begin[hit] - words.first[r[hit]]
                found.append(np.stack([r[hit] + at, i[hit], score[hit] / n[hit], head + texts.shape[1] - 1 - back, head + end[hit]]))
        if found:
            rows = np.concatenate(found, 1)
            rows = rows[:, np.lexsort((rows[3], -rows[2], rows[1], rows[0]))]
            yield rows[:, np.unique(rows[:2], axis=1, return_index=True)[1]]


def _item_blocks(benchmark: DataFrame, text_col: str, item_col: str) -> Iterator[tuple[ItemIndex, pa.Array]]:
    """The items in blocks of bounded size, with their ids."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where(F.length(F.trim("text")) > 0)
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / ITEM_BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        ids = rows.column("item_id").combine_chunks()
        yield ItemIndex(rows.column("text").to_pylist()), ids


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, leak_from: float = LEAK_FROM, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Find the benchmark items that documents contain, whole or edited.

    Words are compared without the case of A-Z and without ASCII punctuation at their end.  Returns
    a row for each document and item with a score of ``leak_from`` or more: ``doc_id``,
    ``item_id``, ``score`` (1 for a full copy), and ``first_word`` and ``last_word`` of the best
    place in the document, counted from 0.  Items and documents without words match nothing; a
    row that is repeated in ``docs`` or ``benchmark`` is matched each time.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    names = ["doc_id", "item_id", "score", "first_word", "last_word"]
    kinds = texts.dtypes[0][1], dict(benchmark.dtypes)[item_col]

    def search(index: ItemIndex, ids: pa.Array) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in _leaks(index, batch.column(1), leak_from):
                    doc, item, begin, end = (pa.array(rows[k].astype(np.int64)) for k in (0, 1, 3, 4))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(doc), ids.take(item), pa.array(rows[2]), begin, end], names)

        return texts.mapInArrow(run, f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, first_word long, last_word long")

    return reduce(DataFrame.union, (search(*block) for block in _item_blocks(benchmark, text_col, item_col)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, leak_from: float = LEAK_FROM, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``benchmark_leaks`` finds no item."""
    column = docs.columns.index(text_col)

    def keep(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for rows in _leaks(index, batch.column(column), leak_from):
                    clean[rows[0].astype(np.int64)] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(run, docs.schema)

    return reduce(keep, (index for index, _ in _item_blocks(benchmark, text_col, item_col)), docs)
