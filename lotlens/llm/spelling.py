"""Groups of spelling variants: words one edit apart, and the usual form of each.

Two words are near if they differ by exactly one inserted, deleted or replaced character.  An index of
variable-length grams finds them.  A word, with marks for its beginning and end, has one gram at each place: the
shortest one that is not frequent, or the longest allowed.  Which grams are frequent stands in a dictionary that
keeps only grams above a share of all gram places, so its size is bounded at every size of the vocabulary.

A gram depends on its own characters alone, so an edit affects only the grams that it touches.  Of two
grams that do not overlap, one edit can touch only one: the left one then keeps its distance from the
word's beginning, or the right one its distance from the end.  Each word therefore looks up the two such
grams with the shortest lists, at the places and word lengths where a near word can have them.  An exact
comparison of the two words follows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import split_words, text_blocks
from lotlens.sources.storage import cut_lineage

SHORTEST_GRAM = 2
LONGEST_GRAM = 5
#: A gram is frequent if it has more than one of so many gram places; at most so many grams of a length are.
SHARES = 1 << 16
_BEGIN, _END = "\x01", "\x02"


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 texts are in A-Z, a-z or U+00C0 to U+00FF."""
    low = data | 32
    inner = (low >= 97) & (low <= 122) & (data < 128) | (data == 0xC3)
    inner[1:] |= data[:-1] == 0xC3
    return inner


def words_of_documents(docs: DataFrame, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The words of every whole text with the number of times each occurs in it.

    A word is a maximal run of Latin letters (A-Z, a-z, U+00C0 to U+00FF); only A-Z are lower-cased.  Returns
    ``doc_id``, ``word`` and ``n``, for words of at least ``min_length`` characters.  A null text has no words.
    Other columns of ``docs`` are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, data, offsets in text_blocks(batch.column(1)):
                words = split_words(data, offsets, _letters(data))
                rows, hashes = words.rows(), words.hashes(lower=True)
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                new = np.ones(len(order), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                first = np.flatnonzero(new)
                n = np.diff(np.append(first, len(order)))
                start, end = words.start[order[first]], words.end[order[first]]
                upper = (data >= 65) & (data <= 90)
                low = data + np.uint8(32) * upper
                starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                long = starts[end] - starts[start] >= min_length
                start, end, n, rows = start[long], end[long], n[long], rows[first][long]
                size = end - start
                ends = np.cumsum(size)
                flat = low[np.arange(size.sum()) + np.repeat(start - ends + size, size)]
                text = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(np.concatenate(([0], ends)).astype(np.int64)), pa.py_buffer(flat.tobytes()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at + rows)), text.cast(pa.string()), pa.array(n)], ["doc_id", "word", "n"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.dtypes[0][1]}, word string, n long")


def frequent_grams(words: DataFrame, longest: int = LONGEST_GRAM) -> dict[str, int]:
    """Grams of distinct ``words`` that have more than one of ``SHARES`` gram places, with their number.

    At most ``SHARES`` grams of each length can have so many, whatever the vocabulary's size."""
    marked = words.select(F.concat(F.lit(_BEGIN), "word", F.lit(_END)).alias("w"))
    sized = marked.select("w", F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.lit(longest))).alias("q")).where("length(w) >= q")
    grams = sized.selectExpr("explode(transform(sequence(1, length(w) - q + 1), i -> substring(w, i, q))) AS gram")
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    found = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * SHARES > places)
    return {row.gram: row.n for row in found.collect()}


def grams_of(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int, str]]:
    """Beginning, end and text of a marked word's gram at each place but the last."""
    size, out = len(word), []
    for i in range(size - 1):
        end, gram = i + SHORTEST_GRAM, word[i : i + SHORTEST_GRAM]
        while gram in frequent and end < size and end - i < longest:
            end += 1
            gram = word[i:end]
        out.append((i, end, gram))
    return out


def rarest_apart(grams: list[tuple[int, int, str]], frequent: dict[str, int]) -> tuple[tuple[int, int, str], tuple[int, int, str]]:
    """The two grams that do not overlap and have the fewest words together, as far as the dictionary tells."""
    best_until: list[tuple[int, tuple | None]] = [(1 << 62, None)] * (grams[-1][1] + 1)  # by end
    counts = [frequent.get(gram, 0) for _, _, gram in grams]
    for n, gram in zip(counts, grams, strict=True):
        if n < best_until[gram[1]][0]:
            best_until[gram[1]] = n, gram
    best, pair, at, left = 1 << 62, None, 0, (1 << 62, None)
    for n, gram in zip(counts, grams, strict=True):
        while at <= gram[0]:
            left = min(left, best_until[at], key=lambda x: x[0])
            at += 1
        if left[0] + n < best:
            best, pair = left[0] + n, (left[1], gram)
    return pair


def _index(words: DataFrame, frequent: dict[str, int], longest: int) -> DataFrame:
    """Per word: ``postings``, keys that it is listed under, and ``lookups``, keys under which all its near words are.

    A key stands for a gram, its place and the word's length.  Keys may coincide, which only costs a comparison."""

    def key(gram: str, place: int, size: int) -> int:
        return zlib.crc32(gram.encode()) << 20 | (place & 1023) << 10 | size & 1023

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings, lookups = [], []
            for word in batch.column(0).to_pylist():
                marked = f"{_BEGIN}{word}{_END}"
                size, grams = len(marked), grams_of(marked, frequent, longest)
                postings.append([key(gram, i, size) for i, _, gram in grams])
                (i, _, left), (j, _, right) = rarest_apart(grams, frequent)
                # An edit behind the left gram leaves its place; one before the right gram moves it with the word's end.
                lookups.append(list({k for d in (-1, 0, 1) for k in (key(left, i, size + d), key(right, j + d, size + d))}))
            columns = [*batch.columns, pa.array(postings, pa.list_(pa.int64())), pa.array(lookups, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "postings", "lookups"])

    return words.select("word", "n").mapInArrow(index, "word string, n long, postings array<long>, lookups array<long>")


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``words`` (``word``, ``n``) that are one edit apart, with ``n_a`` and ``n_b``.

    Every word has at least ``min_length`` characters, and that is 2 or more."""
    longest = min(LONGEST_GRAM, min_length)  # so that every word has two grams that do not overlap
    index = cut_lineage(_index(words, frequent_grams(words, longest), longest))
    asking = index.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode("lookups").alias("key"))
    listed = index.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode("postings").alias("key"))
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return asking.join(listed, "key").where(near).select("a", "b", "n_a", "n_b").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.  Each round doubles the steps."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The usual form of every word.

    ``occurrences`` has ``word`` and ``n``, in any number of rows for a word; null words and counts are left out.
    Words of fewer than ``min_length`` characters (2 or more) or ``min_count`` occurrences are left out too.
    Returns per word: ``n``; ``n_near``, the number of words one edit apart; ``form``, the most frequent of them (ties: the
    first in code-point order) if it occurs at least ``ratio`` times as often, else null; ``form_n``, its occurrences; and
    ``root``, the last word on following forms, which is the word itself without a form.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("min_length and ratio must be 2 or more")
    counted = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
    words = cut_lineage(counted.where(F.col("n") >= min_count))
    pairs = cut_lineage(near_words(words, min_length))
    sided = pairs.select(F.col("a").alias("word"), F.col("n_b").alias("near_n"), F.col("b").alias("near")).union(pairs.select("b", "n_a", "a"))
    best = sided.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    joined = words.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    joined = cut_lineage(joined)
    roots = _last_forms(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
