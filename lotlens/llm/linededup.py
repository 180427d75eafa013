"""Removing passages of several lines that repeat across a corpus.

Spans of lines are hashed, and spans of equal hash are candidates.  They are chosen by the lines in them, so a passage gives
the same spans wherever it stands:

* chunks, cut where a rolling hash over the last lines has a local minimum, and around every long line;
* from and up to every line, the shortest run of lines with the words of a passage, which together cover a passage to its ends;
* links of a few lines, by which a shorter passage that holds a repeated chunk is followed to its ends.

All lines are cut alike whether blank ones part them or not.  A span counts as repeated only if its bytes equal those of its first
occurrence, which stays.  Repeated chunks in a row are removed together if they are long enough to be a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.words import Words, mix, split_words, text_blocks
from lotlens.sources.storage import cut_lineage

#: Lines in the rolling hash, and the fewest lines of a chunk that is a passage by itself.  Blank lines do not count.
ROLL = 2
#: Bytes from which a line is a chunk of its own.
LONG_LINE = 64
#: Words from which repeated lines in a row are a passage, even if each chunk is a single line.
PASSAGE_WORDS = 50


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Spans of lines of a block of texts (without the last line's break), and the number of lines of each
    chunk: ``ROLL`` for a run with the words of a passage, 0 for a link."""
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    start = start[start < len(data)]
    row = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, start)], offsets[row + 1])
    words = split_words(data, offsets).start
    before, after = np.searchsorted(words, start), np.searchsorted(words, end)
    start, end, row, before, after = (x[after > before] for x in (start, end, row, before, after))
    n = len(start)
    lines = Words(data, start, end, np.searchsorted(start, offsets), offsets)
    if not n:
        return lines, start
    hashes = lines.hashes()
    rolled = hashes.copy()
    for k in range(1, ROLL):
        rolled[k:] += mix(hashes[:-k] + np.uint64(k))
    # Among short lines a cut is where the rolling hash is least among neighbours.
    cut = np.zeros(n, bool)
    cut[1:-1] = (rolled[1:-1] < rolled[:-2]) & (rolled[1:-1] < rolled[2:]) & (row[:-2] == row[2:])
    long = end - start >= LONG_LINE
    cut |= long
    cut[:-1] |= long[1:]
    cut[lines.first[1:][np.diff(lines.first) > 0] - 1] = True
    chunk_last = np.flatnonzero(cut)
    chunk_first = np.concatenate(([0], chunk_last[:-1] + 1))

    # Long lines are chunks wherever they stand, so only spans with a short line are needed besides.
    every = np.arange(n)
    run_last = np.searchsorted(after, before + PASSAGE_WORDS)
    run_first = np.searchsorted(before, after - PASSAGE_WORDS, "right") - 1
    first = np.concatenate((every, run_first, every))
    last = np.concatenate((run_last, every, every + ROLL))
    size = np.repeat([ROLL, ROLL, 0], n)
    there = (first >= 0) & (last < n)
    first, last, size = first[there], last[there], size[there]
    short = np.concatenate(([0], np.cumsum(~long)))
    there = (row[first] == row[last]) & (short[last + 1] > short[first])
    first, last, size = (
        np.concatenate(x) for x in ((first[there], chunk_first), (last[there], chunk_last), (size[there], chunk_last - chunk_first + 1))
    )
    order = np.lexsort((-size, last, first))  # of equal spans, the one that says most
    first, last, size = first[order], last[order], size[order]
    new = np.append(True, (np.diff(first) != 0) | (np.diff(last) != 0))
    first, last, size = first[new], last[new], size[new]
    return Words(data, start[first], end[last], np.searchsorted(start[first], offsets), offsets), size


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, _, data, offsets in text_blocks(batch.column(2)):
            spans, size = line_spans(data, offsets)
            row = spans.rows()
            ids = [batch.column(k).take(pa.array(row + at)) for k in (0, 1)]
            columns = [spans.start - offsets[row], spans.end - spans.start, size, spans.hashes().view(np.int64)]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], ["doc", "key", "start", "size", "lines", "hash"])


def _passages(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of the passages that repeated spans (start, size, lines) of a text make up."""
    runs: list[list[int]] = []  # start, end and most lines of a chunk; only white space parts the chunks of a run
    for start, size, lines in sorted(spans):
        if lines and runs and not data[runs[-1][1] : start].strip():
            runs[-1][1:] = max(runs[-1][1], start + size), max(runs[-1][2], lines)
        elif lines:
            runs.append([start, start + size, lines])
    whole = [(start, end, True) for start, end, lines in runs if lines >= ROLL or len(data[start:end].split()) >= PASSAGE_WORDS]
    if not whole:
        return []
    # A link joins what it shares all but one of its lines with.
    joined: list[list[int]] = []
    for start, end, is_whole in sorted([*whole, *((start, start + size, False) for start, size, lines in spans if not lines)]):
        if joined and (end <= joined[-1][1] or data[start : joined[-1][1]].strip().count(b"\n") >= ROLL - 1):
            joined[-1][1:] = max(joined[-1][1], end), joined[-1][2] or is_whole
        else:
            joined.append([start, end, is_whole])
    return [(start, end) for start, end, is_whole in joined if is_whole]


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the passages that their repeated spans make up, and the number of lines they had."""
    for batch in batches:
        texts, n_lines, removed = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data, at, parts, gone = (text.as_py() or "").encode(), 0, [], 0
            for start, end in _passages(data, [(s["start"], s["size"], s["lines"]) for s in spans.as_py() or []]):
                start = max(start, at)
                if start < end:
                    parts.append(data[at:start])
                    at = min(len(data), end + 1)  # with its line break
                    gone += data.count(b"\n", start, end) + 1
            texts.append(b"".join([*parts, data[at:]]).decode())
            n_lines.append(data.count(b"\n") + bool(data) - data.endswith(b"\n"))
            removed.append(gone)
        columns = [pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "text", "n_lines", "n_removed_lines"])


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every passage that occurred before, in documents of smaller id or earlier in the same one.

    A passage is a run of repeated lines with ``PASSAGE_WORDS`` words, or with a repeated chunk of ``ROLL`` lines; a single
    short line that repeats stays, also between blank lines.

    Returns per row of ``docs``: ``doc_id``, ``text`` (what remains; null gives an empty text), ``n_lines`` (before) and
    ``n_removed_lines``.  Rows that repeat an id and text share their chunks, so all of them keep a first occurrence.
    Rows without an id come before all others.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    kind = rows.dtypes[0][1]
    found = rows.mapInArrow(_find, f"doc {kind}, key long, start long, size long, lines long, hash long").distinct()
    found = cut_lineage(found)
    place = F.struct(F.col("doc"), F.col("key"), F.col("start"))
    first = found.groupBy("hash", "size").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = found.join(first.drop("n"), ["hash", "size"]).where(~place.eqNullSafe(F.col("first")))

    # A span that overlaps its own first occurrence repeats only what follows that.
    same = F.struct("doc", "key").eqNullSafe(F.struct("first.doc", "first.key"))
    begin = F.when(same, F.greatest("start", F.col("first.start") + F.col("size") + 1)).otherwise(F.col("start"))
    origin = F.struct(F.col("first.doc").alias("doc"), F.col("first.key").alias("key"))
    moved = F.col("start") - F.col("first.start")
    repeats = repeats.select("key", origin.alias("origin"), moved.alias("moved"), "lines", begin.alias("start"), (F.col("start") + F.col("size")).alias("end"))
    # Spans that continue each other in both texts are compared as one, so no byte is compared once per span.
    along = Window.partitionBy("key", "origin", "moved").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    repeats = repeats.where("start < end").withColumn("parted", F.coalesce(F.col("start") > reached + 1, F.lit(False)).cast("int"))
    repeats = repeats.withColumn("part", F.sum("parted").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    repeats = repeats.groupBy("key", "origin", "moved", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("lines").alias("lines"))

    # The comparison and the result join texts by the same key, so texts are shuffled once.
    first = F.struct("origin.doc", "origin.key", (F.col("start") - F.col("moved")).alias("start"))
    repeats = repeats.select("key", "start", (F.col("end") - F.col("start")).alias("size"), "lines", first.alias("first"))
    both = F.array(F.struct("key", "start", "size", "lines", "first"), F.struct("first.key", "first.start", "size", F.lit(0).cast("long").alias("lines"), "first"))
    spans = repeats.select(F.explode(both).alias("s")).groupBy("s.key").agg(F.collect_set(F.struct("s.start", "s.size", "s.lines", "s.first")).alias("spans"))
    texts = rows.join(spans, "key").select("doc", "key", F.col("text").cast("binary").alias("data"), F.explode("spans").alias("s"))
    parts = texts.select("doc", "key", "s.*", F.expr("substring(data, int(s.start) + 1, int(s.size))").alias("part"))
    parts = parts.withColumn("from_key", F.col("first.key")).withColumn("from_start", F.col("first.start"))
    is_first = F.struct("doc", "key", "start").eqNullSafe(F.col("first"))
    pair = ["from_key", "from_start", "size"]
    originals = parts.where(is_first).select(*pair, F.col("part").alias("original")).dropDuplicates(pair)
    equal = parts.where(~is_first).join(originals, pair).where("part = original")

    gone = equal.groupBy("key").agg(F.collect_set(F.struct("start", "size", "lines")).alias("spans"))
    return rows.join(gone, "key", "left").select("doc", "text", "spans").mapInArrow(
        _cut_out, f"doc_id {kind}, text string, n_lines long, n_removed_lines long"
    )
