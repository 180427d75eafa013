"""Exact ranked search of documents for a set of query texts.

A score is the inner product of two sparse vectors over the queries' terms: a weight for each term of the query by its
rarity, and a value for each term of the document that grows with its occurrences and falls with the document's length.
All of it is integer arithmetic, so that ranks never depend on rounding.

A first pass over the documents keeps, of each, its length and its occurrences of query terms.  Each task then
searches its documents in blocks.  The vectors of a block form a ball tree: a node knows the centre of its documents and the
radius around it that holds them all, so no document below it can score more than the centre's product plus the
radius times the query's length.  A query visits the nodes with the highest bounds first, scores documents
at the leaves, and stops when no bound reaches its worst hit so far.  Bounds are rounded up by more than the error of
floating-point sums, so nothing is lost.  Hits pass on from block to block, which lets later blocks stop sooner.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotlens.llm.words import split_words, text_blocks
from lotlens.sources.storage import cut_lineage

#: Documents of one tree and of one leaf, at most.
TREE = 4096
LEAF = 128
#: Bytes of query text that one pass over the documents answers; more queries take more passes.
QUERY_BYTES = 8 << 20
#: Share added to every bound, far above the rounding of sums of a few thousand doubles.
SAFETY = 1e-9
_IN_TERM = np.zeros(256, bool)
_IN_TERM[128:] = True
for _low, _high in ((48, 58), (65, 91), (97, 123)):
    _IN_TERM[_low:_high] = True


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, row after the last, terms before each text and hashes of the terms, block by block.

    A term is a maximal run of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased."""
    for at, to, data, offsets in text_blocks(column):
        words = split_words(data, offsets, _IN_TERM[data])
        yield at, to, words.first, words.hashes(lower=True)


@dataclass
class Queries:
    """Query texts as counts of terms: ``terms`` are sorted hashes, and query q has its pairs in ``first[q]:first[q + 1]``."""

    ids: list
    terms: np.ndarray
    first: np.ndarray
    term: np.ndarray
    count: np.ndarray


def read_queries(ids: list, texts: list[str | None]) -> Queries:
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at, to, first, hashes in _terms(pa.array(texts, pa.string())):
        rows.append(np.repeat(np.arange(at, to), np.diff(first)))
        found.append(hashes)
    terms, term = np.unique(np.concatenate(found), return_inverse=True)
    pairs, count = np.unique(np.concatenate(rows) * max(len(terms), 1) + term, return_counts=True)
    row, term = np.divmod(pairs, max(len(terms), 1))
    return Queries(ids, terms, np.searchsorted(row, np.arange(len(ids) + 1)), term, count)


def term_counts(docs: DataFrame, terms: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Per document ``doc_id``, ``n`` (terms with repeats), and ``term`` and ``tf``: which of ``terms`` it has, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, first, hashes in _terms(batch.column(1)):
                place = np.searchsorted(terms, hashes)
                place[place == len(terms)] = 0
                known = np.flatnonzero(terms[place] == hashes) if len(terms) else np.zeros(0, np.int64)
                row = np.repeat(np.arange(to - at), np.diff(first))[known]
                pairs, tf = np.unique(row * max(len(terms), 1) + place[known], return_counts=True)
                row, term = np.divmod(pairs, max(len(terms), 1))
                offsets = pa.array(np.searchsorted(row, np.arange(to - at + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (term, tf)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), pa.array(np.diff(first)), *lists], ["doc_id", "n", "term", "tf"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.dtypes[0][1]}, n long, term array<int>, tf array<int>")


def term_weight(documents: int, having: int) -> int:
    """Weight of a term that ``having`` of the ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def term_values(tf: np.ndarray, n: np.ndarray, documents: int, words: int) -> np.ndarray:
    """Value of ``tf`` occurrences in a document of ``n`` terms, of ``words`` in all ``documents``."""
    length = 100 - 25 + 25 * n * documents // max(words, 1)
    return 1_000_000_000 * tf // (1000 * tf + 12 * length)


class BallTree:
    """A tree over sparse vectors given as (row, term, value), scaled by term for tight bounds."""

    def __init__(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int, scale: np.ndarray):
        self.term, self.value = term, value
        self.first = np.searchsorted(row, np.arange(rows + 1))
        self.scaled, self.scale = value * scale[term], scale
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        if rows:
            self._grow(np.arange(rows))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents' entries, and which document each belongs to."""
        size = self.first[docs + 1] - self.first[docs]
        return np.arange(size.sum()) + np.repeat(self.first[docs] - np.cumsum(size) + size, size), np.repeat(np.arange(len(docs)), size)

    def _vector(self, doc: int) -> np.ndarray:
        mine = slice(self.first[doc], self.first[doc + 1])
        return np.bincount(self.term[mine], self.scaled[mine], len(self.scale))

    def _grow(self, docs: np.ndarray) -> int:
        at, owner = self._entries(docs)
        term, scaled = self.term[at], self.scaled[at]
        centre = np.bincount(term, scaled, len(self.scale)) / len(docs)
        square = np.bincount(owner, scaled**2, len(docs))
        far = square - 2 * np.bincount(owner, scaled * centre[term], len(docs)) + centre @ centre
        size = square.max(initial=0.0) + centre @ centre
        node = len(self.radii)
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(far.max(), 0.0) + SAFETY * size))
        self.children.append(None)
        if len(docs) <= LEAF:
            self.leaves[node] = docs, owner, term, self.value[at]
            return node
        # Two documents far from each other share out the rest by distance; halves, where one would get hardly any.
        one = self._vector(docs[far.argmax()])
        other = self._vector(docs[(square - 2 * np.bincount(owner, scaled * one[term], len(docs))).argmax()])
        lean = np.bincount(owner, scaled * (one - other)[term], len(docs)) - (one @ one - other @ other) / 2
        order = np.argsort(lean, kind="stable")
        half = int((lean < 0).sum())
        if min(half, len(docs) - half) < len(docs) // 16:
            half = len(docs) // 2
        self.children[node] = self._grow(docs[order[:half]]), self._grow(docs[order[half:]])
        return node


def _block_search(tree: BallTree, doc_ids: np.ndarray, queries: Queries, weights: np.ndarray, hits: list[list], k: int) -> None:
    """Add the block's documents to each query's ``hits``, a heap of at most ``k`` of (score, -id order) with the worst first."""
    for q, heap in enumerate(hits):
        mine = slice(queries.first[q], queries.first[q + 1])
        term = queries.term[mine]
        weight = weights[term] * queries.count[mine]
        scaled = weight / tree.scale[term]
        length = math.sqrt(scaled @ scaled)
        bounds = (tree.centres[:, term] @ scaled + tree.radii * length) * (1 + SAFETY) + 1
        whole = np.zeros(len(tree.scale), np.int64)
        whole[term] = weight
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(heap) == k and -bound < heap[0][0]:
                break
            if tree.children[node]:
                for child in tree.children[node]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            docs, owner, terms, values = tree.leaves[node]
            scores = _sums(owner, whole[terms] * values, len(docs))
            least = heap[0][0] if len(heap) == k else 1
            for d in np.flatnonzero(scores >= max(least, 1)):
                hit = int(scores[d]), -int(doc_ids[docs[d]])
                if len(heap) < k:
                    heapq.heappush(heap, hit)
                elif hit > heap[0]:
                    heapq.heapreplace(heap, hit)


def _sums(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of 64-bit integers by owner; ``owner`` ascends."""
    total = np.concatenate(([0], np.cumsum(values)))
    edge = np.searchsorted(owner, np.arange(n + 1))
    return total[edge[1:]] - total[edge[:-1]]


def _search(counted: DataFrame, queries: Queries, weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """The best ``k`` documents of each task for every query."""
    scale = np.sqrt(np.maximum(weights, 1)).astype(float)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits: list[list] = [[] for _ in queries.ids]
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                part = batch.slice(at, TREE)
                term, tf = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
                size = np.diff(part.column(2).offsets.to_numpy())
                row = np.repeat(np.arange(len(size)), size)
                n = part.column(1).to_numpy()[row]
                tree = BallTree(row, term, term_values(tf, n, documents, words), len(size), scale)
                _block_search(tree, part.column(0).to_numpy(), queries, weights, hits, k)
        rows = [(q, -negative, score) for q, heap in enumerate(hits) for score, negative in heap]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each query, from all documents.

    Returns ``item_id``, ``rank`` (from 1, unique), ``doc_id`` and ``score``.  Equal scores rank by ascending id.  Documents
    that share no term with a query do not appear, so a query may have fewer than ``k`` or no rows; so do null and empty
    texts on both sides, and documents without an id.  Repeated documents or queries each count.  Other columns are not read.
    """
    docs = docs.where(F.col(id_col).isNotNull())
    out = None
    for ids, texts in _query_blocks(queries.select(query_id, query_text)):
        asked = read_queries(ids, texts)
        counted = cut_lineage(term_counts(docs, asked.terms, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long")))
        documents, words = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        having = np.zeros(len(asked.terms), np.int64)
        for row in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # a row for each query term
            having[row["term"]] = row["count"]
        weights = np.array([term_weight(documents, int(df)) for df in having], np.int64)
        found = _search(counted, asked, weights, documents, words, k)
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"query long, item_id {queries.select(query_id).dtypes[0][1]}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        part = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")  # bounded by QUERY_BYTES
        out = part if out is None else out.union(part)
    if out is None:
        return docs.sparkSession.createDataFrame([], f"item_id {queries.select(query_id).dtypes[0][1]}, rank int, doc_id long, score long")
    return out


def _query_blocks(queries: DataFrame) -> Iterator[tuple[list, list]]:
    """Ids and texts of successive queries, at most ``QUERY_BYTES`` of text at a time unless one text is longer."""
    ids, texts, size = [], [], 0
    for query, text in queries.toLocalIterator():
        length = len(text or "") + 16
        if ids and size + length > QUERY_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(query)
        texts.append(text)
        size += length
    if ids:
        yield ids, texts
