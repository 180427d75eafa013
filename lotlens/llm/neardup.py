"""Near-duplicate documents: MinHash with banding, signature verification and exact confirmation.

1. Each text becomes a set of hashed word shingles and many universal-hash minima of that set.
   Texts with equal sets form a class, and only the class's first document goes on.
2. Minima are cut into bands; documents that agree in a whole band are candidates.  Each bucket
   links its members to its smallest one only, and the components of these links are clusters:
   no possible pair lies across two clusters.
3. Within a cluster a search from document to document compares signatures first and full shingle
   sets next.  A found document leaves the unsearched rest, so no pair is compared twice and no
   pair list is made.  A cluster too large for one task is cut into blocks, and every two blocks
   meet in a task of their own.
4. Components of the confirmed links give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.components import connected_components
from lotlens.llm.words import mix, windows, word_blocks
from lotlens.sources.storage import cut_lineage

BAND_ROWS = 8
#: Share of pairs right at the similarity bound that may agree in no band; more similar ones agree far more often.
MISSED = 1e-4
VERIFY_MINIMA = 256
#: Shingle bytes of one block of a cluster; a task holds two blocks at most.
BLOCK_BYTES = 24 << 20

_SEED = np.random.default_rng(20240229)
_FACTORS = _SEED.integers(0, 1 << 32, 4096, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _SEED.integers(0, 1 << 32, 4096, dtype=np.uint32)


def band_count(similarity: float, rows: int = BAND_ROWS) -> int:
    """Bands needed so that a pair of this similarity agrees in one of them but for ``MISSED``."""
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-min(similarity**rows, 1 - 1e-9))))


def minima(sets: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """``count`` universal-hash minima of each non-empty set; set r is ``sets[first[r]:first[r + 1]]``."""
    keys = (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((count, len(first) - 1), np.uint32)
    for k in range(count):
        out[k] = np.minimum.reduceat(keys * _FACTORS[k] + _SHIFTS[k], first[:-1])
    return out.T


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of each text, block by block: first row, row after the last,
    hashes, and the number of hashes before each text."""
    for at, to, found in word_blocks(column):
        hashes, _, first = windows(found, found.hashes(lower=True), words, short=True)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[first[:-1][first[:-1] < len(hashes)]] = True
        yield at, to, hashes[new], np.concatenate(([0], np.cumsum(new)))[first]


def _sketches(words: int, bands: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "n_shingles", "digest1", "digest2", "bands"]
        for batch in batches:
            for at, to, sets, first in shingle_sets(batch.column(1), words):
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                sums = np.zeros((2, to - at), np.uint64)
                keys = np.zeros((to - at, bands), np.uint64)
                if len(full):
                    starts = np.append(first[full], len(sets))
                    sums[0, full] = np.add.reduceat(mix(sets), starts[:-1])
                    sums[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), starts[:-1])
                    rows = minima(sets, starts, bands * BAND_ROWS).reshape(len(full), bands, BAND_ROWS)
                    key = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.zeros((len(full), 1), np.uint64)
                    for k in range(BAND_ROWS):
                        key = mix(key + rows[:, :, k])
                    keys[full] = key
                flat = pa.array(keys.reshape(-1).view(np.int64))
                offsets = pa.array(np.arange(0, (to - at + 1) * bands, bands, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(counts.astype(np.int64)), *(pa.array(x.view(np.int64)) for x in sums), pa.ListArray.from_arrays(offsets, flat)], names
                )

    return sketch


def _full_sets(words: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, sets, first in shingle_sets(batch.column(batch.schema.get_field_index("text")), words):
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(first.astype(np.int64) * 8), pa.py_buffer(sets)]).cast(pa.binary())
                kept = [batch.column(k).slice(at, to - at) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*kept, column], ["cluster", "blocks", "doc", "shingles"])

    return sets_of


def _linker(similarity: float):
    """The components of one block pair, as links from each document to the one it was found by."""
    percent = round(similarity * 100)
    doubt = 5 * math.sqrt(similarity * (1 - similarity) / VERIFY_MINIMA)

    def link(table: pa.Table) -> pa.Table:
        docs = table.column("doc").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").combine_chunks()]
        sizes = np.array([len(x) for x in sets])
        signs = None
        if len(sets) > 8:
            signs = minima(np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes))), VERIFY_MINIMA).astype(np.uint16)
        rest, found = np.argsort(docs, kind="stable"), []
        while len(rest):
            queue, rest = [rest[0]], rest[1:]
            root = queue[0]
            while queue and len(rest):
                x = queue.pop()
                near = 100 * np.minimum(sizes[rest], sizes[x]) >= percent * np.maximum(sizes[rest], sizes[x])
                if signs is not None:
                    at = np.flatnonzero(near)
                    near[at] = (signs[rest[at]] == signs[x]).mean(1) >= similarity - doubt
                for k in np.flatnonzero(near):
                    a, b = (sets[x], sets[rest[k]]) if sizes[x] < sizes[rest[k]] else (sets[rest[k]], sets[x])
                    shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                    near[k] = 100 * shared >= percent * (len(a) + len(b) - shared)
                joined = rest[near]
                found += [(docs[y], docs[root]) for y in joined]
                queue += joined.tolist()
                rest = rest[~near]
        return pa.table({"u": pa.array([x for x, _ in found], pa.int64()), "v": pa.array([x for _, x in found], pa.int64())})

    return link


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have at least this Jaccard similarity, directly or
    through other documents.

    Words are runs without white space, with A-Z in lower case; a shingle is ``words`` successive
    words, or the whole text if it has fewer.  ``similarity`` counts in whole percents.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles`` (distinct), ``component_id`` (smallest id of the group)
    and ``kept`` (whether this document is that one).  A text without words, or null, belongs to
    nothing but itself.  A row without an id is kept, with a null ``component_id``.  Rows that
    share an id count as one document, with all their texts.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    schema = "doc long, n_shingles long, digest1 long, digest2 long, bands array<long>"
    sketches = cut_lineage(texts.mapInArrow(_sketches(words, band_count(similarity)), schema))
    same = ["digest1", "digest2", "n_shingles"]
    classes = cut_lineage(
        sketches.where("n_shingles > 0 and doc is not null").groupBy(*same).agg(F.min("doc").alias("head"), F.first("bands").alias("bands"))
    )

    members = classes.select("head", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("head").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    clusters = connected_components(members.join(buckets, "band").select(F.col("head").alias("u"), F.col("least").alias("v")))
    clusters = clusters.union(clusters.select("component", "component").distinct())

    sized = classes.select(F.col("head").alias("node"), "n_shingles").join(clusters, "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES).alias("blocks"))
    wanted = sized.join(blocks, "component").select(F.col("component").alias("cluster"), "blocks", F.col("node").alias("doc"))
    sets = wanted.join(texts, "doc").select("cluster", "blocks", "doc", "text")
    sets = sets.mapInArrow(_full_sets(words), "cluster long, blocks long, doc long, shingles binary")
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    sets = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sets = sets.select("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "doc", "shingles")
    links = sets.groupBy("cluster", "a", "b").applyInArrow(_linker(similarity), "u long, v long")
    groups = connected_components(links)

    heads = classes.select(*same, "head").join(groups.withColumnRenamed("node", "head"), "head", "left")
    heads = heads.select(*same, F.coalesce("component", "head").alias("component"))
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return sketches.drop("bands").join(heads, same, "left").select(
        F.col("doc").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc").isNull() | (component == F.col("doc"))).alias("kept"),
    )

