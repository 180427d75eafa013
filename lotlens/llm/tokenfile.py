"""Token ids of whole documents in binary files with direct access to any token.

Ids are stored as directly addressable codes.  The low byte of every id is on the first level; a
bitmap says which ids go on, and their next bytes are on the next level, and so on.  A directory
of ranks gives an id's place on the next level, so any token is read from a few bytes without decoding its neighbours.

A file row is a segment: the codes of some successive documents.  Segments lie in Parquet files, which
every store that Spark writes to can hold and which a task commits whole or not at all.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lotlens.llm.words import Words, sorted_distinct, split_words, text_blocks
from lotlens.sources.storage import storage_dir

#: Ids between two entries of a rank directory.
RANK_STEP = 512
#: Distinct units whose ids a task remembers, before it takes in those of one more block.
KNOWN_WORDS = 1_000_000
#: Units of letters that one call of the tokenizer encodes as a text.
JOINED = 500
_MAGIC = b"DAC1"
_LETTERS = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+")
_ALNUM, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_ALNUM[list((string.ascii_letters + string.digits).encode())] = True
_MARK[list(string.punctuation.encode())] = True


def pack(ids: np.ndarray) -> bytes:
    """Encode ids (unsigned, up to 32 bits).  Per level: its length, bytes, bitmap and ranks."""
    out, rest = [_MAGIC], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        ranks = np.concatenate(([0], np.cumsum(more)))[::RANK_STEP].astype("<u4")
        out += [struct.pack("<Q", len(rest)), rest.astype(np.uint8).tobytes(), np.packbits(more, bitorder="little").tobytes(), ranks.tobytes()]
        rest = rest[more] >> np.uint32(8)
        if not len(rest):
            return b"".join([*out, struct.pack("<Q", 0)])


def _levels(codes: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    at = len(_MAGIC)
    if codes[:at] != _MAGIC:
        raise ValueError("not a token segment")
    while n := struct.unpack_from("<Q", codes, at)[0]:
        sizes = n, -(-n // 8), 4 * (n // RANK_STEP + 1)
        starts = np.cumsum([at + 8, *sizes])
        yield (np.frombuffer(codes, np.uint8, n, starts[0]), np.frombuffer(codes, np.uint8, sizes[1], starts[1]), np.frombuffer(codes, "<u4", sizes[2] // 4, starts[2]))
        at = int(starts[3])


def unpack(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    out, at = None, None
    for level, (low, bits, _) in enumerate(_levels(codes)):
        if out is None:
            out, at = np.zeros(len(low), np.uint32), np.arange(len(low))
        out[at] |= low.astype(np.uint32) << np.uint32(8 * level)
        at = at[np.unpackbits(bits, count=len(low), bitorder="little").astype(bool)]
    return np.zeros(0, np.uint32) if out is None else out


def token_at(codes: bytes, place: int) -> int:
    """The id at one place of a segment, read without decoding others."""
    value = 0
    for level, (low, bits, ranks) in enumerate(_levels(codes)):
        value |= int(low[place]) << (8 * level)
        if not bits[place >> 3] >> (place & 7) & 1:
            return value
        start = place - place % RANK_STEP
        place = int(ranks[place // RANK_STEP]) + int(np.unpackbits(bits[start >> 3 : (place >> 3) + 1], bitorder="little")[: place - start].sum())
    return value


class WordIds:
    """Ids of words under a tokenizer that never joins words across white space.

    The tokenizer runs once for each distinct unit of a task's texts, and many units at a time.  A unit is a word, or a part of it where the
    tokenizer always parts letters and digits from other ASCII characters.  Frequent units stay known when the store is full.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        normal = self.tokenizer.normalizer
        self.lower = normal is not None and normal.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.parts = self._parts_symbols()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a run of letters
        if suffix and self.parts:
            self.ends[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.place: dict[int, int] = {}
        self.keys, self.used = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.bounds, self.flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _parts_symbols(self) -> bool:
        """Whether the tokenizer splits words wherever an ASCII letter or digit meets another ASCII character.

        An apostrophe may stay with the letters after it."""
        if self.tokenizer.pre_tokenizer is None:
            return False
        for mark in string.punctuation:
            edges = {edge for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(f"ab{mark}cd{mark}5{mark}{mark}e") for edge in span}
            if not {2, 5, 6, 7} <= edges or mark != "'" and not {3, 6, 9} <= edges:
                return False
        return True

    def units(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """The units of a block of texts."""
        words = split_words(data, offsets)
        # Special strings such as <|end|> must stay whole.
        if not self.parts or len(data) < 2 or ((data[:-1] == 60) & (data[1:] == 124)).any():
            return words
        letter = _ALNUM[data]
        latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # U+00C0 to U+00FF but for two signs
        letter[:-1] |= latin
        letter[1:] |= latin
        mark = _MARK[data]
        cuts = np.flatnonzero(letter[:-1] & mark[1:] | mark[:-1] & letter[1:] & (data[:-1] != 39)) + 1
        start, end = sorted_distinct(words.start, cuts), sorted_distinct(words.end, cuts)
        return Words(data, start, end, np.searchsorted(start, offsets), offsets)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some units, one after the other, and their number for each."""
        plain = [k for k, text in enumerate(texts) if _LETTERS.fullmatch(text)] if self.ends.any() else []
        found: list[np.ndarray | None] = [None] * len(texts)
        groups = [plain[k : k + JOINED] for k in range(0, len(plain), JOINED)]
        joined = self.tokenizer.encode_batch_fast([" ".join(texts[k] for k in group) for group in groups], add_special_tokens=False)
        for group, made in zip(groups, joined, strict=True):
            ids = np.array(made.ids, np.uint32)
            last = np.flatnonzero(self.ends[ids]) + 1
            if len(last) == len(group) and last[-1] == len(ids):  # else encode them one by one
                for k, a, b in zip(group, [0, *last[:-1].tolist()], last.tolist(), strict=True):
                    found[k] = ids[a:b]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for k, made in zip(rest, self.tokenizer.encode_batch_fast([texts[k] for k in rest], add_special_tokens=False), strict=True):
            found[k] = np.array(made.ids, np.uint32)
        return np.concatenate([*found, np.zeros(0, np.uint32)]), np.fromiter(map(len, found), np.int64, len(found))

    def _forget_rare(self) -> None:
        """Keep the units that were used more often than half of them."""
        keep = np.flatnonzero(self.used > np.median(self.used))
        size = np.diff(self.bounds)[keep]
        ends = np.cumsum(size)
        self.flat = self.flat[np.arange(size.sum()) + np.repeat(self.bounds[keep] - ends + size, size)]
        self.bounds, self.keys, self.used = np.concatenate(([0], ends)), self.keys[keep], np.zeros(len(keep), np.int64)
        self.place = dict(zip(self.keys.tolist(), range(len(keep)), strict=True))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units in order, and the number of ids of each."""
        distinct, first, which, times = np.unique(words.hashes(lower=self.lower), return_index=True, return_inverse=True, return_counts=True)
        if len(self.place) > KNOWN_WORDS:
            self._forget_rare()
        place = np.fromiter((self.place.get(key, -1) for key in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)
            ids, sizes = self._encode([data[a:b].decode("utf-8", "replace") for a, b in spans])
            place[new] = len(self.keys) + np.arange(len(new))
            self.place.update(zip(distinct[new].tolist(), place[new].tolist(), strict=True))
            self.keys, self.used = np.concatenate((self.keys, distinct[new])), np.concatenate((self.used, np.zeros(len(new), np.int64)))
            self.bounds, self.flat = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(sizes))), np.concatenate((self.flat, ids))
        self.used[place] += times
        place = place[which]
        start, sizes = self.bounds[place], self.bounds[place + 1] - self.bounds[place]
        ends = np.cumsum(sizes)
        return self.flat[np.arange(sizes.sum()) + np.repeat(start - ends + sizes, sizes)], sizes


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """One encoder for all tasks of a Python worker, so that they share what is encoded."""
    return WordIds(path)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, in ascending order of id, and write the segments under ``path``.

    Each document ends with ``end_id``; a text without words, or null, has that id only.  Rows
    without an id come first, rows that share an id in order of a hash of their texts.
    ``tokenizer`` is a file of the tokenizers library that every task can read.  ``path`` must not exist.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = _word_ids(tokenizer)
            for at, to, data, offsets in text_blocks(batch.column(1)):
                words = ids.units(data, offsets)
                tokens, times = ids.encode(words)
                ends = np.concatenate(([0], np.cumsum(times)))[words.first[1:]]
                tokens = np.insert(tokens, ends, end_id)
                lengths = np.diff(ends, prepend=0) + 1
                row = [[part], [before], [batch.column(0).slice(at, to - at).to_pylist()], [lengths.tolist()], [pack(tokens)]]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, kinds, strict=True)], names)
                before += len(tokens)

    names = ["part", "start", "doc_ids", "lengths", "codes"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    texts = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    texts.mapInArrow(encode, "part long, start long, doc_ids array<long>, lengths array<long>, codes binary").write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read segments back: per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, doc_ids, lengths, codes in zip(*(batch.column(k) for k in range(5)), strict=True):
                lengths = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                data = memoryview(unpack(codes.as_py()).astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                columns = [pa.array([part.as_py()] * len(ends), pa.int64()), doc_ids.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "place", "n_tokens", "ids_crc32"])

    segments = spark.read.parquet(path)
    parts = segments.select("part", F.expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(W.partitionBy(F.lit(0)).orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    parts = F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")))  # a row for each written partition
    rows = segments.select("part", "start", "doc_ids", "lengths", "codes").mapInArrow(decode, "part long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return rows.join(parts, "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def token_file_path(spark: SparkSession) -> str:
    """A new folder for token files in the session's storage."""
    return f"{storage_dir(spark)}/tokens/{uuid.uuid4().hex}"
