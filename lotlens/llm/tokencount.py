"""Exact token counts of every prefix of a text under a byte-level BPE vocabulary.

Within a piece that the vocabulary's split pattern cuts out, counts come from dynamic programming over
prefixes: a prefix ends in the one token that may follow the last token of what is before it, and
so has one token more.  Two tokens may follow each other if no merge joins them across their border first.
The counts are stored as one signed byte per text byte, the change that this byte makes.  Sums of them say how
many tokens a truncated text has, or where a text must end to fit a budget, without encoding it again.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import Words, sorted_distinct, split_words, text_blocks

#: Distinct words with their white space, and pairs of tokens, that a task remembers.
KNOWN_UNITS = 1_500_000
KNOWN_PAIRS = 1_000_000
#: White space as the vocabulary's split pattern has it.
_S = r"\t-\r \x85\xa0  -     　"
_STRETCH = regex.compile(rf"([{_S}]*)([^{_S}]*)")
_PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+")


class PrefixCounter:
    """Prefix counts under the vocabulary in a file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        # Byte-level files write each byte as a printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        merges = [x.split(" ") if isinstance(x, str) else x for x in file["model"]["merges"]]
        pairs = [tuple(bytes(byte[c] for c in part) for part in pair) for pair in merges]
        self.rank = {a + b: k for k, (a, b) in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in pairs}
        self.longest = max(map(len, self.rank), default=1)
        self.special = [x["content"] for x in file["added_tokens"]]
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.latest: tuple[bytes, list[bytes], list[int]] = b"", [b""], [0]

    def _growth(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The tokens that touch one side of ``token`` while it is merged, from its byte there up
        to itself, each with the rank of the merge that ends it."""
        steps, rank = [], math.inf
        while True:
            steps.append((token, rank))
            if len(token) == 1:
                return steps[::-1]
            rank, token = self.rank[token], self.parts[token][side]

    def _may_follow(self, a: bytes, b: bytes) -> bool:
        """Whether merging leaves ``a`` and ``b`` apart.  At every time two tokens touch at the
        border; they join if that merge ranks before the ones that would make either grow.  Of
        equal merges the left one goes first."""
        left, right = self._growth(a, 1), self._growth(b, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            both = self.rank.get(x + y)
            if both is not None and self.parts[x + y] == (x, y) and both < x_ends and both <= y_ends:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def piece(self, data: bytes) -> list[int]:
        """Tokens of the first 1, 2, ... bytes of a piece.  What it shares with the piece before it
        is not computed again, which sorted words make much of."""
        before, last, counts = self.latest
        same = next((k for k, (a, b) in enumerate(zip(before, data, strict=False)) if a != b), min(len(before), len(data)))
        last, counts, follows, rank = last[: same + 1], counts[: same + 1], self.follows, self.rank
        for end in range(same + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in rank or end - start == 1:
                    if start:
                        key = last[start], token
                        fits = follows.get(key)
                        if fits is None:
                            fits = follows[key] = self._may_follow(*key)
                        if not fits:
                            continue
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        self.latest = data, last, counts
        if len(follows) > KNOWN_PAIRS:
            follows.clear()
        return counts[1:]

    def _ordinary(self, text: str) -> list[int]:
        counts, before = [], 0
        for space, word in (m.groups() for m in _STRETCH.finditer(text)):
            if space:
                run = self.piece(space.encode())
                counts += [before + n for n in run]  # a prefix that ends here ends in one run
                if not word:
                    continue
                head = space[:-1].encode()  # but the run's last character stays with the word or alone
                before += run[len(head) - 1] if head else 0
                if space[-1] != " ":
                    before += self.piece(space[-1].encode())[-1]
            lead = space[-1:] == " "
            for k, m in enumerate(_PIECE.finditer(" " * lead + word)):
                own = self.piece(m[0].encode())
                if len(m[0]) == 3 and m[0] in ("'re", "'ve", "'ll"):
                    own[1] = 2  # such an ending is one piece only when it is complete
                counts += [before + n for n in (own[1:] if lead and not k else own)]
                before += own[-1]
        return counts

    def counts(self, text: str) -> list[int]:
        """Tokens of the first 1, 2, ... bytes of a text, exact where a character ends."""
        parts = self.split_special.split(text) if self.split_special else [text]
        out, before = [], 0
        for ordinary, special in zip(parts[::2], [*parts[1::2], ""], strict=True):
            out += [before + n for n in self._ordinary(ordinary + special)]
            if special:  # special strings count as one token once they are complete
                before += (self._ordinary(ordinary) or [0])[-1] + 1
                out[-1] = before
        return out


class TextCounter:
    """Prefix counts of many texts; each distinct word, with the white space before it, is counted once."""

    def __init__(self, path: str):
        self.counter = PrefixCounter(path)
        self.known: dict[int, bytes] = {}
        self.open_ended: set[int] = set()  # units that end in white space beyond ASCII

    def _changes(self, data: bytes) -> bytes:
        text = data.decode("utf-8", "replace")
        if text[:1] == " " and text[1:].isalpha():  # most units are one piece
            counts = self.counter.piece(data)
        else:
            counts = self.counter.counts(text)
            if len(counts) != len(data):
                raise ValueError("text is not valid UTF-8")
        return bytes([(n - before) & 255 for before, n in zip([0, *counts], counts, strict=False)])

    def changes(self, words: Words) -> np.ndarray:
        """For every byte of a block, what it adds to its text's token count."""
        # A unit is a word with all white space before it; white space at a text's end is a unit too.
        ends = sorted_distinct(words.end, words.text_start[1:][np.diff(words.text_start) > 0])
        starts = sorted_distinct(ends[:-1], words.text_start[:-1][np.diff(words.text_start) > 0])
        units = Words(words.data, starts, ends, np.searchsorted(starts, words.text_start), words.text_start)
        distinct, first, which = np.unique(units.hashes(), return_index=True, return_inverse=True)
        keys, data = distinct.tolist(), words.data.tobytes()
        if len(self.known) + len(keys) > KNOWN_UNITS:
            self.known, self.open_ended = {}, set()
        spans = zip(keys, starts[first].tolist(), ends[first].tolist(), strict=True)
        for unit, key in sorted((data[a:b], key) for key, a, b in spans if key not in self.known):
            self.known[key] = self._changes(unit)
            if unit[-1] > 127 and unit[-4:].decode("utf-8", "ignore")[-1:].isspace():
                self.open_ended.add(key)
        found = [self.known[key] for key in keys]
        flat, size = np.frombuffer(b"".join(found), np.int8), np.fromiter(map(len, found), np.int64, len(found))
        at = (np.cumsum(size) - size)[which] - starts
        out = flat[np.arange(len(words.data)) + np.repeat(at, ends - starts)]
        # White space beyond ASCII at a word's end may join the next word's: such texts are counted whole.
        joined = starts[np.isin(which, [k for k, key in enumerate(keys) if key in self.open_ended])] if self.open_ended else starts[:0]
        for row in np.unique(np.searchsorted(words.text_start, joined, "right") - 1):
            a, b = words.text_start[row : row + 2]
            out[a:b] = np.frombuffer(self._changes(data[a:b]), np.int8)
        return out


@lru_cache(maxsize=1)
def _counter(path: str) -> TextCounter:
    """One counter for all tasks of a Python worker, so that they share what is counted."""
    return TextCounter(path)


def tokens_in_prefix(changes: bytes, n_bytes: int) -> int:
    """Tokens of a text's first ``n_bytes`` bytes, which must end with a character."""
    return int(np.frombuffer(changes, np.int8, min(n_bytes, len(changes))).sum(dtype=np.int64))


def prefix_within(changes: bytes, budget: int) -> int:
    """Bytes of the longest prefix from which no earlier end is over ``budget`` tokens."""
    over = np.flatnonzero(np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64) > budget)
    return int(over[0]) if len(over) else len(changes)


def token_counts(docs: DataFrame, vocabulary: str, limit: int, keep_changes: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    Returns per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more
    than ``limit`` tokens) and ``fitting_bytes`` (see ``prefix_within``); with ``keep_changes`` also
    ``changes``, from which ``tokens_in_prefix`` and ``prefix_within`` answer any later question.
    Special strings in a text count as the library counts them by default.  A null text counts as
    empty.  ``vocabulary`` is a file that every task can read.  Other columns of ``docs`` are not read.
    """
    names = ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_bytes", *["changes"] * keep_changes]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter = _counter(vocabulary)
            for at, to, data, offsets in text_blocks(batch.column(1)):
                changes = counter.changes(split_words(data, offsets))
                total = np.concatenate(([0], np.cumsum(changes, dtype=np.int64)))
                n_tokens = total[offsets[1:]] - total[offsets[:-1]]
                fitting = np.diff(offsets)
                for row in np.flatnonzero(n_tokens > limit):
                    fitting[row] = prefix_within(changes[offsets[row] : offsets[row + 1]].tobytes(), limit)
                columns = [np.diff(offsets), n_tokens, n_tokens > limit, fitting]
                arrays = [batch.column(0).slice(at, to - at), *map(pa.array, columns)]
                if keep_changes:
                    arrays.append(pa.array([changes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary()))
                yield pa.RecordBatch.from_arrays(arrays, names)

    kind = dict(docs.dtypes)[id_col]
    schema = f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean, fitting_bytes long" + ", changes binary" * keep_changes
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(count, schema)
