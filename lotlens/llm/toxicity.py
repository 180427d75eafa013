"""Toxicity scores from a bidirectional gated recurrent network over words and their characters.

A text is read in overlapping windows of words.  Each word enters as a few numbers: how much more
often the word itself, and its character n-grams, stand in toxic texts than in others.  Two gated recurrent layers run over
a window in opposite directions, attention pools their states, and the window's
score follows.  A document scores as its worst window.

The network is small and is trained in numpy on a bounded sample of labelled documents.
Scoring covers every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import Words, word_blocks

#: Labelled documents of each kind that the network learns from, at most.
SAMPLE = 2500
WINDOW = 32
STEP = 16
HIDDEN = 8
BITS = 17
GRAM = 4
EPOCHS = 30
#: One of so many clean texts sets the cut; a wrongly flagged share costs so much more than a missed one.
KEPT_BACK = 4
FALSE_ALARM = 10
BATCH = 256
_BLOCK = 1 << 18


def _grams(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of some words, and the number of n-grams before each word.

    An n-gram at a word's start has a bucket of its own; a shorter word is one n-gram."""
    start, end = words.start[which], words.end[which]
    counts = np.maximum(end - start - GRAM + 1, 1)
    first = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(first[-1]) + np.repeat(start - first[:-1], counts)
    code, last = np.zeros(len(at), np.uint64), np.repeat(end, counts)
    low = words.data | np.where((words.data >= 65) & (words.data <= 90), 32, 0).astype(np.uint8)
    for k in range(GRAM):
        code = code << np.uint64(8) | np.where(at + k < last, low[np.minimum(at + k, len(low) - 1)], 0).astype(np.uint64)
    code[first[:-1]] |= np.uint64(1 << 40)
    return (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS), first


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a block: buckets, n-gram buckets with the number before each word; and which of them each word is."""
    _, first, which = np.unique(words.hashes(plain=True), return_index=True, return_inverse=True)
    own = words.hashes(plain=True)[first] >> np.uint64(64 - BITS)
    grams, before = _grams(words, first)
    return own, grams, before, which


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Smoothed log ratio of the shares of toxic and of clean documents that have something; 0 for what none has.

    Without documents of both kinds nothing tells them apart, and all are 0."""
    if n.min() <= 0:
        return np.zeros(len(toxic))
    share = n / n.sum()
    return np.log((toxic + share[1]) / max(n[1], 1) / ((clean + share[0]) / max(n[0], 1)))


def _inputs(own: np.ndarray, grams: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A word's numbers from its log odds and those of its n-grams."""
    if not len(own):
        return np.zeros((0, 3), np.float32)
    mean = np.add.reduceat(grams, before[:-1]) / np.diff(before)
    return np.stack([own, np.maximum.reduceat(grams, before[:-1]), mean], 1).astype(np.float32) / 3


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window; the last one of a text may be shorter."""
    counts = np.diff(first)
    n = np.where(counts > 0, 1 + np.maximum(-(-(counts - WINDOW) // STEP), 0), 0)
    row = np.repeat(np.arange(len(counts)), n)
    start = first[row] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STEP
    return start, np.minimum(WINDOW, first[row + 1] - start), row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Weights of the two recurrent layers, the attention and the output, with their gradients."""

    def __init__(self, seed: int = 7):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.p = {
            **{f"in{d}": rng.normal(0, 0.5, (3, 3 * h)) for d in "fb"},
            **{f"bias{d}": np.zeros(3 * h) for d in "fb"},
            **{f"state{d}": rng.normal(0, 0.3, (h, 3 * h)) for d in "fb"},
            "attend": rng.normal(0, 0.3, 2 * h),
            "out": rng.normal(0, 0.3, 2 * h),
            "shift": np.zeros(1),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _layer(self, x: np.ndarray, there: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States after every word; ``x`` has the projected inputs by place and window."""
        h, u = HIDDEN, self.p[f"state{d}"]
        state, out = np.zeros((x.shape[1], h), np.float32), np.empty((len(x), x.shape[1], h), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            hu = state @ u
            gates = _sigmoid(x[t, :, : 2 * h] + hu[:, : 2 * h])
            new = np.tanh(x[t, :, 2 * h :] + gates[:, h:] * hu[:, 2 * h :])
            stay = np.where(there[t][:, None], gates[:, :h], np.float32(1))
            if keep is not None:
                keep.append((t, state, hu, gates, new, stay))
            state = new + stay * (state - new)
            out[t] = state
        return out

    def logits(self, projected: dict[str, np.ndarray], there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        caches = {d: None if keep is None else [] for d in "fb"}
        states = np.concatenate([self._layer(projected[d], there, d, caches[d]) for d in "fb"], 2)
        score = np.where(there, states @ self.p["attend"], np.float32(-1e9))
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = (share[:, :, None] * states).sum(0)
        if keep is not None:
            keep |= {"caches": caches, "states": states, "share": share, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["shift"]

    def project(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        return {d: inputs @ self.p[f"in{d}"] + self.p[f"bias{d}"] for d in "fb"}

    def gradients(self, inputs: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy; ``inputs`` by place and window."""
        kept: dict = {}
        error = (_sigmoid(self.logits(self.project(inputs), there, kept)) - labels) / len(labels)
        h, states, share = HIDDEN, kept["states"], kept["share"]
        g = {"out": kept["pooled"].T @ error, "shift": error.sum(keepdims=True)}
        pooled = error[:, None] * self.p["out"]
        along = (states * pooled).sum(2)
        score = share * (along - (share * along).sum(0))
        g["attend"] = np.einsum("tn,tnh->h", score, states)
        outer = share[:, :, None] * pooled + score[:, :, None] * self.p["attend"]
        for k, d in enumerate("fb"):
            u, back = self.p[f"state{d}"], np.zeros((inputs.shape[1], h), np.float32)
            g |= {f"{name}{d}": np.zeros_like(self.p[f"{name}{d}"]) for name in ("in", "bias", "state")}
            for t, state, hu, gates, new, stay in reversed(kept["caches"][d]):
                back = back + outer[t, :, k * h : (k + 1) * h]
                d_new = back * (1 - stay) * (1 - new**2)
                d_stay = np.where(there[t][:, None], back * (state - new) * stay * (1 - stay), 0)
                reset = gates[:, h:]
                d_reset = d_new * hu[:, 2 * h :] * reset * (1 - reset)
                into = np.concatenate([d_stay, d_reset, d_new], 1)
                through = np.concatenate([d_stay, d_reset, d_new * reset], 1)
                g[f"in{d}"] += inputs[t].T @ into
                g[f"bias{d}"] += into.sum(0)
                g[f"state{d}"] += state.T @ through
                back = back * stay + through @ u.T
        return g


@dataclass
class ToxicityModel:
    """A trained network with the log odds that its inputs come from."""

    words: np.ndarray
    grams: np.ndarray
    network: Network

    def logits(self, words: Words) -> np.ndarray:
        """Logit of each text of a block: its worst window's.  A text without words has that of an empty window."""
        own, grams, before, which = _buckets(words)
        start, length, row = _windows(words.first)
        projected = self.network.project(_inputs(self.words[own], self.grams[grams], before))
        logits = np.full(len(words.first) - 1, self.network.p["shift"][0], np.float32)
        if len(start):
            place = np.arange(WINDOW)[:, None]
            there = place < length
            at = which[np.minimum(start + place, len(which) - 1)]
            found = self.network.logits({d: x[at] for d, x in projected.items()}, there)
            full = np.flatnonzero(np.diff(words.first))
            logits[full] = np.maximum.reduceat(found, np.searchsorted(row, full))
        return logits


def train(texts: list[str | None], labels: np.ndarray, epochs: int = EPOCHS) -> ToxicityModel:
    """Learn from labelled texts.

    Log odds are counted over the texts; a text's own words are counted without that text, so that
    the network sees inputs as they will be for new ones.  With texts of one kind only, all others score as that kind; with none, as clean.
     It learns the window with the strongest inputs of each text, and
    two others of each clean text.  Some clean texts are kept back, and the cut between the kinds is set on them.
    """
    labels, texts = np.asarray(labels, np.int64), np.array([*texts, None], object)[:-1]
    back = (labels == 0) & (np.cumsum(labels == 0) % KEPT_BACK == 0)
    unseen, texts, labels = texts[back], texts[~back], labels[~back]
    n = np.bincount(labels, minlength=2).astype(float)
    counts = np.zeros((2, 2, 1 << BITS))  # words or n-grams, label, bucket
    parts = []
    for at, to, words in word_blocks(pa.array(texts, pa.string()), _BLOCK):
        own, grams, before, which = _buckets(words)
        row = words.rows()
        size = np.diff(before)[which]
        gram = np.arange(size.sum()) + np.repeat(before[which] - np.cumsum(size) + size, size)
        for k, (r, b) in enumerate(((row, own[which]), (np.repeat(row, size), grams[gram]))):
            r, b = np.divmod(np.unique(r * (1 << BITS) + b.astype(np.int64)), 1 << BITS)
            np.add.at(counts[k], (labels[at + r], b), 1)
        parts.append((at, to, words, own, grams, before, which))
    rng = np.random.default_rng(5)
    inputs, there, wanted = [], [], []
    for at, to, words, own, grams, before, which in parts:
        start, length, row = _windows(words.first)
        for label in (0, 1):
            less = np.arange(2) == label
            mine = [_log_odds(*np.maximum(counts[k][::-1][:, b] - less[::-1, None], 0), n - less) for k, b in enumerate((own, grams))]
            values = _inputs(*mine, before)
            strong = np.concatenate(([0.0], np.cumsum((np.maximum(values, 0) ** 2).sum(1)[which])))
            strength = strong[start + length] - strong[start]
            for r in np.flatnonzero(labels[at:to] == label):
                a, b = np.searchsorted(row, [r, r + 1])
                if a == b:
                    continue
                chosen = {a + int(strength[a:b].argmax()), *([] if label else rng.integers(a, b, 2).tolist())}
                for w in chosen:
                    place = np.arange(WINDOW)
                    there.append(place < length[w])
                    inputs.append(values[which[np.minimum(start[w] + place, len(which) - 1)]])
                    wanted.append(label)
    network = Network()
    if len(set(wanted)) == 2:
        _descend(network, np.array(inputs, np.float32).transpose(1, 0, 2), np.array(there).T, np.array(wanted, np.float32), epochs, rng)
    else:  # all texts score alike: as toxic only if all known ones are
        network.p["out"][:] = 0
        network.p["shift"][:] = 4 if wanted and wanted[0] else -4
    model = ToxicityModel(*(_log_odds(c[1], c[0], n).astype(np.float32) for c in counts), network)
    if len(set(wanted)) == 2 and len(unseen):
        toxic = np.array(wanted) == 1
        toxic = network.logits(network.project(np.array(inputs, np.float32)[toxic].transpose(1, 0, 2)), np.array(there)[toxic].T)
        clean = np.concatenate([model.logits(words) for _, _, words in word_blocks(pa.array(unseen, pa.string()), _BLOCK)])
        network.p["shift"] -= _cut(toxic, clean)
    return model


def _cut(toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the range of cuts with the least cost of missed and of wrongly flagged texts."""
    levels = np.unique(np.concatenate([toxic, clean]))
    cuts = np.concatenate([levels[:1] - 1, (levels[1:] + levels[:-1]) / 2, levels[-1:] + 1])
    cost = (toxic < cuts[:, None]).mean(1) + FALSE_ALARM * (clean >= cuts[:, None]).mean(1)
    return float(np.median(cuts[cost <= cost.min() + 1e-9]))


def _descend(network: Network, inputs: np.ndarray, there: np.ndarray, wanted: np.ndarray, epochs: int, rng) -> None:
    """Adam steps over shuffled batches with a falling rate, at least 600 of them."""
    mean, square = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(2))
    per_epoch = -(-len(wanted) // BATCH)
    steps = max(600, min(epochs * per_epoch, 1200))
    for step in range(1, steps + 1):
        if (step - 1) % per_epoch == 0:
            order = rng.permutation(len(wanted))
        at = order[(step - 1) % per_epoch * BATCH :][:BATCH]
        for k, g in network.gradients(inputs[:, at], there[:, at], wanted[at]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            rate = 0.02 * (1 - step / (steps + 1))
            network.p[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)


def train_on_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Train on at most ``sample`` toxic and ``sample`` other documents, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with null are left out)."""
    chosen = [
        labels.where((F.col("toxic") == k) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)
    ]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    return train(rows.column("text").to_pylist(), rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns per row of ``docs``: ``doc_id``, ``score`` (0 to 1, higher for likelier toxic) and
    ``predicted`` (1 from a score of 0.5, else 0).  Null and empty texts get the score of a window without
    words.  Other columns of ``docs`` are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_blocks(batch.column(1), _BLOCK):
                found = _sigmoid(model.logits(words).astype(float))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.dtypes[0][1]}, score double, predicted int")
