"""Language of texts by a convolutional network over their bytes.

A text is cut into windows of equal length that cover all of it.  Filters of several widths run over the bytes
of a window, each filter keeps its highest response, and a softmax over the languages follows.  The
evidence of all windows is added up for the text, weighted by their letters.

A filter's response to bytes is a sum of one weight for each byte and offset, so the first layer is a table
for each offset.  For scoring, the tables of two neighbouring offsets become one by pairs of bytes, which leaves
two look-ups for each byte.  The network is small and is
trained in numpy on a bounded sample of labelled documents.  Scoring covers every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.llm.words import text_blocks

#: Labelled documents of each language that the network learns from, at most.
SAMPLE = 400
#: Languages that it tells apart, at most; the most frequent ones are taken.
LANGUAGES = 200
WINDOW = 96
#: Filter widths in bytes, widest first.
WIDTHS = (4, 3, 2)
FILTERS = 10
BATCH = 160
STEPS = 400
#: Windows of one sample document that the network learns from, at most.
WINDOWS = 8
#: The language of a text without letters.
UNDETERMINED = "und"
#: Bytes that a look-up needs beyond its window.
_REACH = 2 * -(-WIDTHS[0] // 2) - 1
_CHUNK = 32

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[65:91] = _LETTER[128:] = True


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all windows of a block of texts, lower-cased, and the text that each is in.

    Windows follow each other, so that each byte begins one stretch of bytes for every filter; zeros stand behind a text's end."""
    size = np.diff(offsets)
    n = -(-size // WINDOW)
    row = np.repeat(np.arange(len(size)), n)
    start = offsets[row] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    at = start[:, None] + np.arange(WINDOW + _REACH)
    if not len(at):
        return np.zeros((0, WINDOW + _REACH), np.uint8), row
    return np.where(at < offsets[row + 1][:, None], _LOWER[data][np.minimum(at, len(data) - 1)], 0), row


@dataclass
class LanguageModel:
    """Tables of the filters by offset, the output layer and the languages in its order."""

    tables: list[np.ndarray]
    shift: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    languages: list[str]

    def responses(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of every filter in each window, and where it is."""
        total = self.tables[0][found[:, :WINDOW]]
        for k in range(1, len(self.tables)):
            table = self.tables[k]  # offset k belongs to the filters wider than k, which come first
            total[:, :, : table.shape[1]] += table[found[:, k : k + WINDOW]]
        place = total.argmax(1)
        return np.take_along_axis(total, place[:, None], 1)[:, 0] + self.shift, place

    def by_pairs(self) -> list[np.ndarray]:
        """Tables of two neighbouring offsets each, by pairs of bytes."""
        whole = [np.pad(table, ((0, 0), (0, len(self.shift) - table.shape[1]))) for table in self.tables]
        whole += [np.zeros_like(whole[0])] * (len(whole) % 2)
        return [(a[:, None] + b[None]).reshape(-1, len(self.shift)) for a, b in zip(whole[::2], whole[1::2], strict=True)]

    def highest(self, found: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Highest response of every filter in each window, from few windows at a time, which stay in the processor's cache."""
        out = np.empty((len(found), len(self.shift)), np.float32)
        for at in range(0, len(found), _CHUNK):
            part = found[at : at + _CHUNK].T.astype(np.intp)
            pairs = part[:-1] << 8 | part[1:]
            total = tables[0].take(pairs[:WINDOW], 0)
            for k, table in enumerate(tables[1:], 1):
                total += table.take(pairs[2 * k : 2 * k + WINDOW], 0)
            total.max(0, out=out[at : at + _CHUNK])
        return out + self.shift

    def evidence(self, responses: np.ndarray) -> np.ndarray:
        """Log probability of every language for each window."""
        logits = np.maximum(responses, 0) @ self.out + self.bias
        logits -= logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True))

    def probabilities(self, data: np.ndarray, offsets: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Probability of every language for each text of a block: the mean evidence of its windows, by their letters."""
        found, row = windows(data, offsets)
        weight = _LETTER[found[:, :WINDOW]].sum(1).astype(np.float64)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        parts = self.evidence(self.highest(found, tables)) * weight[:, None]
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            total[full] = np.add.reduceat(parts, np.searchsorted(row, full))
        total /= np.bincount(row, weight, len(total)).clip(1)[:, None]
        share = np.exp(total - total.max(1, keepdims=True))
        return share / share.sum(1, keepdims=True)


def new_model(languages: list[str], seed: int = 11) -> LanguageModel:
    rng, filters = np.random.default_rng(seed), FILTERS * len(WIDTHS)
    columns = [FILTERS * sum(w > k for w in WIDTHS) for k in range(WIDTHS[0])]
    tables = [rng.normal(0, 0.1, (256, n)).astype(np.float32) for n in columns]
    out = rng.normal(0, 0.1, (filters, len(languages))).astype(np.float32)
    return LanguageModel(tables, np.zeros(filters, np.float32), out, np.zeros(len(languages), np.float32), languages)


def gradients(model: LanguageModel, found: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy by the tables, shift, output and bias, in this order."""
    responses, place = model.responses(found)
    error = np.exp(model.evidence(responses))
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    into = error @ model.out.T * (responses > 0)
    tables = []
    for k, table in enumerate(model.tables):
        n = table.shape[1]
        at = np.take_along_axis(found, place[:, :n] + k, 1).astype(np.int64) * n + np.arange(n)
        tables.append(np.bincount(at.ravel(), into[:, :n].ravel(), table.size).reshape(table.shape))
    return [*tables, into.sum(0), np.maximum(responses, 0).T @ error, error.sum(0)]


def train(texts: list[str], labels: list[str], steps: int = STEPS) -> LanguageModel:
    """Learn from labelled texts, some windows of each, every language equally often."""
    languages = sorted(set(labels))
    model = new_model(languages)
    if len(languages) < 2:
        return model
    rng = np.random.default_rng(5)
    found, kinds = [], []
    for at, to, data, offsets in text_blocks(pa.array(texts, pa.string())):
        mine, row = windows(data, offsets)
        chosen = np.concatenate([rng.permutation(part)[:WINDOWS] for part in np.split(np.arange(len(row)), np.searchsorted(row, np.arange(1, to - at)))])
        found.append(mine[chosen])
        kinds.append(np.array([languages.index(labels[at + r]) for r in row[chosen]], np.int64))
    found, kinds = np.concatenate(found), np.concatenate(kinds)
    some = _LETTER[found[:, :WINDOW]].any(1)
    found, kinds = found[some], kinds[some]
    groups = [np.flatnonzero(kinds == k) for k in range(len(languages))]
    groups = [g for g in groups if len(g)]
    weights = [*model.tables, model.shift, model.out, model.bias]
    mean, square = ([np.zeros(w.shape) for w in weights] for _ in range(2))
    each = max(1, BATCH // max(len(groups), 1))
    for step in range(1, steps + 1 if groups else 1):
        at = np.concatenate([rng.choice(g, each) for g in groups])
        for w, m, s, g in zip(weights, mean, square, gradients(model, found[at], kinds[at]), strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            rate = 0.02 * (1 - step / (steps + 1))
            w -= (rate * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train_on_sample(docs: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on at most ``sample`` documents of each language, chosen by a hash of id and text.

    Rows without a language or a text are left out.  A text of any length is cut into windows where it lies, and only
    ``WINDOWS`` stretches of it reach the driver, so the sample is bounded in bytes too."""
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("order"))
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    stretch = 4 * WINDOW
    pieces = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS - 1)), lambda k: F.substring("text", (F.length("text") * k / WINDOWS).cast("int") + 1, F.lit(stretch)))
    text = F.when(F.length("text") <= WINDOWS * stretch, F.col("text")).otherwise(F.array_join(pieces, " ")).alias("text")
    texts, labels = [], []
    for row in common:
        mine = known.where(F.col("lang") == row.lang)
        # Tasks first send hashes alone, so that only texts of the sample reach the driver, however many tasks there are.
        last = mine.select("order").orderBy("order").limit(sample).agg(F.max("order")).first()[0]
        found = sorted(mine.where(F.col("order") <= last).orderBy("order").limit(sample).select("order", text).collect())
        texts += [r.text for r in found]
        labels += [row.lang] * len(found)
    return train(texts, labels)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text.

    Returns per row of ``docs``: ``doc_id``, ``lang_pred`` (a language that the model knows) and ``score``, its probability.  Null
    texts and texts without a letter give ``und`` with a score of 0, as do all texts if the model knows no
    language.  Other columns of ``docs`` are not read.
    """
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.by_pairs()
        for batch in batches:
            texts = batch.column(1)
            for at, to, data, offsets in text_blocks(texts):
                ascii_letters = np.concatenate(([0], np.cumsum(_LETTER[data] & (data < 128))))
                lettered = np.diff(ascii_letters[offsets]) > 0
                for k in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
                    lettered[k] = any(c.isalpha() for c in texts[at + int(k)].as_py() or "")
                best, score = np.full(to - at, len(names) - 1), np.zeros(to - at)
                if model.languages:
                    share = model.probabilities(data, offsets, tables)
                    best, score = np.where(lettered, share.argmax(1), best), np.where(lettered, share.max(1), 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.dtypes[0][1]}, lang_pred string, score double")
