"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts carry a label; all other text counts as unlabelled,
a mixture that holds toxic texts at the class prior.  A logistic model over
character 5-grams minimises the prior-corrected risk: the unlabelled risk minus
what toxic texts contribute to it, kept from turning negative.  Fitting reads a
bounded sample; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.word_arrays import text_blocks

POSITIVES = 4_000
UNLABELLED = 10_000
#: Bytes of text in each of the two samples at most.
SAMPLE_BYTES = 100 << 20
GRAMS = 4_096
_GRAM = 5
_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def gram_keys(data: np.ndarray) -> np.ndarray:
    """Every run of 5 bytes as a number; ASCII letters read in lower case, other ASCII but digits as a space."""
    plain = np.arange(256, dtype=np.uint64)
    plain[65:91] += 32
    other = [i for i in range(128) if not chr(i).isalnum()]
    plain[other] = 32
    codes = plain[data]
    n = max(0, len(codes) - _GRAM + 1)
    keys = codes[:n].copy()
    for k in range(1, _GRAM):
        keys |= codes[k : k + n] << np.uint64(8 * k)
    return keys


def padded(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``text_blocks`` with a space before and after each text, so that first and last words have edges too."""
    for start, data, offsets in text_blocks(column):
        n = len(offsets) - 1
        out = np.full(len(data) + 2 * n, 32, np.uint8)
        owner = np.repeat(np.arange(n), np.diff(offsets))
        out[np.arange(len(data)) + 2 * owner + 1] = data
        yield start, out, offsets + 2 * np.arange(n + 1)


@dataclass
class ToxicityModel:
    """Logistic weights of sorted 5-gram keys; a text's features are the ones it contains."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, feature) pairs of a block."""
        grams = gram_keys(data)
        maybe = np.flatnonzero(table[(grams * _MULTIPLIER) >> np.uint64(64 - _BITS)])
        found = grams[maybe]
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        owner = np.searchsorted(offsets, maybe, "right") - 1
        real = (self.keys[at] == found) & (maybe + _GRAM <= offsets[owner + 1])
        pairs = np.unique(owner[real] * np.int64(len(self.keys)) + at[real])
        return pairs // len(self.keys), pairs % len(self.keys)

    def table(self) -> np.ndarray:
        table = np.zeros(1 << _BITS, bool)
        table[(self.keys * _MULTIPLIER) >> np.uint64(64 - _BITS)] = True
        return table

    def score(self, column: pa.Array) -> np.ndarray:
        scores = np.full(len(column), self.bias)
        if len(self.keys):
            table = self.table()
            for start, data, offsets in padded(column):
                text, gram = self.features(data, offsets, table)
                scores[start : start + len(offsets) - 1] += np.bincount(text, self.weights[gram], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(scores, -500, 500)))


def _document_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts each 5-gram occurs."""
    keys, counts = [], []
    for _, data, offsets in padded(column):
        grams = gram_keys(data)
        block = np.concatenate([np.unique(grams[a : max(a, b - _GRAM + 1)]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        k, c = np.unique(block, return_counts=True)
        keys.append(k)
        counts.append(c)
    every, at = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(at, np.concatenate(counts), len(every))


def fit(toxic: pa.Array, unlabelled: pa.Array, prior: float, steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Fit on confirmed toxic texts and unlabelled ones, of which the share ``prior`` is toxic."""
    bias = float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6)))
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), min(bias, -1.0))
    if not len(toxic) or not len(unlabelled):
        return model
    (kp, cp), (ku, cu) = _document_counts(toxic), _document_counts(unlabelled)
    at = np.minimum(np.searchsorted(ku, kp), len(ku) - 1)
    p, u = cp / len(toxic), np.where(ku[at] == kp, cu[at], 0) / len(unlabelled)
    mean = (cp + u * len(unlabelled)) / (len(toxic) + len(unlabelled))
    lift = (p - u) / np.sqrt(mean * (1 - mean) * (1 / len(toxic) + 1 / len(unlabelled)) + 1e-12)
    # Grams that toxic texts have clearly more often than text at large, and that are mostly found in toxic texts.
    chosen = np.flatnonzero((lift > 4) & (prior * p > 0.5 * u))
    chosen = chosen[np.argsort(-lift[chosen], kind="stable")[:GRAMS]]
    if not len(chosen):
        return model
    model.keys = np.sort(kp[chosen])
    model.weights = np.zeros(len(chosen))
    table = model.table()

    def pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [(start + t, g) for start, data, offsets in padded(column) for t, g in [model.features(data, offsets, table)]]
        return np.concatenate([a for a, _ in parts]), np.concatenate([b for _, b in parts])

    sets = [(*pairs(c), len(c)) for c in (toxic, unlabelled)]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    w, b = np.zeros(len(chosen) + 1), np.zeros((2, len(chosen) + 1))
    w[-1] = model.bias
    for step in range(1, steps + 1):
        prob = [sigmoid(np.bincount(t, w[g], n) + w[-1]) for t, g, n in sets]
        pull = lambda k, d: np.append(np.bincount(sets[k][1], d[sets[k][0]], len(chosen)), d.sum()) / sets[k][2]
        as_negative = [-np.log(np.maximum(1 - q, 1e-12)).mean() for q in prob]
        positive = prior * pull(0, prob[0] - 1)
        negative = pull(1, prob[1]) - prior * pull(0, prob[0])
        # A negative estimate means overfitting: step back on that part alone.
        slope = positive + negative if as_negative[1] >= prior * as_negative[0] else -negative
        slope[:-1] += decay * w[:-1]
        b[0] = 0.9 * b[0] + 0.1 * slope
        b[1] = 0.999 * b[1] + 0.001 * slope**2
        w -= rate * (b[0] / (1 - 0.9**step)) / (np.sqrt(b[1] / (1 - 0.999**step)) + 1e-8)
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def _scorer(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": model.score(batch.column(1))})

    return run


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``POSITIVES`` toxic texts and ``UNLABELLED`` texts of any kind are read, and ``SAMPLE_BYTES`` of either, chosen by a hash
    of the id.  Only ids and lengths are shuffled to choose them.  The class prior is the toxic share of all labels that are not null.
    """
    known = labels.where("toxic is not null").groupBy().agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    prior = (known["toxic"] or 0) / max(1, known["n"])
    docs = docs.where("text is not null").select("doc_id", "text")
    sizes = docs.select("doc_id", F.octet_length("text").cast("long").alias("size"))

    def some(ids: DataFrame, most: int) -> pa.Array:
        first = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        so_far = Window.orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = first.withColumn("total", F.sum("size").over(so_far)).where(F.col("total") <= SAMPLE_BYTES).select("doc_id")
        return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").toArrow().column(0).combine_chunks()

    confirmed = sizes.join(labels.where("toxic = 1").select("doc_id"), "doc_id", "left_semi")
    return fit(some(confirmed, POSITIVES), some(sizes, UNLABELLED), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of each text; null and empty texts get the score without evidence."""
    return docs.select("doc_id", "text").mapInArrow(_scorer(model), "doc_id long, score double")
