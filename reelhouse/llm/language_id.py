"""Language identification by cross-parsing entropy.

One suffix automaton is built from a bounded sample of labelled text per
language.  A text is parsed greedily into the longest phrases that occur in a
language's sample; the language that needs the fewest phrases explains the text
best.  The automaton is a flat transition table whose missing arcs already
start the next phrase, so thousands of text slices advance together, one
character per NumPy step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_CHARS = 33_600
PART_CHARS = 700
UNDETERMINED = "und"
_SLICE = 256
_BREAK = np.uint32(1 << 31)
_SCHEMA = "doc_id long, lang_pred string, score double"


def letters(texts: list[str]) -> np.ndarray:
    """Code points of the lower-cased texts with everything but letters read as a space, a space after each text."""
    joined = "\n".join(texts) + "\n"
    lower = joined.lower() if len(joined.lower()) == len(joined) else "".join(c.lower() if len(c.lower()) == 1 else c for c in joined)
    codes = np.frombuffer(lower.encode("utf-32-le", "replace"), np.uint32)
    seen = np.unique(codes)
    letter = np.array([chr(c).isalpha() for c in seen])
    return np.where(letter, seen, 32)[np.searchsorted(seen, codes)].astype(np.uint32)


def single_spaces(codes: np.ndarray) -> np.ndarray:
    """Which characters stay when one space stands for each run of them."""
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    return keep


class Phrases:
    """Flat suffix automaton of a sample over a small alphabet; code 0 is any character outside it."""

    def __init__(self, sample: np.ndarray, size: int):
        arcs: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in sample.tolist():
            new = len(arcs)
            arcs.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in arcs[p]:
                arcs[p][c] = new
                p = link[p]
            if p >= 0:
                q = arcs[p][c]
                if length[p] + 1 != length[q]:
                    copy = len(arcs)
                    arcs.append(dict(arcs[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and arcs[p].get(c) == q:
                        arcs[p][c] = copy
                        p = link[p]
                    link[q] = copy
                    q = copy
                link[new] = q
            last = new
        start = np.full(size, _BREAK, np.uint32)  # a character that the sample lacks is a phrase of its own
        for c, to in arcs[0].items():
            start[c] = _BREAK | np.uint32(to * size)
        table = np.tile(start, (len(arcs), 1))
        for state, out in enumerate(arcs):
            if out:
                table[state, list(out)] = np.array(list(out.values()), np.uint32) * np.uint32(size)
        table[0] = start
        self.table = table.ravel()

    def count(self, lanes: np.ndarray) -> np.ndarray:
        """Number of phrases of each column of ``lanes`` (steps by slices)."""
        state = np.zeros(lanes.shape[1], np.uint32)
        phrases = np.zeros(lanes.shape[1], np.int32)
        for codes in lanes:
            state = self.table[state + codes]
            phrases += (state >> np.uint32(31)).astype(np.int32)
            state &= ~_BREAK
        return phrases


class LanguageModel:
    """``samples``: labelled text by language.  The alphabet is every letter of the samples."""

    def __init__(self, samples: dict[str, list[str]]):
        self.langs = sorted(samples)
        codes = {k: letters(samples[k]) for k in self.langs}
        codes = {k: c[single_spaces(c)] for k, c in codes.items()}
        self.alphabet = np.unique(np.concatenate([np.array([32], np.uint32), *codes.values()]))
        self.automata = [Phrases(self.encode(codes[k]), len(self.alphabet) + 1) for k in self.langs]

    def encode(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at + 1, 0).astype(np.uint32)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text.

        The score is the best language's share when each is weighed by the number of phrases it saves:
        1 when all others need many more, 1 / languages when they tie.  Ties go to the first name.
        """
        codes = letters(texts)
        owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
        # Runs of characters that are no letters say nothing about the language; one space stands for each.
        keep = single_spaces(codes)
        keep[np.cumsum([len(t) + 1 for t in texts]) - 1] = True  # every text keeps its last space
        codes, owner = codes[keep], owner[keep]
        has = np.bincount(owner[codes != 32], minlength=len(texts)) > 0
        sizes = np.bincount(owner, minlength=len(texts))
        slices = -(-sizes // _SLICE)
        first = np.cumsum(sizes) - sizes
        lane0 = np.cumsum(slices) - slices
        place = np.arange(len(codes)) - first[owner]
        lanes = np.full((_SLICE, int(slices.sum())), self.encode(np.array([32], np.uint32))[0], np.uint32)
        lanes[place % _SLICE, lane0[owner] + place // _SLICE] = self.encode(codes)
        lane_owner = np.repeat(np.arange(len(texts)), slices)
        counts = np.stack([np.bincount(lane_owner, a.count(lanes), len(texts)) for a in self.automata], 1)
        best = counts.argmin(1)
        weights = np.exp(np.maximum(counts.min(1, keepdims=True) - counts, -50.0))
        score = np.where(has, weights.max(1) / weights.sum(1), 0.0)
        return [self.langs[b] if h else UNDETERMINED for b, h in zip(best, has, strict=True)], score


def _scorer(samples: dict[str, list[str]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(samples)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            at = 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars < 2_000_000):
                    chars += len(texts[end] or "")
                    end += 1
                langs, score = model.predict([t or "" for t in texts[at:end]])
                yield pa.RecordBatch.from_pydict({"doc_id": ids.slice(at, end - at), "lang_pred": langs, "score": score})
                at = end

    return run


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of each text of ``docs`` from the labelled texts.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are not used.  Fitting cuts whole texts into
    parts and reads about ``SAMPLE_CHARS`` characters of different parts per language, chosen by a hash, or all there are.  Returns ``doc_id``,
    ``lang_pred`` and ``score`` (0 to 1).  A null text or one without a letter is ``und`` with score 0, and so is every
    text if there is nothing to learn from.  Whole texts are scored.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    parts = known.select("lang", F.explode(F.regexp_extract_all("text", F.lit(f"(?s)(.{{1,{PART_CHARS}}})"), F.lit(1))).alias("text"))
    parts = parts.withColumn("order", F.xxhash64("text"))
    sizes = parts.groupBy("lang").agg((F.approx_count_distinct("order") * F.avg(F.length("text"))).alias("chars"))
    # Of large languages only a few times the sample is dealt out and sorted.
    share = F.pmod("order", F.lit(1 << 30)) * F.col("chars") < 4 * SAMPLE_CHARS * (1 << 30)
    few = parts.join(F.broadcast(sizes), "lang").where(share).select("lang", "order", "text").distinct()
    before = Window.partitionBy("lang").orderBy("order", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = few.withColumn("before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0))).where(F.col("before") < SAMPLE_CHARS)
    samples: dict[str, list[str]] = {}
    for row in rows.orderBy("lang", "before").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    if not samples:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text").mapInArrow(_scorer(samples), _SCHEMA)
