"""Document quality from the text itself, the site it comes from and the section of that site.

A logistic classifier over the make-up of a text gives each document a
probability of being good.  Sites and their sections are judged by the sums of
these probabilities, as counts of a beta-binomial hierarchy: a section is shrunk
toward its site and a site toward the whole corpus, the more so the fewer
documents it has.  The strength of each prior is estimated from how much sites,
and sections within sites, really differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import stored
from reelhouse.llm.word_arrays import WordHasher, text_blocks

_KINDS = ["upper case", "lower case", "digits", "white space", "sentence marks", "other marks", "beyond ASCII"]
_LEAST, _MOST = 1e-3, 1 - 1e-3


def _kind_of_byte() -> np.ndarray:
    kind = np.full(256, 5)
    for b in range(256):
        c = chr(b)
        kind[b] = 6 if b >= 128 else 0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c in ".,;:?'\"-()" else 5
    return kind


def text_traits(column: pa.Array) -> np.ndarray:
    """Per text: log length, share of each kind of character, mean word length, and share of distinct words."""
    hasher, kind = WordHasher(lower=True), _kind_of_byte()
    out = np.zeros((len(column), len(_KINDS) + 3))
    for start, data, offsets in text_blocks(column):
        n = len(offsets) - 1
        owner = np.repeat(np.arange(n), np.diff(offsets))
        counts = np.bincount(owner * len(_KINDS) + kind[data], minlength=n * len(_KINDS)).reshape(n, -1)
        size = np.maximum(np.diff(offsets), 1)
        words, _, first = hasher(data, offsets)
        total = np.maximum(np.diff(first), 1)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
        solid = np.diff(offsets) - counts[:, 3]
        out[start : start + n] = np.column_stack([np.log1p(np.diff(offsets)), counts / size[:, None], solid / total, distinct / total])
    return out


def _traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_traits(batch.column(1))
        traits = pa.ListArray.from_arrays(np.arange(len(rows) + 1) * rows.shape[1], rows.ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), traits, *batch.columns[2:]], ["doc_id", "traits", "site", "section"])


def _classified(traits: DataFrame, labels: DataFrame) -> Column:
    """Probability of a good text as a column over ``traits``; a half where the labels don't tell."""
    known = traits.join(labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    if known.select("label").distinct().count() < 2:
        return F.lit(0.5)
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(known.select("label", array_to_vector("traits").alias("features")))
    terms = (F.col("traits")[k] * float(w) for k, w in enumerate(model.coefficients))
    return 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents a group's prior is worth, by the method of moments.

    ``groups`` has ``n`` and ``good``; ``prior`` is what each is expected to have.  Groups that differ no more than
    chance makes them get a strong prior.
    """
    gap = F.col("good") / F.col("n") - prior
    row = groups.agg(F.sum(F.col("n") * gap * gap).alias("spread"), F.sum(prior * (1 - prior)).alias("chance"), F.sum(F.col("n")).alias("n")).first()
    if not row["n"]:
        return 1.0
    noise = row["chance"] / row["n"]
    between = max(row["spread"] / row["n"] - noise, 1e-6)
    inside = groups.agg((F.sum(F.col("n") * prior * (1 - prior)) / F.sum("n")).alias("v")).first()["v"]
    return float(min(max(inside / between - 1, 1.0), 10_000.0))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge each document by its text, site and section together.

    ``docs`` has ``doc_id`` (never null, no value twice), ``text``, ``site`` and ``section``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 not).
    Returns ``doc_id``, ``text_score``, ``section_score`` (the shrunk share of good documents there), ``score`` (0 to 1) and ``kept``
    (0.5 or more).  A null site or section is a group of its own; null and empty texts are judged as texts of no length.
    """
    place = [F.coalesce(c, F.lit("")).alias(c) for c in ("site", "section")]
    traits = docs.select("doc_id", "text", *place).mapInArrow(_traits, "doc_id long, traits array<double>, site string, section string")
    traits = stored(traits, "traits")
    p = F.greatest(F.lit(_LEAST), F.least(F.lit(_MOST), _classified(traits, labels)))
    scored = stored(traits.select("doc_id", "site", "section", p.alias("text_score")), "scored")
    sections = stored(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("text_score").alias("good")), "sections")
    total = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = F.lit(float(total if total is not None else 0.5))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    k = _strength(sites, overall)
    sites = sites.select("site", ((F.col("good") + k * overall) / (F.col("n") + k)).alias("site_score"))
    sections = stored(sections.join(sites, "site"), "sections")
    k = _strength(sections, F.col("site_score"))
    own = (F.col("good") + k * F.col("site_score")) / (F.col("n") + k)
    sections = sections.select("site", "section", F.greatest(F.lit(_LEAST), F.least(F.lit(_MOST), own)).alias("section_score"))
    odds = lambda c: F.log(c / (1 - c))
    evidence = odds(F.col("text_score")) + odds(F.col("section_score")) - odds(overall)
    judged = scored.join(sections, ["site", "section"]).withColumn("score", 1 / (1 + F.exp(-evidence)))
    return judged.select("doc_id", "text_score", "section_score", "score", (F.col("score") >= 0.5).alias("kept"))
