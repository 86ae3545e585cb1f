"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is its set of word shingles.  Its signature has ``CHUNKS * CHUNK``
minima of 16 bits.  Cut into chunks, two signatures that differ in fewer than
``2 * CHUNKS`` places agree in all but at most one place of some chunk
(pigeonhole), so each chunk is indexed once per place left out: every pair
within that distance meets under some key.  At the similarity threshold of 0.8
a pair stays unseen with a chance of about 1 in 50,000.

Documents that meet are never paired with each other wholesale.  Each key's
smallest document is compared with the others on the full shingle sets.  Only
documents that this leaves apart are compared with further ones: those of other
groups that share a rare shingle with them and whose 512-bit sketch differs in
at most ``SKETCH_RADIUS`` bits, five standard deviations above what a similarity
of 0.8 gives.  Links are always confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import chosen, components, stored
from reelhouse.llm.word_arrays import WordHasher, mix, text_blocks, window_hashes

CHUNKS, CHUNK = 8, 5
SKETCH_LONGS, SKETCH_RADIUS = 8, 85
_SETS = "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>"


def shingle_sets(column: pa.Array, size: int, hasher: WordHasher) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, by block; a text shorter than a shingle is one shingle."""
    for start, data, offsets in text_blocks(column):
        words, _, first = hasher(data, offsets)
        shingles, at = window_hashes(words, first, size)
        bounds = np.searchsorted(at, first)
        sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        for i in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size)):
            own = words[first[i] : first[i + 1]]
            sets[i] = window_hashes(own + np.uint64(len(own)), np.array([0, len(own)]), len(own))[0]
        yield start, sets


def _signature_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The ``CHUNKS * CHUNK`` index keys of each non-empty set."""
    every = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[:-1]], dtype=np.int64)]).astype(np.int64)
    seeds = np.random.default_rng(5).integers(1, 1 << 63, (CHUNKS * CHUNK, 2), np.uint64)
    minima = np.stack([np.minimum.reduceat((every ^ a) * (b | np.uint64(1)), starts) for a, b in seeds], 1)
    places = (mix(minima) & np.uint64(0xFFFF)).reshape(len(sets), CHUNKS, CHUNK)
    keys = []
    for left_out in range(CHUNK):
        key = np.zeros((len(sets), CHUNKS), np.uint64)
        for k in range(CHUNK):
            if k != left_out:
                key = (key << np.uint64(16)) | places[:, :, k]
        keys.append(mix(key) + mix(np.arange(CHUNKS, dtype=np.uint64) + np.uint64(100 * left_out + 1)))
    return np.concatenate(keys, 1).view(np.int64)


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One bit of each of ``64 * SKETCH_LONGS`` minima, for non-empty sets; unlike sets differ in more bits."""
    every = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    seeds = np.random.default_rng(6).integers(1, 1 << 63, (64 * SKETCH_LONGS, 2), np.uint64)
    bits = [mix(np.minimum.reduceat((every ^ a) * (b | np.uint64(1)), starts)) >> np.uint64(63) for a, b in seeds]
    return np.packbits(np.stack(bits, 1).astype(np.uint8), axis=1).view(np.int64)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, sets in shingle_sets(batch.column(1), size, hasher):
                full = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                if full:
                    for i, row in zip(full, _signature_keys([sets[i] for i in full]), strict=True):
                        keys[i] = row
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": ids[start : start + len(sets)],
                        "n_shingles": np.array([len(s) for s in sets], np.int64),
                        "digest_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                        "digest_b": np.array([mix(s + np.uint64(9)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                        "keys": pa.array(keys, pa.list_(pa.int64())),
                    }
                )

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            ids = batch.column(0)
            for start, sets in shingle_sets(batch.column(1), size, hasher):
                for at in range(0, len(sets), 256):
                    some = sets[at : at + 256]
                    columns = {"id": ids.slice(start + at, len(some)), "items": pa.array([s.view(np.int64) for s in some], pa.list_(pa.int64()))}
                    columns["sketch"] = pa.array(list(_sketches(some)), pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_pydict(columns)

    return run


def _ends(pairs: DataFrame) -> DataFrame:
    """Every document that occurs in ``pairs``, once."""
    return pairs.select("a").union(pairs.select("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with ``linked``: whether the full sets of ``a`` and ``b`` are as similar as asked."""
    side = lambda c: sets.select(F.col("id").alias(c), F.col("items").alias(f"{c}_items"))
    both = F.size(F.array_intersect("a_items", "b_items"))
    union = F.size("a_items") + F.size("b_items") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", (100 * both >= percent * union).alias("linked"))


def _apart_pairs(apart: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of an ``apart`` document and one of another group that can be similar enough.

    Shingles are ordered from rare to common.  Similar sets must share one among
    the first few of both; how few follows from the two sizes.
    """
    n = F.size("items")
    items = sets.select("id", n.alias("n"), F.explode("items").alias("item"))
    order = F.struct(F.col("uses"), F.col("item"))
    uses = items.groupBy("item").agg(F.count("*").alias("uses")).where("uses > 1")
    shared = items.join(uses, "item").groupBy("id", "n").agg(F.sort_array(F.collect_list(order)).alias("ordered"))
    # Shingles that no other document has come first in the order; they can't match and only take up places.
    own = F.col("n") - F.size("ordered")
    reach = F.floor(F.col("n") * (100 - percent) / 100.0) + 1 - own
    heads = shared.where(reach > 0).select("id", "n", own.alias("own"), F.posexplode(F.slice("ordered", F.lit(1), reach.cast("int"))))
    heads = stored(heads.select("id", "n", (F.col("own") + F.col("pos")).alias("place"), F.col("col.item").alias("item")), "heads")
    bits = [F.col("sketch")[k].alias(f"s{k}") for k in range(SKETCH_LONGS)]
    traits = sets.select("id", *bits).join(groups.withColumnRenamed("node", "id"), "id", "left")
    heads = heads.join(traits.withColumn("group", F.coalesce("component", "id")).drop("component"), "id")
    side = lambda df, c: df.select("item", *(F.col(k).alias(f"{k}_{c}") for k in df.columns if k != "item"))
    x, y = side(heads.join(apart, "id", "left_semi"), "a"), side(heads, "b")
    need = F.ceil(F.lit(percent) * (F.col("n_a") + F.col("n_b")) / F.lit(100.0 + percent) - 1e-9)
    near = (F.col("n_a") - F.col("place_a") >= need) & (F.col("n_b") - F.col("place_b") >= need) & (F.col("group_a") != F.col("group_b"))
    bits = sum(F.bit_count(F.col(f"s{k}_a").bitwiseXOR(F.col(f"s{k}_b"))) for k in range(SKETCH_LONGS))
    met = x.join(y, "item").where(near & (bits <= SKETCH_RADIUS))
    return met.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by ``100 * |A & B| >= percent * |A | B|`` on their shingle sets.

    ``docs`` needs ``doc_id`` (never null, no value twice) and ``text``; other columns are ignored.  Returns per document
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest linked id, directly or through others) and ``kept``
    (whether that is its own).  Null, empty and blank texts have no shingles and are linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    found = stored(docs.mapInArrow(_signatures(shingle), _SETS), "signatures")
    same = ["digest_a", "digest_b", "n_shingles"]
    classes = stored(found.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")), "classes")
    first = found.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    keys = stored(first.select("doc_id", F.explode("keys").alias("key")), "keys")
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.count("*").alias("size")).where("size > 1")
    met = stored(
        keys.join(leaders, "key").where("doc_id <> a").groupBy("a", F.col("doc_id").alias("b")).agg(F.max("size").alias("size")), "met"
    )
    sets = stored(chosen(docs, "doc_id", _ends(met)).mapInArrow(_full_sets(shingle), "id long, items array<long>, sketch array<long>"), "sets")
    judged = stored(_confirmed(met.select("a", "b"), sets, percent), "judged")
    links = judged.where("linked").select("a", "b")
    parted = judged.where("not linked").join(met.where("size > 2"), ["a", "b"], "left_semi")
    apart = parted.select(F.col("b").alias("id")).distinct()
    around = met.join(parted.select("a").distinct(), "a", "left_semi")
    around = chosen(sets, "id", _ends(around))
    rest = _apart_pairs(apart, around, components(links), percent).join(judged, ["a", "b"], "left_anti")
    rest = stored(rest, "rest")
    links = links.union(_confirmed(rest, chosen(sets, "id", _ends(rest)), percent).where("linked").select("a", "b"))
    group = components(links).select(F.col("node").alias("rep"), "component")
    members = classes.join(group, "rep", "left").select(*same, F.coalesce("component", "rep").alias("component"))
    own = F.coalesce("component", "doc_id")
    return found.join(members, same, "left").select("doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept"))
