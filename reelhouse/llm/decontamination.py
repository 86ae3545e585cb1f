"""Find benchmark passages in documents, with built-in column expressions only.

A passage can only be similar to an item if they share a run of five words, so
such shared runs tell where in a document to look.  There a window as long as
the item is cut out and given a 64-bit SimHash.  Items are indexed by the four
16-bit blocks of their own SimHash, each with every pattern of up to three wrong
bits: two fingerprints that differ in at most 15 bits always agree with some
entry.  Altered passages can lie beyond that, so a window also meets each item of
which it has one of the rarest runs, of which so many are taken that no similar
passage lacks them all.  Windows and items that meet are compared exactly, by the
weighted Jaccard similarity of their five-word runs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.staging import stored

RUN = 5
RADIUS = 15
BROADCAST_RUNS = 1_000_000
_BLOCK_ERRORS = RADIUS // 4


def _words(text: str) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: str) -> Column:
    """Hash of each run of five words; none for shorter texts."""
    last = F.size(words) - RUN + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(F.col(words), i, F.lit(RUN))))


def _simhash(df: DataFrame, *key: str) -> DataFrame:
    """``key`` and ``fingerprint``: per bit, the sign of the sum over all ``runs``."""
    run = F.col("run")
    sums = [F.sum(F.shiftright(run, k).bitwiseAND(F.lit(1)) * 2 - 1).alias(f"b{k}") for k in range(64)]
    bits = [F.when(F.col(f"b{k}") > 0, F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long")) for k in range(64)]
    summed = df.select(*key, F.explode("runs").alias("run")).groupBy(*key).agg(*sums)
    return summed.select(*key, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def _blocks(fingerprint: str) -> Column:
    """The four blocks, each with its number in front."""
    part = lambda k: F.shiftrightunsigned(F.col(fingerprint), 16 * k).bitwiseAND(F.lit(0xFFFF)) + (k << 16)
    return F.array(*(part(k) for k in range(4)))


def _weighted(runs: str) -> Column:
    """Distinct runs with how often each occurs."""
    return F.transform(F.array_distinct(runs), lambda r: F.struct(r.alias("run"), F.size(F.filter(runs, lambda x: x == r)).alias("n")))


def _similarity(a: str, b: str) -> Column:
    """Shared weight over united weight of two lists of runs."""
    times = lambda runs, r: F.size(F.filter(runs, lambda x: x == r))
    shared = F.aggregate(_weighted(a), F.lit(0), lambda s, w: s + F.least(w["n"], times(F.col(b), w["run"])))
    return shared / (F.size(a) + F.size(b) - shared)


def _telling_runs(items: DataFrame, seen: DataFrame, threshold: float) -> DataFrame:
    """``run``, ``n_words``, ``item_id``: of each item the runs rarest in ``seen``, one more than a similar passage can lack."""
    spare = F.size("runs") - F.ceil(F.size("runs") * F.lit(threshold) - 1e-9) + 1
    runs = items.select("item_id", "n_words", F.xxhash64("runs").alias("version"), spare.alias("spare"), F.explode("runs").alias("run"))
    often = seen.groupBy("run").agg(F.count("*").alias("often"))
    rarest = Window.partitionBy("item_id", "version").orderBy(F.coalesce("often", F.lit(0)), "run")
    ranked = runs.join(often, "run", "left").withColumn("rank", F.row_number().over(rarest))
    return ranked.where("rank <= spare").select("run", "n_words", "item_id").distinct()


def benchmark_passages(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that repeat an item of ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and ``similarity`` (``threshold`` or more), for each document and item the
    most similar passage, the first of equals.  Null texts and items under five words match nothing.
    """
    docs = docs.select("doc_id", "text")
    items = items.select("item_id", _words("text").alias("words")).select("item_id", F.size("words").alias("n_words"), _runs("words").alias("runs"))
    items = stored(items.where(F.size("runs") > 0).distinct(), "items")
    places = items.select("n_words", F.posexplode("runs").alias("place", "run")).distinct()
    sought = stored(places.select("run").distinct(), "runs")
    if sought.count() <= BROADCAST_RUNS:
        sought = F.broadcast(sought)
    worded = docs.select("doc_id", _words("text").alias("words"))
    seen = worded.select("doc_id", F.posexplode(_runs("words")).alias("at", "run")).join(sought, "run")
    seen = stored(seen, "seen")
    windows = seen.join(places, "run").select("doc_id", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("first_word"), "n_words").distinct()
    by_doc = windows.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words")).alias("windows"))
    cut = docs.join(by_doc, "doc_id").select("doc_id", _words("text").alias("words"), "windows")
    cut = cut.select("doc_id", "words", F.explode("windows").alias("w")).select(
        "doc_id", "w.first_word", "w.n_words", F.slice("words", F.col("w.first_word") + 1, F.col("w.n_words")).alias("words")
    )
    cut = stored(cut.select("doc_id", "first_word", "n_words", _runs("words").alias("runs")), "windows")
    key = ["doc_id", "first_word", "n_words"]
    errors = [sum(1 << b for b in bits) for n in range(_BLOCK_ERRORS + 1) for bits in combinations(range(16), n)]
    index = _simhash(items, "item_id", "n_words").select("item_id", "n_words", F.col("fingerprint").alias("theirs"), F.explode(_blocks("fingerprint")).alias("block"))
    index = index.withColumn("error", F.explode(F.lit(errors))).withColumn("block", F.col("block").bitwiseXOR(F.col("error"))).drop("error")
    near = _simhash(cut, *key).withColumn("block", F.explode(_blocks("fingerprint"))).join(index, ["block", "n_words"])
    near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("theirs"))) <= RADIUS).select(*key, "item_id")
    telling = stored(_telling_runs(items, seen, threshold), "telling-runs")
    if telling.count() <= BROADCAST_RUNS:
        telling = F.broadcast(telling)
    sharing = cut.select(*key, F.explode("runs").alias("run")).join(telling, ["run", "n_words"]).select(*key, "item_id")
    both = near.union(sharing).distinct().join(cut, key).join(items.select("item_id", F.col("runs").alias("item_runs")), "item_id")
    alike = both.withColumn("similarity", _similarity("runs", "item_runs")).where(F.col("similarity") >= threshold)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), "n_words")).alias("best")
    found = alike.groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.similarity")
