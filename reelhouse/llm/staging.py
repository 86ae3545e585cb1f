"""Intermediate tables and connected components for multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import new_work_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FILTER_WORDS = 1 << 18


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and frees the shuffle files
    of the finished step at once instead of when the driver next collects garbage.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def chosen(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``column`` is among ``ids`` (one column of whole numbers).

    Wide rows that are not chosen should not be shuffled just to find that out.  So a
    bitmap of hashed ids, of at most ``_FILTER_WORDS`` rows of 64 bits whatever the
    number of ids, first turns most of them away in place; the join then decides.
    """
    ids = ids.toDF(column)
    bit = F.xxhash64(column)
    word, place = F.pmod(bit, F.lit(_FILTER_WORDS)), F.pmod(F.shiftright(bit, 32), F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    bitmap = ids.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    likely = df.join(F.broadcast(bitmap), (word == F.col("_word")) & (F.getbit("_bits", place) == 1), "left_semi")
    return likely.join(ids, column, "left_semi")


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node reachable over ``edges`` (``a``, ``b``).

    Each round every node joins its neighbour of lowest random priority, twice
    over, and the edges are redrawn between the joined nodes.  A constant share
    of the nodes vanishes per round, whatever the shape of the graph, so long
    chains take logarithmically many rounds too.  Only grouped minima are
    shuffled by node: a node with very many neighbours is pre-aggregated.
    """
    edges = stored(edges.select("a", "b").where("a <> b"), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = stored(nodes.select("node", F.col("node").alias("root")), "labels")
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(step)).alias("p"), F.col(c).alias("n"))
        nearest = both.groupBy("a").agg(F.min(rank("b")).alias("m"))
        parent = stored(nearest.select("a", F.least(rank("a"), "m")["n"].alias("up")), "parents")
        above = parent.select(F.col("a").alias("up"), F.col("up").alias("top"))
        parent = stored(parent.join(above, "up").select("a", "top"), "parents")
        side = lambda c, to: parent.select(F.col("a").alias(c), F.col("top").alias(to))
        moved = edges.join(side("a", "x"), "a").join(side("b", "y"), "b").where("x <> y")
        edges = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        labels = stored(
            labels.join(side("root", "top"), "root", "left").select("node", F.coalesce("top", "root").alias("root")), "labels"
        )
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
