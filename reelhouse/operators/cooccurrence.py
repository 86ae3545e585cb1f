"""Titles watched by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def co_watched_title_pairs(events: DataFrame, min_users: int = 5, blocks: int = 64) -> DataFrame:
    """Pairs of different titles (``title_a < title_b``) with at least ``min_users`` shared viewers.

    A user watched a title when some event has both ids and positive seconds.
    Every user counts, however active.  Titles with fewer viewers than
    ``min_users`` cannot be in a pair and are left out first.  The rest are
    dealt into ``blocks`` by hash, and a user's titles meet block by block:
    each pair of blocks is spread to a task of its own, so a user who saw
    everything keeps many tasks busy instead of one, and a task adds up its
    pairs before they are shuffled.
    """
    watched = (
        events.where(F.col("user_id").isNotNull() & F.col("content_id").isNotNull() & (F.col("watch_seconds") > 0))
        .select("user_id", "content_id")
        .distinct()
    )
    seen_enough = watched.groupBy("content_id").agg(F.count("*").alias("viewers")).where(F.col("viewers") >= min_users)
    block = F.pmod(F.xxhash64("content_id"), F.lit(blocks)).alias("block")
    lists = watched.join(seen_enough, "content_id").groupBy("user_id", block).agg(F.collect_list("content_id").alias("titles"))
    left = lists.select("user_id", F.col("block").alias("block_a"), F.col("titles").alias("titles_a"))
    right = lists.select("user_id", F.col("block").alias("block_b"), F.col("titles").alias("titles_b"))
    # A fixed number of partitions: the rows are few but each stands for many pairs.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = left.join(right, "user_id").where("block_a <= block_b").repartition(tasks, "block_a", "block_b")
    pairs = met.withColumn("a", F.explode("titles_a")).withColumn("b", F.explode("titles_b"))
    # Inside one block every pair comes up in both orders, and each title with itself.
    pairs = pairs.where("block_a < block_b OR a < b")
    return (
        pairs.groupBy(F.least("a", "b").alias("title_a"), F.greatest("a", "b").alias("title_b"))
        .agg(F.count("*").alias("shared_users"))
        .where(F.col("shared_users") >= min_users)
    )
