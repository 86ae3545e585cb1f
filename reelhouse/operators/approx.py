"""Approximate reports with bounded error and bounded memory.

Each uses a mergeable sketch that Spark aggregates partially on every task
and merges after the shuffle, so memory per group is fixed however many
events it covers, and results do not depend on row order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import event_date

# Relative standard deviation of the HyperLogLog++ counters.  At 1% a 5%
# error is five standard deviations; small groups are counted almost exactly
# by the sketch's sparse (linear-counting) range.
DISTINCT_RSD = 0.01
# Base-2 logarithm of the registers for the many small user-day groups: 5% is
# six standard deviations.  A sketch lists what it has seen until that would
# take more room than registers, so a small group needs only a few bytes.
SMALL_GROUP_LG_K = 14
# Rank accuracy of the quantile summaries: 1/10000 of n, well inside 1%.
QUANTILE_ACCURACY = 10000
# Upper limit of the frequent-items sketch.
MOST_TRACKED_TITLES = 1_000_000


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(event_date("event_ts").alias("event_date"))
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est_active_users"))
    )


def approx_title_reach(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est_viewers"))
    )


def approx_distinct_titles_per_user_day(events: DataFrame) -> DataFrame:
    # The sketch would skip an empty text; its hash is a value like any other.
    title = F.when(F.col("content_id").isNotNull(), F.xxhash64("content_id"))
    return events.groupBy("user_id", event_date("event_ts").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(title, SMALL_GROUP_LG_K)).cast("double").alias("est_distinct_titles")
    )


def approx_watch_quantiles(events: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile per genre from Greenwald-Khanna summaries."""
    vals = events.where(F.col("watch_seconds").isNotNull() & ~F.col("event_type").eqNullSafe("play_start"))
    q = F.percentile_approx("watch_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return vals.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "genre", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_top_titles(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all events, from a frequent-items sketch.

    A sketch that tracks ``m`` titles miscounts by less than ``3.5 / m`` of all events, so tracking ``70 / share`` titles keeps
    the error under ``0.05 * share``.  Reporting titles whose estimate reaches ``0.95 * share`` therefore keeps every
    title at or above the share and none below ``0.9 * share``.  The sketch can't track more than a million titles.
    """
    tracked = math.ceil(70 / share)
    if tracked > MOST_TRACKED_TITLES:
        raise ValueError(f"share must be at least {70 / MOST_TRACKED_TITLES}")
    rows = events.where(F.col("content_id").isNotNull())
    k = int(1 / (0.9 * share)) + 1
    sketch = rows.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(content_id, {k}, {tracked})").alias("_top"),
    )
    items = sketch.select("_n", F.explode("_top").alias("_t"))
    return items.where(F.col("_t.count") >= 0.95 * share * F.col("_n")).select(
        F.col("_t.item").alias("content_id"), F.col("_t.count").cast("double").alias("est_events")
    )
