"""Feature reports over deduplicated Silver events (no writes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import features as feat
from reelhouse.plans.common import events, silver


def daily_watch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and day: watch seconds, distinct titles, completions, abandons, churn flag."""
    return feat.daily_watch_metrics(events(spark, tables_dir))


def genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and genre: all-time seconds and the genre's share of the user's total."""
    return feat.genre_affinity(events(spark, tables_dir))


def user_top_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: the genre with the largest all-time share, and that share."""
    return feat.user_top_genre(events(spark, tables_dir))


def genre_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre of every user ranked by all-time seconds."""
    return feat.rank_genres(events(spark, tables_dir))


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily user feature table, computed without writing it."""
    return feat.user_features(events(spark, tables_dir))


def feature_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` feature rows by user and day, NULLs first."""
    return feat.preview(feat.user_features(events(spark, tables_dir)), n)


def trailing_churn_flag(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """The churn rule over a trailing window of ``days`` calendar days."""
    return feat.trailing_churn_flag(feat.daily_metrics(events(spark, tables_dir)), days)


def silver_dedupe_across_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with every event once over all runs, all columns unchanged."""
    return events(spark, tables_dir)


def silver_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver(spark, tables_dir).agg(F.count(F.lit(1)).alias("rows"))
