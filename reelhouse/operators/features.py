"""Per-user, per-day features and the genre-affinity rules behind them.

All inputs are deduplicated events (see ``dedupe.latest_events``).  Every
aggregate groups on at least the user plus one more column, or runs on an
already aggregated per-user table, so a single very active account is spread
by Spark's partial (map-side) aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import churn_flag, count_where, event_date, safe_share
from reelhouse.operators.dedupe import latest_events as dedupe_events

DAILY_COLUMNS = [
    "user_id",
    "event_date",
    "total_watch_seconds",
    "distinct_titles_watched",
    "completions",
    "abandons",
]

FEATURE_COLUMNS = DAILY_COLUMNS + ["top_genre", "genre_affinity_score", "churn_risk_flag"]


def with_event_date(events: DataFrame, ts: str = "event_ts") -> DataFrame:
    return events.withColumn("event_date", event_date(ts))


def daily_metrics(events: DataFrame) -> DataFrame:
    """Watch time, distinct titles, completions and abandons per user and day.

    NULL user and NULL day are groups of their own; days without events have
    no row.  The three measures share one aggregation with one distinct count.
    """
    return (
        with_event_date(events)
        .groupBy("user_id", "event_date")
        .agg(
            F.sum("watch_seconds").alias("total_watch_seconds"),
            F.count_distinct("content_id").alias("distinct_titles_watched"),
            count_where(F.col("event_type") == "play_complete").alias("completions"),
            count_where(F.col("event_type") == "abandon").alias("abandons"),
        )
    )


def daily_watch_metrics(events: DataFrame) -> DataFrame:
    """Daily metrics plus the one-day churn-risk flag."""
    return daily_metrics(events).withColumn("churn_risk_flag", churn_flag())


def genre_watch_time(events: DataFrame) -> DataFrame:
    """All-time seconds per user and genre; a NULL genre is its own group."""
    return events.groupBy("user_id", "genre").agg(F.sum("watch_seconds").alias("genre_watch_seconds"))


def genre_shares(events: DataFrame) -> DataFrame:
    """Each genre's share of the user's all-time watch seconds; the NULL user is a group too.

    The user total is a window sum over the already aggregated (user, genre)
    rows, which avoids a second aggregation of the events and a join.
    """
    genre_time = genre_watch_time(events)
    per_user = Window.partitionBy("user_id")
    return (
        genre_time.withColumn("user_watch_seconds", F.sum("genre_watch_seconds").over(per_user))
        .withColumn("genre_affinity_score", safe_share("genre_watch_seconds", "user_watch_seconds"))
        .select("user_id", "genre", "genre_watch_seconds", "user_watch_seconds", "genre_affinity_score")
    )


def genre_affinity(events: DataFrame) -> DataFrame:
    """Genre shares of non-NULL users.

    The NULL-user group is dropped after aggregating, so the plan over the
    deduplicated events stays identical to the other branches that read them
    and Spark reuses their shuffle.
    """
    return genre_shares(events).where(F.col("user_id").isNotNull())


def top_genre_by_share(affinity: DataFrame) -> DataFrame:
    """One row per user: the highest share (NULL last), ties to the smallest genre, NULL genre last."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("genre_affinity_score").desc_nulls_last(), F.col("genre").asc_nulls_last()
    )
    return (
        affinity.withColumn("_genre_rank", F.row_number().over(w))
        .where(F.col("_genre_rank") == 1)
        .select("user_id", F.col("genre").alias("top_genre"), "genre_affinity_score")
    )


def user_top_genre(events: DataFrame) -> DataFrame:
    return top_genre_by_share(genre_affinity(events))


def _top_genre_any_user(events: DataFrame) -> DataFrame:
    # Includes the NULL user, whose row never matches the equality join below.
    return top_genre_by_share(genre_shares(events))


def rank_genres(events: DataFrame) -> DataFrame:
    """Every genre of every user ranked by all-time seconds (NULL last), then genre (NULL last)."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("genre_watch_seconds").desc_nulls_last(), F.col("genre").asc_nulls_last()
    )
    return genre_watch_time(events).withColumn("genre_rank", F.row_number().over(w))


def _attach_per_user(daily: DataFrame, per_user: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join per-user columns onto daily rows; a NULL user gets NULLs.

    The join is null-safe and the NULL user's values are blanked afterwards.
    A plain equality join would make Spark infer ``user_id IS NOT NULL`` on
    the per-user side and push it into that side's scan; the two branches
    over the deduplicated events would then differ and Spark could not reuse
    the deduplication shuffle of one for the other.
    """
    other = per_user.withColumnRenamed("user_id", "_per_user_id")
    joined = daily.join(other, daily["user_id"].eqNullSafe(other["_per_user_id"]), "left")
    known = F.col("user_id").isNotNull()
    return joined.select(*daily.columns, *[F.when(known, F.col(c)).alias(c) for c in cols])


def user_features(events: DataFrame) -> DataFrame:
    """The daily feature table: daily metrics, all-time top genre with its share, churn flag.

    The top genre is computed over the user's whole history, so a row for an
    early day also reflects later viewing; ``top_genre_as_of_day`` is the
    look-ahead-free variant.  A NULL user matches no top genre.
    """
    daily = daily_watch_metrics(events)
    top = _top_genre_any_user(events)
    return project_features(_attach_per_user(daily, top, ["top_genre", "genre_affinity_score"]))


def project_features(df: DataFrame, with_score: bool = True) -> DataFrame:
    """The published feature columns in order; without the score for the warehouse view."""
    cols = FEATURE_COLUMNS if with_score else [c for c in FEATURE_COLUMNS if c != "genre_affinity_score"]
    return df.select(*cols)


def attach_ranked(daily: DataFrame, ranked: DataFrame, rank: int = 1, rank_col: str = "genre_rank") -> DataFrame:
    """Left-join the rank-``rank`` row of a per-user ranking; the rank test sits in the join condition.

    Days of users without such a row survive with NULLs, as a filter after
    the join would not allow.
    """
    r = ranked.withColumnRenamed("user_id", "_ranked_user")
    cond = daily["user_id"].eqNullSafe(r["_ranked_user"]) & (r[rank_col] == rank)
    return daily.join(r, cond, "left").drop("_ranked_user", rank_col)


def feature_view_frame(events: DataFrame) -> DataFrame:
    """Daily features with the seconds-ranked top genre and no score column."""
    daily = daily_watch_metrics(events)
    ranked = rank_genres(events).select("user_id", F.col("genre").alias("_top"), "genre_rank")
    joined = attach_ranked(daily, ranked)
    # A NULL user matches no ranked genre.
    joined = joined.withColumn("top_genre", F.when(F.col("user_id").isNotNull(), F.col("_top"))).drop("_top")
    return project_features(joined, with_score=False)


def attach_daily_feature(daily: DataFrame, other: DataFrame) -> DataFrame:
    """One-to-one left join of another per-user-day table; NULL user and NULL day match themselves."""
    o = other.withColumnRenamed("user_id", "_o_user").withColumnRenamed("event_date", "_o_day")
    cond = daily["user_id"].eqNullSafe(o["_o_user"]) & daily["event_date"].eqNullSafe(o["_o_day"])
    return daily.join(o, cond, "left").drop("_o_user", "_o_day")


def preview(features: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows by user, then day, NULLs first; a distributed top-n, not a full sort."""
    return features.orderBy(F.col("user_id").asc_nulls_first(), F.col("event_date").asc_nulls_first()).limit(n)


def trailing_churn_flag(daily: DataFrame, days: int = 7) -> DataFrame:
    """Churn rule over the trailing ``days`` calendar days ending on each active day.

    The window runs over the per-user daily rows (at most one per day), so its
    size is bounded by the calendar, not by the number of events.
    """
    w = Window.partitionBy("user_id").orderBy(F.unix_date("event_date")).rangeBetween(1 - days, 0)
    dated = F.col("event_date").isNotNull()
    return (
        daily.withColumn(
            "window_completions", F.when(dated, F.sum("completions").over(w)).otherwise(F.col("completions"))
        )
        .withColumn("window_abandons", F.when(dated, F.sum("abandons").over(w)).otherwise(F.col("abandons")))
        .withColumn("trailing_churn_flag", churn_flag("window_completions", "window_abandons"))
        .select("user_id", "event_date", "window_completions", "window_abandons", "trailing_churn_flag")
    )


def feature_drift_report(features: DataFrame) -> DataFrame:
    """Per day: how the Gold features are distributed, to catch upstream breaks before training.

    Exact, mergeable aggregates only (counts, sums, extremes, moments), so the
    report is one partial-aggregated pass over the feature table.
    """
    secs = F.col("total_watch_seconds")
    return features.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        count_where(secs.isNull()).alias("null_watch_rows"),
        F.avg(secs).alias("mean_watch_seconds"),
        F.stddev_samp(secs).alias("stddev_watch_seconds"),
        F.min(secs).alias("min_watch_seconds"),
        F.max(secs).alias("max_watch_seconds"),
        F.avg("distinct_titles_watched").alias("mean_titles"),
        F.avg(F.col("churn_risk_flag").cast("double")).alias("churn_share"),
        F.avg(F.col("top_genre").isNull().cast("double")).alias("null_top_genre_share"),
        F.avg("genre_affinity_score").alias("mean_affinity_score"),
    )


QUANTILE_FEATURES = ["total_watch_seconds", "distinct_titles_watched", "completions", "abandons", "genre_affinity_score"]


def feature_quantile_drift(features: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day and numeric feature: exact count, mean and spread beside approximate median and 99th percentile.

    The quantile summaries are values that occur, at most ``1 / accuracy`` of the rows off in rank.  They are built on
    every task and merged, so a day's rows never meet; NULLs enter no statistic.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in QUANTILE_FEATURES]))
    values = features.select("event_date", each.alias("each")).select("event_date", "each.*")
    return (
        values.groupBy("event_date", "feature")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.percentile_approx("value", [0.5, 0.99], accuracy).alias("p"),
        )
        .select("event_date", "feature", "n", "mean", "stddev", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p99"))
    )


def late_event_impact(silver: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per event day: how many user-days the first daily build got wrong because of late events.

    The first build after day D sees the Silver copies ingested before the
    end of day D + ``grace_days``; the final state sees every copy.  Both are
    deduplicated the same way (latest copy wins) and compared per user-day,
    NULL user and NULL day included; a user-day absent from the first build
    counts as changed.  The cutoff depends only on each row's own event day,
    so both versions come from one scan without any join of rows.
    """
    day = event_date("event_ts")
    cutoff = F.date_add(day, grace_days + 1).cast("timestamp_ntz")
    on_time = F.col("event_ts").isNull() | (F.col("bronze_ingested_at") < cutoff)
    early = daily_metrics(dedupe_events(silver.where(on_time)))
    final = daily_metrics(dedupe_events(silver))
    late_rows = (
        silver.where(~on_time)
        .groupBy(day.alias("event_date"))
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    e = early.select(*[F.col(c).alias(f"_e_{c}") for c in early.columns], F.lit(True).alias("_e_present"))
    keys = e["_e_user_id"].eqNullSafe(final["user_id"]) & e["_e_event_date"].eqNullSafe(final["event_date"])
    joined = final.join(e, keys, "left")
    measures = ["total_watch_seconds", "distinct_titles_watched", "completions", "abandons"]
    same = F.coalesce(F.col("_e_present"), F.lit(False))
    for m in measures:
        same = same & F.col(m).eqNullSafe(F.col(f"_e_{m}"))
    per_day = joined.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("user_days"),
        count_where(~same).alias("user_days_changed"),
        (F.coalesce(F.sum("total_watch_seconds"), F.lit(0)) - F.coalesce(F.sum("_e_total_watch_seconds"), F.lit(0))).alias(
            "late_watch_seconds"
        ),
    )
    return per_day.join(late_rows, per_day["event_date"].eqNullSafe(late_rows["event_date"]), "left").select(
        per_day["event_date"], "user_days", "user_days_changed",
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"), "late_watch_seconds",
    )
