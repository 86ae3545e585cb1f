"""User activity reports: sessions, rolling windows, cohorts and streaks.

Row-level windows over a user's events go through ``sequences`` so they stay
balanced when one account dominates.  Windows over per-user *daily* or
*weekly* rows are bounded by the calendar (at most one row per day), so they
partition by user directly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.columns import count_where, event_date, safe_share
from reelhouse.operators.features import daily_watch_metrics
from reelhouse.operators.sequences import DEFAULT_CHUNK_SECONDS, seconds_since_epoch, time_chunks


def _dated_users(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())


def week_start(day) -> F.Column:
    """The Monday on or before a date."""
    day = F.col(day) if isinstance(day, str) else day
    return F.next_day(F.date_sub(day, 7), "Mon")


def sessionize(events: DataFrame, gap_minutes: int = 30, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row per viewing session: its bounds, counts, seconds and titles.

    A gap of exactly ``gap_minutes`` continues the session and equal times stay
    together.  Rows with NULL user or time are left out.

    Each user's time is cut into chunks, and the events of a chunk are first
    summed up into pieces without a longer gap.  Only the pieces, whose number
    in a chunk is bounded by its length, meet per user, where neighbours with
    a short gap between them are joined into sessions.
    """
    rows = time_chunks(_dated_users(events), "event_ts", chunk_seconds)
    done = F.col("event_type") == "play_complete"
    pieces = (
        _number_sessions(rows, ["user_id", "_chunk"], "event_ts", "event_ts", gap_minutes)
        .groupBy("user_id", "_chunk", "session_no")
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.sum("watch_seconds").alias("watch_seconds"),
            count_where(done).alias("completions"),
            F.collect_set("content_id").alias("titles"),
            F.collect_set(F.when(done, F.col("content_id"))).alias("titles_completed"),
        )
        .drop("_chunk", "session_no")
    )
    different = lambda c: F.size(F.array_distinct(F.flatten(F.collect_list(c)))).cast("long").alias(c)
    return (
        _number_sessions(pieces, ["user_id"], "session_start", "session_end", gap_minutes)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *[F.sum(c).alias(c) for c in ("events", "watch_seconds", "completions")],
            different("titles"),
            different("titles_completed"),
        )
    )


def _number_sessions(df: DataFrame, keys: list[str], start: str, end: str, gap_minutes: int) -> DataFrame:
    """Add ``session_no``, which rises at each row starting more than ``gap_minutes`` after the one before it."""
    in_time = Window.partitionBy(*keys).orderBy(start)
    gap = seconds_since_epoch(F.col(start)) - seconds_since_epoch(F.lag(end).over(in_time))
    return df.withColumn("_new", F.coalesce(gap > gap_minutes * 60, F.lit(True)).cast("long")).withColumn(
        "session_no", F.sum("_new").over(in_time)
    )


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per viewing session with its bounds, events, seconds, titles and completions."""
    return sessionize(events, gap_minutes).select(
        "user_id", "session_start", "session_end", "events", "watch_seconds", "titles", "completions"
    )


def binge_sessions(events: DataFrame, gap_minutes: int = 30, min_completions: int = 3) -> DataFrame:
    """Sessions with at least ``min_completions`` completions."""
    return (
        sessionize(events, gap_minutes)
        .where(F.col("completions") >= min_completions)
        .select("user_id", "session_start", "session_end", "completions", "titles_completed", "watch_seconds")
    )


def rolling_watch(daily: DataFrame, days: int = 7) -> DataFrame:
    """Watch seconds, active days and completions over the trailing ``days`` calendar days."""
    d = daily.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    w = Window.partitionBy("user_id").orderBy(F.unix_date("event_date")).rangeBetween(1 - days, 0)
    return d.select(
        "user_id",
        "event_date",
        F.sum("total_watch_seconds").over(w).alias("watch_seconds_window"),
        F.count(F.lit(1)).over(w).alias("active_days_window"),
        F.sum("completions").over(w).alias("completions_window"),
    )


def weekly_user_features(events: DataFrame) -> DataFrame:
    """Per user and Monday-started week: seconds, active days, events, completions, abandons, titles."""
    d = _dated_users(events).withColumn("event_date", event_date("event_ts"))
    return (
        d.withColumn("week_start", week_start("event_date"))
        .groupBy("user_id", "week_start")
        .agg(
            F.sum("watch_seconds").alias("total_watch_seconds"),
            F.count_distinct("event_date").alias("active_days"),
            F.count(F.lit(1)).alias("events"),
            count_where(F.col("event_type") == "play_complete").alias("completions"),
            count_where(F.col("event_type") == "abandon").alias("abandons"),
            F.count_distinct("content_id").alias("distinct_titles"),
        )
    )


def top_genre_as_of_day(events: DataFrame) -> DataFrame:
    """Top genre and share per user and active day from that user's rows up to that day.

    Per user, every active day is paired with every genre the user had
    watched by then, which is bounded by days times genres, never by the
    number of events; cumulative seconds then come from windows over those
    small per-user rows.
    """
    d = _dated_users(events).withColumn("event_date", event_date("event_ts"))
    genre_day = d.groupBy("user_id", "genre", "event_date").agg(F.sum("watch_seconds").alias("_s"))
    days = d.select("user_id", "event_date").distinct()
    firsts = genre_day.groupBy("user_id", "genre").agg(F.min("event_date").alias("_first"))
    grid = days.join(firsts, "user_id").where(F.col("_first") <= F.col("event_date")).drop("_first")
    grid = grid.join(
        genre_day.withColumnRenamed("user_id", "_u").withColumnRenamed("genre", "_g").withColumnRenamed("event_date", "_d"),
        (F.col("user_id") == F.col("_u")) & F.col("genre").eqNullSafe(F.col("_g")) & (F.col("event_date") == F.col("_d")),
        "left",
    ).drop("_u", "_g", "_d")
    upto = Window.partitionBy("user_id", "genre").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("_genre_cum", F.sum("_s").over(upto))
    # User total up to the day: the sum of the genre totals on that day.
    day_total = Window.partitionBy("user_id", "event_date")
    grid = grid.withColumn("_user_cum", F.sum("_genre_cum").over(day_total))
    grid = grid.withColumn("genre_affinity_score", safe_share("_genre_cum", "_user_cum"))
    best = Window.partitionBy("user_id", "event_date").orderBy(
        F.col("genre_affinity_score").desc_nulls_last(), F.col("genre").asc_nulls_last()
    )
    return (
        grid.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .select("user_id", "event_date", F.col("genre").alias("top_genre"), "genre_affinity_score")
    )


def labelled_churn_features(events: DataFrame, last_day: _dt.date | None, horizon_days: int = 7) -> DataFrame:
    """What was known of each user at the end of an active day, and whether they then stayed away for ``horizon_days``.

    Every feature comes from events up to the day.  Days whose horizon ends after ``last_day`` have no known outcome and
    are left out.  Windows run over one row per user and day.
    """
    daily = daily_watch_metrics(_dated_users(events))
    by_day = Window.partitionBy("user_id").orderBy(F.unix_date("event_date"))
    week = by_day.rangeBetween(-6, 0)
    next_day = F.lead("event_date").over(by_day)
    known = daily.withColumns(
        {
            "watch_seconds_7d": F.sum("total_watch_seconds").over(week),
            "active_days_7d": F.count("event_date").over(week),
            "became_inactive": F.coalesce(next_day > F.date_add("event_date", horizon_days), F.lit(True)),
        }
    ).where(F.date_add("event_date", horizon_days) <= F.lit(last_day).cast("date"))
    columns = [*daily.columns, "watch_seconds_7d", "active_days_7d", "top_genre", "genre_affinity_score", "became_inactive"]
    return known.join(top_genre_as_of_day(events), ["user_id", "event_date"]).select(*columns)


def dense_daily_features(events: DataFrame) -> DataFrame:
    """A gap-free daily series per user from first to last active day, zero-filled."""
    d = _dated_users(events).withColumn("event_date", event_date("event_ts"))
    daily = d.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("_events"), F.sum("watch_seconds").alias("_secs")
    )
    spans = daily.groupBy("user_id").agg(F.min("event_date").alias("_lo"), F.max("event_date").alias("_hi"))
    calendar = spans.select("user_id", F.explode(F.sequence("_lo", "_hi")).alias("event_date"))
    dense = calendar.join(daily, ["user_id", "event_date"], "left")
    last_active = Window.partitionBy("user_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dense.withColumn("events", F.coalesce("_events", F.lit(0)).cast("long"))
        .withColumn("total_watch_seconds", F.coalesce("_secs", F.lit(0)).cast("long"))
        .withColumn("active", F.col("events") > 0)
        .withColumn("_last", F.max(F.when(F.col("active"), F.col("event_date"))).over(last_active))
        .withColumn("days_since_active", F.datediff("event_date", "_last").cast("int"))
        .select("user_id", "event_date", "events", "total_watch_seconds", "active", "days_since_active")
    )


def user_lifetime_summary(events: DataFrame) -> DataFrame:
    """One row per user (NULL user one group) over their whole history."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.count_distinct(event_date("event_ts")).alias("active_days"),
        F.sum("watch_seconds").alias("total_watch_seconds"),
        F.count_distinct("content_id").alias("distinct_titles"),
        count_where(F.col("event_type") == "play_complete").alias("completions"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users, events and seconds per calendar day of event time."""
    return (
        events.where(F.col("event_ts").isNotNull())
        .groupBy(event_date("event_ts").alias("event_date"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count(F.lit(1)).alias("events"),
            F.sum("watch_seconds").alias("total_watch_seconds"),
        )
    )


def new_users_per_day(events: DataFrame) -> DataFrame:
    """Users first seen on each day and the running total of users seen so far.

    The running total is a window over one row per day, so its single
    partition holds the calendar, not the users.
    """
    firsts = _dated_users(events).groupBy("user_id").agg(F.min(event_date("event_ts")).alias("first_date"))
    per_day = firsts.groupBy("first_date").agg(F.count(F.lit(1)).alias("new_users"))
    upto = Window.orderBy("first_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_users", F.sum("new_users").over(upto))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Share of each first-week cohort active in each later week."""
    weeks = _dated_users(events).select("user_id", week_start(event_date("event_ts")).alias("week")).distinct()
    per_user = Window.partitionBy("user_id")
    weeks = weeks.withColumn("cohort_week", F.min("week").over(per_user))
    weeks = weeks.withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    sizes = weeks.where(F.col("week_offset") == 0).groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = weeks.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return (
        active.join(sizes, "cohort_week")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
        .select("cohort_week", "week_offset", "cohort_users", "active_users", "retention")
    )


def reactivated_users(events: DataFrame, gap_days: int = 7) -> DataFrame:
    """Active days that follow at least ``gap_days`` days after the previous active day."""
    days = _dated_users(events).select("user_id", event_date("event_ts").alias("event_date")).distinct()
    w = Window.partitionBy("user_id").orderBy("event_date")
    return (
        days.withColumn("previous_active_date", F.lag("event_date").over(w))
        .withColumn("days_since_previous", F.datediff("event_date", "previous_active_date").cast("int"))
        .where(F.col("days_since_previous") >= gap_days)
        .select("user_id", "event_date", "previous_active_date", "days_since_previous")
    )


def churn_streaks(daily: DataFrame, min_days: int = 2) -> DataFrame:
    """Runs of consecutive calendar days flagged as churn risk, at least ``min_days`` long."""
    flagged = daily.where(
        F.col("user_id").isNotNull() & F.col("event_date").isNotNull() & F.col("churn_risk_flag")
    )
    w = Window.partitionBy("user_id").orderBy("event_date")
    islands = flagged.withColumn("_anchor", F.date_sub("event_date", F.row_number().over(w)))
    return (
        islands.groupBy("user_id", "_anchor")
        .agg(
            F.min("event_date").alias("streak_start"),
            F.max("event_date").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("streak_days"),
        )
        .where(F.col("streak_days") >= min_days)
        .select("user_id", "streak_start", "streak_end", "streak_days")
    )


def user_device_mix(events: DataFrame) -> DataFrame:
    """Per user and device: events, seconds and the device's share of the user's events."""
    per_user = Window.partitionBy("user_id")
    return (
        events.groupBy("user_id", "device")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("watch_seconds").alias("watch_seconds"))
        .withColumn("event_share", F.col("events") / F.sum("events").over(per_user))
    )


def heavy_viewers(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the most watch seconds, ranked, ties by user id.

    ``orderBy().limit()`` is planned as a distributed top-k: each task keeps
    its best ``k`` and only those reach the final merge.
    """
    totals = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("watch_seconds").alias("total_watch_seconds"), F.count(F.lit(1)).alias("events"))
        .where(F.col("total_watch_seconds").isNotNull())
    )
    top = totals.orderBy(F.col("total_watch_seconds").desc(), F.col("user_id").asc()).limit(k)
    rank = Window.orderBy(F.col("total_watch_seconds").desc(), F.col("user_id").asc())
    return top.withColumn("viewer_rank", F.row_number().over(rank))
