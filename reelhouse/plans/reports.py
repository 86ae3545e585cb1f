"""Activity, title, approximate, quality, governance and model reports by table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import activity, approx, cooccurrence, governance, models, quality, serving, titles, viewings
from reelhouse.operators.dedupe import clean_bronze, rows_after
from reelhouse.operators.features import daily_metrics, daily_watch_metrics, user_features
from reelhouse.operators.features import feature_drift_report as feature_drift
from reelhouse.operators.features import feature_quantile_drift as quantile_drift
from reelhouse.operators.features import late_event_impact as late_impact
from reelhouse.plans.common import bronze, events, silver, silver_mark
from reelhouse.sources.tables import read_table

DEFAULT_SALT = "reelhouse"


# Sessions and activity


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions per user, split at idle gaps longer than ``gap_minutes``."""
    return activity.user_sessions(events(spark, tables_dir), gap_minutes)


def binge_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30, min_completions: int = 3) -> DataFrame:
    """Sessions with at least ``min_completions`` completed titles."""
    return activity.binge_sessions(events(spark, tables_dir), gap_minutes, min_completions)


def rolling_7day_watch(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per user and active day: seconds, active days and completions over the trailing ``days`` days."""
    return activity.rolling_watch(daily_metrics(events(spark, tables_dir)), days)


def weekly_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and Monday-started week: seconds, active days, events, completions, abandons, titles."""
    return activity.weekly_user_features(events(spark, tables_dir))


def top_genre_as_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top genre and share per user and day from that user's events up to the day (no look-ahead)."""
    return activity.top_genre_as_of_day(events(spark, tables_dir))


def dense_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A zero-filled daily series per user from first to last active day, with days since activity."""
    return activity.dense_daily_features(events(spark, tables_dir))


def user_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user over the whole history: first and last event, active days, totals."""
    return activity.user_lifetime_summary(events(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, events and seconds per calendar day of event time."""
    return activity.daily_active_users(events(spark, tables_dir))


def new_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users first seen on each day and the running total of users seen."""
    return activity.new_users_per_day(events(spark, tables_dir))


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-week cohort active in each later week."""
    return activity.retention_cohorts(events(spark, tables_dir))


def reactivated_users(spark: SparkSession, tables_dir: str, gap_days: int = 7) -> DataFrame:
    """Active days that follow a gap of at least ``gap_days`` days without activity."""
    return activity.reactivated_users(events(spark, tables_dir), gap_days)


def churn_streaks(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """Runs of consecutive churn-flagged days of at least ``min_days`` days."""
    return activity.churn_streaks(daily_watch_metrics(events(spark, tables_dir)), min_days)


def user_device_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and device: events, seconds and the device's share of the user's events."""
    return activity.user_device_mix(events(spark, tables_dir))


def heavy_viewers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` users with the most watch seconds, ranked."""
    return activity.heavy_viewers(events(spark, tables_dir), k)


# Titles, genres and devices


def title_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: distinct viewers, events and seconds over all time."""
    return titles.title_reach(events(spark, tables_dir))


def title_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title and day: starts, completions, abandons, viewers, seconds and completion rate."""
    return titles.title_daily_engagement(events(spark, tables_dir))


def title_completion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: distinct starters, completers, abandoners without completion, completion rate."""
    return titles.title_completion_funnel(events(spark, tables_dir))


def top_titles_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-watched titles of each day, ranked."""
    return titles.top_titles_per_day(events(spark, tables_dir), k)


def co_watched_title_pairs(spark: SparkSession, tables_dir: str, min_users: int = 5) -> DataFrame:
    """Title pairs with at least ``min_users`` shared viewers."""
    return cooccurrence.co_watched_title_pairs(events(spark, tables_dir), min_users)


def abandon_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abandons per genre in five-minute buckets of watch time."""
    return titles.abandon_time_histogram(events(spark, tables_dir))


def hourly_viewing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, seconds and users by hour of day and genre."""
    return titles.hourly_viewing_profile(events(spark, tables_dir))


def genre_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's share of the day's watch seconds."""
    return titles.genre_daily_share(events(spark, tables_dir))


def device_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and device: events, distinct users and seconds."""
    return titles.device_daily_usage(events(spark, tables_dir))


def genre_pivot_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per user with seconds per known genre, the rest and the total."""
    return titles.genre_pivot_per_user(events(spark, tables_dir))


def engagement_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, users and seconds rolled up day-genre-device, day-genre, day and total."""
    return titles.engagement_rollup(events(spark, tables_dir))


def genre_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of consecutive title starts from one genre to the next, with the share per origin."""
    return titles.genre_transitions(events(spark, tables_dir))


def watch_seconds_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of seconds per genre, play starts excluded."""
    return titles.watch_seconds_percentiles(events(spark, tables_dir))


# Approximate


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per day (HyperLogLog++)."""
    return approx.approx_daily_active_users(events(spark, tables_dir))


def approx_title_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct viewers per title (HyperLogLog++)."""
    return approx.approx_title_reach(events(spark, tables_dir))


def approx_watch_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of seconds per genre."""
    return approx.approx_watch_quantiles(events(spark, tables_dir))


def approx_top_titles(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all events, from a frequent-items sketch."""
    return approx.approx_top_titles(events(spark, tables_dir), share)


def approx_distinct_titles_per_user_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles per user and day (HyperLogLog++)."""
    return approx.approx_distinct_titles_per_user_day(events(spark, tables_dir))


# Quality and lineage


def landing_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON key spellings the producers send, with line and file counts and value types."""
    return quality.landing_key_inventory(read_table(spark, tables_dir, "landing_lines"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing window: rows, unparseable times, late and ahead rows, worst lateness."""
    return quality.late_arrival_report(bronze(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and run: rows, distinct rows, distinct events, events seen before."""
    return quality.duplicate_delivery_report(bronze(spark, tables_dir))


def redelivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered in several runs, and whether later copies changed seconds or device."""
    return quality.redelivery_corrections(bronze(spark, tables_dir))


def silver_crash_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that reached Silver while Silver's mark stayed behind them."""
    return quality.silver_crash_audit(silver(spark, tables_dir), bronze(spark, tables_dir), silver_mark(spark, tables_dir))


def lineage_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: Bronze rows, Silver rows, files read, and whether the mark covers the run."""
    return quality.lineage_by_run(bronze(spark, tables_dir), silver(spark, tables_dir), silver_mark(spark, tables_dir))


def silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: events missing from Silver, unexpected, repeated or altered against its Bronze rows."""
    return quality.silver_reconciliation(bronze(spark, tables_dir), silver(spark, tables_dir), silver_mark(spark, tables_dir))


def ingestion_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: delays from landing window to Bronze and from Bronze to Silver."""
    return quality.ingestion_latency_report(bronze(spark, tables_dir), silver(spark, tables_dir))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each layer and of the work pending between them."""
    return quality.stage_row_counts(
        read_table(spark, tables_dir, "landing_lines"),
        bronze(spark, tables_dir),
        silver(spark, tables_dir),
        silver_mark(spark, tables_dir),
    )


def silver_pending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows after Silver's saved mark."""
    return rows_after(bronze(spark, tables_dir), silver_mark(spark, tables_dir))


def next_silver_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver's current mark, the pending rows and the mark after processing them."""
    return quality.next_silver_mark(bronze(spark, tables_dir), silver_mark(spark, tables_dir))


# Governance


def partner_row_filter(spark: SparkSession, tables_dir: str, principal: str | None = None) -> DataFrame:
    """Silver rows of the titles granted to ``principal`` (by default the first principal by name)."""
    grants = read_table(spark, tables_dir, "content_grants")
    if principal is None:
        first = grants.agg({"principal": "min"}).collect()[0][0]
        principal = first or ""
    return governance.filter_by_entitlement(silver(spark, tables_dir), grants, principal)


def mask_tagged_columns(
    spark: SparkSession, tables_dir: str, allowed: tuple[str, ...] = ("lineage",), salt: str = DEFAULT_SALT
) -> DataFrame:
    """Silver with tagged columns the reader may not see hashed (pseudonymous ids) or NULL."""
    tags = governance.column_tags_for(read_table(spark, tables_dir, "column_tags"), "silver_events")
    return governance.mask_tagged(silver(spark, tables_dir), tags, set(allowed), salt)


# Models


def user_taste_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """K-means taste segments of users' genre-share vectors."""
    return models.user_taste_clusters(events(spark, tables_dir), k)


def title_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top-``n`` unseen titles per user from implicit-feedback ALS."""
    return models.title_recommendations(events(spark, tables_dir), n)


def churn_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability for every user-day from a logistic regression on the daily features."""
    return models.churn_risk_model(events(spark, tables_dir))


# Added monitoring reports


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day distribution summaries of the Gold features."""
    return feature_drift(user_features(events(spark, tables_dir)))


def content_catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose title text or genre differs between their events."""
    return titles.content_catalog_conflicts(events(spark, tables_dir))


def late_event_impact(spark: SparkSession, tables_dir: str, grace_days: int = 1) -> DataFrame:
    """Per event day: user-days whose first daily build was changed by events that arrived later."""
    return late_impact(silver(spark, tables_dir), grace_days)


# Simultaneous viewings and serving rows


def peak_concurrent_viewings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: the most viewings at one time, and when that was first reached."""
    return viewings.peak_concurrent_viewings(events(spark, tables_dir))


def shared_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users watching on several devices at once: how many, for how long, on how many days."""
    return viewings.shared_accounts(events(spark, tables_dir))


def serving_feature_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose latest features change through the pending Bronze increment, with the new row."""
    pending = clean_bronze(rows_after(bronze(spark, tables_dir), silver_mark(spark, tables_dir)))
    return serving.serving_feature_delta(silver(spark, tables_dir), pending)


def feature_quantile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and numeric Gold feature: mean, spread, approximate median and 99th percentile."""
    return quantile_drift(user_features(events(spark, tables_dir)))


def labelled_churn_features(spark: SparkSession, tables_dir: str, horizon_days: int = 7) -> DataFrame:
    """Daily user features without look-ahead, with whether the user then stayed away for ``horizon_days``."""
    dated = silver(spark, tables_dir).where("user_id is not null")
    last = dated.agg(F.max(F.to_date("event_ts"))).collect()[0][0]
    return activity.labelled_churn_features(events(spark, tables_dir), last, horizon_days)
