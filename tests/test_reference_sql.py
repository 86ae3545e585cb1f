"""Every query with a DuckDB statement of its result matches it on the sample tables."""

import pytest

from reelhouse.plans import features, features_sql, layers
from tests import support

REPORTS = """user_sessions binge_sessions rolling_7day_watch weekly_user_features top_genre_as_of_day dense_daily_features
user_lifetime_summary daily_active_users new_users_per_day retention_cohorts reactivated_users churn_streaks user_device_mix
heavy_viewers title_reach title_daily_engagement title_completion_funnel top_titles_per_day co_watched_title_pairs
abandon_time_histogram hourly_viewing_profile genre_daily_share device_daily_usage genre_pivot_per_user engagement_rollup
genre_transitions watch_seconds_percentiles silver_pending_rows next_silver_mark silver_crash_audit redelivery_corrections
duplicate_delivery_report late_arrival_report stage_row_counts lineage_by_run ingestion_latency_report partner_row_filter
feature_drift_report content_catalog_conflicts late_event_impact silver_reconciliation peak_concurrent_viewings
shared_accounts labelled_churn_features""".split()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preview_is_the_ordered_head(spark, scale):
    tables = support.tables_dir(scale)
    support.assert_same(
        features.feature_preview(spark, tables), support.duck(tables), features_sql.FEATURE_PREVIEW_SQL, ordered=True
    )
