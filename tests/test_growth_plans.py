"""Plans whose tasks, shuffles and Python calls must not grow with the size of a table's files."""

import datetime as dt
import subprocess
import sys

import pytest
from reelhouse.operators.activity import binge_sessions, user_sessions
from reelhouse.operators.approx import approx_distinct_titles_per_user_day
from reelhouse.operators.dedupe import clean_bronze, latest_events
from reelhouse.operators.serving import serving_feature_delta
from reelhouse.operators.viewings import shared_accounts
from reelhouse.plans import features, reports
from reelhouse.plans.layers import gold_refresh_job
from reelhouse.schemas import GOLD_SCHEMA
from reelhouse.streaming.aggregates import alert_events
from tests.events_fixture import bronze_frame


@pytest.fixture
def silver(spark):
    return clean_bronze(bronze_frame(spark), dt.datetime(2026, 6, 4))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_sorted_only_after_the_exchange(silver):
    lines = plan(latest_events(silver)).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("Sort [" in line for line in lines[:exchange])
    assert not any("Sort [" in line for line in lines[exchange:])


@pytest.mark.parametrize(
    "report",
    [
        features.silver_dedupe_across_runs,
        reports.approx_top_titles,
        reports.approx_daily_active_users,
        reports.approx_title_reach,
        reports.content_catalog_conflicts,
        reports.genre_daily_share,
        reports.genre_pivot_per_user,
        reports.new_users_per_day,
        reports.user_device_mix,
    ],
)
def test_reports_never_sort_events_where_they_are_read(spark, silver, tmp_path, report):
    silver.write.parquet(f"{tmp_path}/silver_events.parquet")
    lines = plan(report(spark, str(tmp_path))).splitlines()
    spread = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert "Scan parquet" in lines[-1]
    assert not any("Sort [" in line for line in lines[spread:])


def test_sessions_bound_the_rows_a_shuffling_task_holds():
    script = (
        "from reelhouse.session import build_session; "
        "print(build_session('local[1]').sparkContext.getConf().get('spark.shuffle.spill.maxSizeInBytesForSpillThreshold'))"
    )
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True)
    assert done.stdout.split()[-1] == "512m"


def test_short_viewing_rows_keep_their_number_of_partitions(silver):
    assert "REPARTITION_BY_NUM" in plan(shared_accounts(latest_events(silver)))


def test_alert_actions_follow_from_counts_without_python(spark):
    day = dt.date(2026, 6, 1)
    counts = [("new", day, 0, 1), ("again", day, 0, 2), ("done", day, 1, 1), ("early", day, 1, 1), (None, None, 0, 3)]
    now = spark.createDataFrame(counts, "user_id string, event_date date, completions long, abandons long")
    before = spark.createDataFrame([("again", day, 1), ("done", day, 1), (None, None, 1)], "user_id string, event_date date, abandons long")
    events = alert_events(now, before)
    assert {r.user_id: r.action for r in events.collect()} == {"new": "alert", "again": "update", "done": "withdraw", None: "update"}
    assert "Pandas" not in plan(events)


@pytest.fixture
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_serving_changes_read_each_version_once_and_never_sort_a_users_history(silver, large_tables):
    text = plan(serving_feature_delta(silver, silver))
    events = [line for line in text.splitlines() if "REPARTITION_BY_COL" in line and "Exchange hashpartitioning" in line and "Reused" not in line]
    assert len(events) == 2
    assert "ShuffledHashJoin" in text


def test_refresh_finds_touched_users_without_sorting_their_history(silver, large_tables):
    class Shown:
        def overwrite(self, df):
            self.plan = plan(df)

    shown = Shown()
    stored = silver.sparkSession.createDataFrame([], GOLD_SCHEMA)
    gold_refresh_job(stored, silver, silver, shown)
    assert "ShuffledHashJoin" in shown.plan


def test_distinct_titles_are_sketched_in_the_size_of_the_group(spark):
    at = dt.datetime(2026, 6, 1, 12)
    rows = [("u", f"t{i}", at) for i in range(9)] + [("u", "t1", at), ("u", "", at), ("u", None, at), ("v", None, at)]
    found = approx_distinct_titles_per_user_day(spark.createDataFrame(rows, "user_id string, content_id string, event_ts timestamp_ntz"))
    assert {r.user_id: r.est_distinct_titles for r in found.collect()} == {"u": 10.0, "v": 0.0}
    assert "approx_count_distinct" not in plan(found)


def test_sessions_shuffle_events_twice_and_join_across_hours(spark):
    at = lambda h, m, s=0: dt.datetime(2026, 6, 1, h, m, s)
    rows = [
        ("u", "a", "play_complete", at(9, 50), 5), ("u", "a", "play_complete", at(10, 20), None), ("u", "b", "abandon", at(10, 50), 7),
        ("u", "b", "play_complete", at(11, 20, 1), None), ("u", None, "play_start", at(11, 20, 1), None), ("v", "a", "play_start", at(10, 0), 1),
        (None, "a", "play_start", at(10, 0), 1), ("u", "a", "play_start", None, 1),
    ]
    events = spark.createDataFrame(rows, "user_id string, content_id string, event_type string, event_ts timestamp_ntz, watch_seconds long")
    sessions = user_sessions(events)
    assert sorted(tuple(r) for r in sessions.collect()) == [
        ("u", at(9, 50), at(10, 50), 3, 12, 2, 2), ("u", at(11, 20, 1), at(11, 20, 1), 2, None, 1, 1), ("v", at(10, 0), at(10, 0), 1, 1, 1, 0)
    ]
    assert [tuple(r) for r in binge_sessions(events, min_completions=2).collect()] == [("u", at(9, 50), at(10, 50), 2, 1, 12)]
    assert plan(user_sessions(events)).count("Exchange hashpartitioning") == 2
