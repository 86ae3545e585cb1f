"""Golden results on hand-built rows, and the cleaning rules one by one."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelhouse.functions.columns import fill_sentinel, parse_event_time
from reelhouse.operators.dedupe import clean_bronze, dedupe_latest, dedupe_within_run
from reelhouse.operators.features import feature_view_frame, trailing_churn_flag, daily_metrics, user_features
from tests import events_fixture as fx
from tests.support import norm


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def test_duplicate_rows_collapse_to_one(spark):
    schema = "user_id string, content_id string, event_type string, event_ts string, bronze_ingested_at string"
    row = ("U1", "C1", "play_start", "2026-01-01T00:00:00", "2026-06-01T00:00:01")
    df = spark.createDataFrame([row, row], schema)
    assert dedupe_latest(df).count() == 1


def test_latest_copy_wins_then_most_seconds(spark):
    schema = "user_id string, content_id string, event_type string, event_ts string, watch_seconds bigint, bronze_ingested_at string, device string"
    df = spark.createDataFrame(
        [
            ("U1", "C1", "pause", "t", 500, "2026-06-01", "web"),
            ("U1", "C1", "pause", "t", 10, "2026-06-02", "tv"),
            ("U1", "C1", "pause", "t", None, "2026-06-02", "mobile"),
            (None, None, "pause", None, 1, "2026-06-01", "a"),
            (None, None, "pause", None, 2, "2026-06-01", "b"),
        ],
        schema,
    )
    got = {(r.user_id, r.watch_seconds, r.device) for r in dedupe_latest(df).collect()}
    assert got == {("U1", 10, "tv"), (None, 2, "b")}


def test_missing_device_gets_the_sentinel_and_empty_text_stays(spark):
    schema = StructType([StructField("user_id", StringType()), StructField("device", StringType())])
    df = spark.createDataFrame([("U1", None), ("U2", "")], schema)
    got = dict(df.select("user_id", fill_sentinel("device").alias("d")).collect())
    assert got == {"U1": "unknown", "U2": ""}


def test_event_time_text_forms(spark):
    df = spark.createDataFrame(
        [("2026-06-01T10:00:00",), ("2026-06-01 10:00:00",), ("2026-06-31T10:00:00",), ("2026-06-01T25:61:00",),
         ("06/14/2026 10:00 PM",), ("",), ("not-a-time",), ("2026-06-01",), ("2026-06-01T10:00:00\n",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got[:2] == [dt.datetime(2026, 6, 1, 10), dt.datetime(2026, 6, 1, 10)]
    assert got[2:] == [None] * 8


def test_golden_features_over_all_runs(spark):
    silver = clean_bronze(fx.bronze_frame(spark), dt.datetime(2026, 6, 4))
    assert dedupe_within_run(silver).count() == 11
    events = dedupe_latest(silver)
    assert events.count() == 10
    got = rows(user_features(events))
    want = sorted((tuple(norm(v) for v in r) for r in fx.EXPECTED_GOLD), key=repr)
    assert got == want


def test_view_top_genre_equals_share_rule_where_total_positive(spark):
    events = dedupe_latest(clean_bronze(fx.bronze_frame(spark), dt.datetime(2026, 6, 4)))
    view = {(r.user_id, r.event_date): r.top_genre for r in feature_view_frame(events).collect()}
    for r in user_features(events).collect():
        if r.user_id is not None and r.genre_affinity_score and r.genre_affinity_score > 0:
            assert view[(r.user_id, r.event_date)] == r.top_genre


def test_trailing_window_of_one_day_is_the_daily_flag(spark):
    events = dedupe_latest(clean_bronze(fx.bronze_frame(spark), dt.datetime(2026, 6, 4)))
    daily = daily_metrics(events)
    one = trailing_churn_flag(daily, days=1)
    flags = {(r.user_id, r.event_date): r.trailing_churn_flag for r in one.collect()}
    expected = {(g[0], g[1]): g[8] for g in fx.EXPECTED_GOLD}
    assert flags == expected
    week = {(r.user_id, r.event_date): (r.window_completions, r.window_abandons) for r in trailing_churn_flag(daily, 7).collect()}
    assert week[("U1", dt.date(2026, 6, 2))] == (1, 1)
    assert week[("U5", None)] == (0, 1)


def test_cleaning_parses_and_fills(spark):
    cleaned = clean_bronze(fx.bronze_frame(spark), dt.datetime(2026, 6, 4))
    bad = cleaned.where(F.col("user_id") == "U5").collect()[0]
    assert bad.event_ts is None and bad.device == "web"
