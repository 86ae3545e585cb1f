"""Retractions, reconciliation and serving rows on small hand-built events."""

import datetime as dt

from pyspark.sql import functions as F
from reelhouse.operators.dedupe import clean_bronze, dedupe_within_run, latest_events
from reelhouse.operators.features import feature_quantile_drift, user_features
from reelhouse.operators.serving import serving_feature_delta, serving_rows
from reelhouse.plans.layers import erase_users_job, gold_snapshot, retract_run_job
from reelhouse.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, LANDING_LINES_SCHEMA, SILVER_SCHEMA
from reelhouse.sources.tables import SnapshotTable
from tests.events_fixture import EXPECTED_GOLD, bronze_frame

PROCESSED = dt.datetime(2026, 6, 4)


def silver_frame(bronze):
    return dedupe_within_run(clean_bronze(bronze, PROCESSED))


def ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def retract(spark, folder, bronze, silver, run):
    table = lambda name, schema: SnapshotTable(spark, f"{folder}/{name}", schema)
    tables = table("bronze", BRONZE_SCHEMA), table("silver", SILVER_SCHEMA), gold_snapshot(spark, f"{folder}/gold")
    retract_run_job(bronze, silver, run, *tables, f"{folder}/files")
    return [t.read() for t in tables], [r[0] for r in spark.read.parquet(f"{folder}/files").collect()]


def test_a_retracted_run_leaves_no_trace(spark, tmp_path):
    bronze = bronze_frame(spark)
    silver = silver_frame(bronze)
    (left, kept, gold), files = retract(spark, tmp_path / "1", bronze, silver, "run-2")
    # The abandoned viewing of 400 seconds is 300 long again, as run 1 had it.
    assert ordered(gold) == ordered(user_features(latest_events(silver.where("ingestion_run_id = 'run-1'"))))
    assert (dt.date(2026, 6, 2), 300) in {(r.event_date, r.total_watch_seconds) for r in gold.where("user_id = 'U1'").collect()}
    assert files == ["landing/raw/events_2.json"] and left.count() == 9
    (again, _, same), files = retract(spark, tmp_path / "2", left, kept, "run-2")
    assert ordered(same) == ordered(gold) and again.count() == 9 and files == []
    (_, _, none), _ = retract(spark, tmp_path / "3", left, kept, "run-1")
    assert none.count() == 0
    (other, rest, _), _ = retract(spark, tmp_path / "4", bronze, silver, "run-1")
    (_, _, none), _ = retract(spark, tmp_path / "5", other, rest, "run-2")
    assert none.count() == 0


def test_serving_delta_brings_the_store_up_to_date(spark):
    bronze = bronze_frame(spark)
    silver = clean_bronze(bronze.where("ingestion_run_id = 'run-1'"), PROCESSED)
    pending = clean_bronze(bronze.where("ingestion_run_id = 'run-2'"), PROCESSED)
    before = {r.user_id: tuple(r) for r in serving_rows(user_features(latest_events(silver))).collect()}
    delta = serving_feature_delta(silver, pending).collect()
    after = before | {r.user_id: (r.user_id, *r[2:]) for r in delta}
    assert [(r.user_id, r.change) for r in delta] == [("U1", "update")]
    latest = {row[0]: row for row in sorted((r for r in EXPECTED_GOLD if r[0] and r[1]), key=lambda r: r[1])}
    assert after == latest
    fresh = pending.where("user_id = 'U1'").withColumn("user_id", F.lit("U7"))
    assert [r.change for r in serving_feature_delta(silver, fresh).collect()] == ["insert"]
    assert serving_feature_delta(silver, pending.limit(0)).count() == 0


def test_erased_users_leave_every_layer(spark, tmp_path):
    bronze = bronze_frame(spark)
    silver = silver_frame(bronze)
    lines = spark.createDataFrame([("f", 1, '{"user_id": "U1"}'), ("f", 2, '{"x": "U1"'), ("f", 3, "U1"), ("f", 4, '"U12"')], LANDING_LINES_SCHEMA)
    schemas = {"landing": LANDING_LINES_SCHEMA, "bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA, "gold": GOLD_SCHEMA}
    tables = {name: SnapshotTable(spark, f"{tmp_path}/{name}", schema) for name, schema in schemas.items()}
    report = erase_users_job(lines, bronze, silver, ["U1", "U1", "u2"], tables)
    assert report == [("landing", 4, 2), ("bronze", 12, 6), ("silver", 11, 5), ("gold", 9, 3)]
    left = {name: table.read() for name, table in tables.items()}
    assert ordered(left["gold"]) == ordered(user_features(latest_events(left["silver"])))
    again = erase_users_job(left["landing"], left["bronze"], left["silver"], ["U1"], tables)
    assert [(before, erased) for _, before, erased in again] == [(2, 0), (6, 0), (6, 0), (6, 0)]
    assert {erased for *_, erased in erase_users_job(lines, bronze, silver, [], tables)} == {0}


def test_quantiles_of_skewed_features(spark):
    rows = [("u", dt.date(2026, 6, 1), i**3, i % 3, 0, None, "g", 0.5, False) for i in range(5000)] + [("v", None, None, 1, 1, 1, "g", None, True)]
    got = {(r.event_date, r.feature): r for r in feature_quantile_drift(spark.createDataFrame(rows, GOLD_SCHEMA)).collect()}
    seconds = got[dt.date(2026, 6, 1), "total_watch_seconds"]
    assert abs(round(seconds.p50 ** (1 / 3)) - 2500) <= 5 and abs(round(seconds.p99 ** (1 / 3)) - 4950) <= 5
    assert seconds.mean == sum(i**3 for i in range(5000)) / 5000 and len(got) == 10
    empty, single = got[None, "total_watch_seconds"], got[None, "completions"]
    assert tuple(empty)[2:] == (0, None, None, None, None) and tuple(single)[2:] == (1, 1.0, None, 1.0, 1.0)
