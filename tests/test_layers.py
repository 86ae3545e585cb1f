"""Layer jobs: outputs, reruns, crash recovery and atomic snapshots."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.columns import utc_now
from reelhouse.operators.dedupe import clean_bronze, dedupe_latest, rows_after
from reelhouse.plans import layers, layers_sql
from reelhouse.plans.common import bronze, events, silver, silver_mark
from reelhouse.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, LANDING_LINES_SCHEMA, SILVER_JOB, SILVER_SCHEMA
from reelhouse.session import new_work_dir
from reelhouse.sources.marks import MarkStore
from reelhouse.sources.tables import SnapshotTable, table_path
from tests import support

SMALL = "sf0.001"
STAMPS = ("silver_processed_at",)


def cols_without(schema, *drop):
    return [c for c in schema.fieldNames() if c not in drop]


def marks(spark, tables, work):
    return MarkStore(spark, f"{work}/marks", [table_path(tables, "ingest_marks")])


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_bronze_ingest_fields_and_lineage(spark, scale):
    tables = support.tables_dir(scale)
    at = dt.datetime(2026, 7, 6, 1, 2, 3)
    out = layers.bronze_ingest(spark, tables, run_id="run-x", run_start=at)
    fields = cols_without(BRONZE_SCHEMA, "ingestion_run_id", "bronze_ingested_at")
    support.assert_same(out, support.duck(tables), layers_sql.BRONZE_INGEST_FIELDS_SQL, fields)
    stamps = out.select("ingestion_run_id", "bronze_ingested_at").distinct().collect()
    assert [tuple(r) for r in stamps] == [("run-x", at)]


def test_bronze_ingest_signals_no_input(spark):
    empty = spark.createDataFrame([("f", 1, "  ")], LANDING_LINES_SCHEMA)
    with pytest.raises(layers.NoInputError):
        layers.ingest_bronze_job(empty, f"{new_work_dir(spark, 'test')}/b", "r", utc_now())


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_silver_build_then_rerun_writes_nothing(spark, scale):
    tables = support.tables_dir(scale)
    work = new_work_dir(spark, "test_silver")
    store = marks(spark, tables, work)
    first = layers.silver_build_job(bronze(spark, tables), f"{work}/silver", store, utc_now())
    out = layers.read_layer(spark, f"{work}/silver", SILVER_SCHEMA)
    assert out.count() == first > 0
    support.assert_same(out, support.duck(tables), layers_sql.SILVER_BUILD_SQL, cols_without(SILVER_SCHEMA, *STAMPS))
    mark = store.current(SILVER_JOB)
    assert mark == bronze(spark, tables).agg(F.max("bronze_ingested_at")).collect()[0][0]
    assert layers.silver_build_job(bronze(spark, tables), f"{work}/silver", store, utc_now()) == 0
    assert store.current(SILVER_JOB) == mark
    assert layers.read_layer(spark, f"{work}/silver", SILVER_SCHEMA).count() == first


def test_silver_retry_after_crash_appends_nothing_twice(spark, monkeypatch):
    tables = support.tables_dir(SMALL)
    work = new_work_dir(spark, "test_crash")
    store = marks(spark, tables, work)

    def crash(*args, **kwargs):
        raise RuntimeError("crash between data write and mark save")

    monkeypatch.setattr(store, "save", crash)
    with pytest.raises(RuntimeError):
        layers.silver_build_job(bronze(spark, tables), f"{work}/silver", store, utc_now())
    monkeypatch.undo()
    written = layers.silver_build_job(bronze(spark, tables), f"{work}/silver", store, utc_now())
    assert layers.read_layer(spark, f"{work}/silver", SILVER_SCHEMA).count() == written


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_catch_up_processes_runs_in_order(spark, scale):
    tables = support.tables_dir(scale)
    work = new_work_dir(spark, "test_catch_up")
    store = marks(spark, tables, work)
    layers.silver_catch_up_job(bronze(spark, tables), f"{work}/silver", store)
    out = layers.read_layer(spark, f"{work}/silver", SILVER_SCHEMA)
    support.assert_same(out, support.duck(tables), layers_sql.SILVER_CATCH_UP_BY_RUN_SQL, cols_without(SILVER_SCHEMA, *STAMPS))
    pending_max = rows_after(bronze(spark, tables), silver_mark(spark, tables)).agg(F.max("bronze_ingested_at")).collect()[0][0]
    assert store.current(SILVER_JOB) == pending_max
    saved = store.table().where(F.col("committed_at") > F.lit("2026-12-31").cast("timestamp_ntz"))
    values = [r.mark_value for r in saved.orderBy("committed_at").collect()]
    assert values == sorted(values)


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_merge_latest_then_merge_again_changes_nothing(spark, scale):
    tables = support.tables_dir(scale)
    work = new_work_dir(spark, "test_merge")
    store = marks(spark, tables, work)
    snap = SnapshotTable(spark, f"{work}/snapshot", SILVER_SCHEMA, "ingestion_batch_ts")
    at = utc_now()
    layers.silver_merge_job(silver(spark, tables), bronze(spark, tables), snap, store, at)
    first = snap.read()
    support.assert_same(first, support.duck(tables), layers_sql.SILVER_MERGE_LATEST_SQL, cols_without(SILVER_SCHEMA, *STAMPS))
    before = support.spark_rows(first)
    layers.silver_merge_job(snap.read(), bronze(spark, tables), snap, store, at)
    assert sorted(support.spark_rows(snap.read()), key=repr) == sorted(before, key=repr)


def test_snapshot_readers_see_only_committed_tables(spark):
    work = new_work_dir(spark, "test_snapshot")
    snap = SnapshotTable(spark, f"{work}/t", GOLD_SCHEMA, "event_date")
    assert snap.read().count() == 0
    one = spark.createDataFrame([("U1", dt.date(2026, 6, 1), 1, 1, 0, 0, "drama", 1.0, False)], GOLD_SCHEMA)
    two = spark.createDataFrame([("U2", dt.date(2026, 6, 2), 2, 1, 0, 1, "comedy", 1.0, True)] * 2, GOLD_SCHEMA)
    assert snap.overwrite(one) == 1
    # A write that never committed: its folder exists but no commit names it.
    two.write.parquet(f"{work}/t/snapshots/unfinished-{uuid.uuid4().hex}")
    assert [r.user_id for r in snap.read().collect()] == ["U1"]
    assert snap.overwrite(two) == 2
    assert [r.user_id for r in snap.read().collect()] == ["U2", "U2"]
    assert snap.commits().count() == 2


@pytest.mark.parametrize("scale", [SMALL, "odd"])
def test_refresh_equals_full_rebuild(spark, scale):
    tables = support.tables_dir(scale)
    work = new_work_dir(spark, "test_refresh")
    snap = layers.gold_snapshot(spark, f"{work}/gold")
    layers.gold_build_job(events(spark, tables), snap)
    increment = clean_bronze(rows_after(bronze(spark, tables), silver_mark(spark, tables)), utc_now())
    layers.gold_refresh_job(snap.read(), silver(spark, tables), increment, snap)
    support.assert_same(snap.read(), support.duck(tables), layers_sql.GOLD_REFRESH_SQL)
    rebuilt = layers.user_features(dedupe_latest(silver(spark, tables).unionByName(increment)))
    assert sorted(support.spark_rows(snap.read()), key=repr) == sorted(support.spark_rows(rebuilt, GOLD_SCHEMA.fieldNames()), key=repr)


def test_pipeline_rerun_counts_each_event_once(spark):
    tables = support.tables_dir(SMALL)
    work = new_work_dir(spark, "test_pipeline")
    start = dt.datetime(2026, 7, 7)
    first = support.spark_rows(layers.run_all_layers(spark, tables, run_start=start, work=work))
    bronze_rows = layers.read_layer(spark, f"{work}/bronze_events", BRONZE_SCHEMA).count()
    again = support.spark_rows(layers.run_all_layers(spark, tables, run_start=dt.datetime(2026, 7, 8), work=work))
    assert sorted(first, key=repr) == sorted(again, key=repr)
    assert layers.read_layer(spark, f"{work}/bronze_events", BRONZE_SCHEMA).count() == bronze_rows
    support.assert_same(
        layers.gold_snapshot(spark, f"{work}/user_features").read(), support.duck(tables), layers_sql.RUN_ALL_LAYERS_SQL
    )


def test_gold_snapshot_is_published_in_the_catalog(spark):
    tables = support.tables_dir(SMALL)
    out = layers.gold_user_features(spark, tables)
    assert spark.table("gold.user_features").count() == out.count()
    assert out.schema == GOLD_SCHEMA or [f.name for f in out.schema] == GOLD_SCHEMA.fieldNames()


def test_feature_view_tracks_silver(spark, tmp_path):
    tables = support.tables_dir(SMALL)
    path = str(tmp_path / "silver")
    silver(spark, tables).limit(200).write.parquet(path)
    name = layers.publish_feature_view(spark, path, name="view_under_test", location=str(tmp_path / "gold.db"))
    before = spark.table(name).count()
    silver(spark, tables).write.mode("append").parquet(path)
    spark.catalog.refreshByPath(path)
    assert spark.table(name).count() > before


def test_recluster_keeps_rows_and_narrows_files(spark):
    tables = support.tables_dir("sf0.01")
    out = layers.bronze_recluster(spark, tables)
    support.assert_same(out, support.duck(tables), layers_sql.BRONZE_RECLUSTER_SQL)
    spans = (
        out.withColumn("f", F.input_file_name())
        .groupBy("f")
        .agg(F.min("ingestion_batch_ts").alias("lo"), F.max("ingestion_batch_ts").alias("hi"))
        .orderBy("lo")
        .collect()
    )
    assert len(spans) > 1
    overlaps = sum(1 for a, b in zip(spans, spans[1:]) if b.lo < a.hi)
    assert overlaps == 0


def test_load_by_name_matches_keys_regardless_of_case(spark):
    # Made-up landing lines: exact and case-variant keys, an ambiguous line, quoted numbers, junk.
    lines = [
        ("f1", 1, '{"user_id": "U1", "Event_TS": "2026-06-01 10:00:00", "watch_seconds": "42", "device": null}'),
        ("f1", 2, '{"User_Id": "U2", "user_id": "U3", "watch_seconds": 7, "ingestion_batch_ts": "2026-06-01T06:00:00"}'),
        ("f1", 3, '{"Device": "web", "DEVICE": "tv"}'),
        ("f1", 4, '{"user_id": "U4", "watch_seconds": "4x", "event_ts": "06/01/2026"}'),
        ("f2", 1, '{"user_id": "U5"'),
        ("f2", 2, "   "),
        ("f2", 3, '{"user_id": "U6", "watch_seconds": "-3", "client_ua": "x"}'),
    ]
    df = spark.createDataFrame(lines, LANDING_LINES_SCHEMA)
    at = dt.datetime(2026, 7, 1)
    work = new_work_dir(spark, "test_load")
    n = layers.load_by_name_job(df, f"{work}/typed", f"{work}/rejects", at)
    from reelhouse.schemas import TYPED_BRONZE_SCHEMA

    got = {r.user_id: r for r in layers.read_layer(spark, f"{work}/typed", TYPED_BRONZE_SCHEMA).collect()}
    assert n == 4 and set(got) == {"U1", "U3", "U4", "U6"}
    assert got["U1"].watch_seconds == 42 and got["U1"].event_ts == dt.datetime(2026, 6, 1, 10)
    assert got["U3"].watch_seconds == 7 and got["U3"].ingestion_batch_ts == dt.datetime(2026, 6, 1, 6)
    assert got["U4"].watch_seconds is None and got["U4"].event_ts is None
    assert got["U6"].watch_seconds == -3 and got["U6"].bronze_ingested_at == at
    rejects = {r.source_file: r.rejected_lines for r in spark.read.parquet(f"{work}/rejects").collect()}
    assert rejects == {"f1": 1, "f2": 2}
