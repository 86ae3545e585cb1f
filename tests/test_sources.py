"""Sources and sinks: JSON round trips, inserts with defaults, catalog layers, clustered writes."""

import datetime as dt

from reelhouse.functions.columns import ntz_literal
from reelhouse.operators.features import attach_daily_feature
from reelhouse.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from reelhouse.session import new_work_dir
from reelhouse.sources.tables import insert_with_defaults, read_table, register_layers, scan_table
from tests import support


def test_insert_fills_the_audit_time(spark):
    work = new_work_dir(spark, "test_insert")
    at = dt.datetime(2026, 7, 1, 12)
    rows = read_table(spark, support.tables_dir("sf0.001"), "silver_events").drop("silver_processed_at").limit(10)
    n = insert_with_defaults(rows, f"{work}/silver", SILVER_SCHEMA, {"silver_processed_at": ntz_literal(at)})
    back = scan_table(spark, f"{work}/silver", SILVER_SCHEMA)
    assert n == 10 and {r.silver_processed_at for r in back.collect()} == {at}


def test_register_layers_is_idempotent(spark):
    work = new_work_dir(spark, "test_layers")
    assert register_layers(spark, work) == ["bronze.events", "silver.events"]
    assert register_layers(spark, work) == ["bronze.events", "silver.events"]
    got = {f.name: f.dataType for f in spark.table("bronze.events").schema}
    assert got == {f.name: f.dataType for f in BRONZE_SCHEMA}


def test_attach_daily_feature_matches_null_keys(spark):
    daily = spark.createDataFrame([(None, None, 1), ("U1", dt.date(2026, 6, 1), 2)], "user_id string, event_date date, a int")
    other = spark.createDataFrame([(None, None, True), ("U1", dt.date(2026, 6, 1), False)], "user_id string, event_date date, f boolean")
    got = {(r.user_id, r.a, r.f) for r in attach_daily_feature(daily, other).collect()}
    assert got == {(None, 1, True), ("U1", 2, False)}
