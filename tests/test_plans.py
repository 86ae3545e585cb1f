"""Physical plans: pushed filters, partial top-1, no Python in the feature path, one scan per branch."""

from reelhouse.operators.dedupe import rows_after
from reelhouse.plans import features, reports
from reelhouse.plans.common import bronze, silver_mark
from tests import support


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mark_filter_reaches_the_scan(spark):
    tables = support.tables_dir("sf0.01")
    p = plan(rows_after(bronze(spark, tables), silver_mark(spark, tables)))
    assert "PushedFilters: [IsNotNull(bronze_ingested_at), GreaterThan(bronze_ingested_at" in p


def test_dedupe_drops_losing_copies_before_the_shuffle(spark):
    df = features.silver_dedupe_across_runs(spark, support.tables_dir("sf0.01"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_feature_plan_stays_in_the_jvm(spark):
    tables = support.tables_dir("sf0.01")
    for df in (features.user_features(spark, tables), reports.user_sessions(spark, tables)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_feature_scan_reads_only_needed_columns(spark):
    p = plan(features.daily_watch_metrics(spark, support.tables_dir("sf0.01")))
    assert "ReadSchema: struct<user_id:string,content_id:string" in p


def test_feature_table_uses_one_join_and_one_silver_scan(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(features.user_features(spark, support.tables_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    joins = sum(p.count(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin", "BroadcastNestedLoopJoin"))
    assert joins == 1
    assert p.count("FileScan") == 1 and "ReusedExchange" in p
