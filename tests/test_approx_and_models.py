"""Approximate reports stay within their error bounds; models learn something held out."""

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import approx
from reelhouse.plans import reports
from reelhouse.plans.common import events
from reelhouse.operators.activity import daily_active_users
from reelhouse.operators.features import daily_watch_metrics
from tests import support


def within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_reported_exactly_by_rule(spark, scale):
    ev = events(spark, support.tables_dir(scale)).where(F.col("content_id").isNotNull())
    n = ev.count()
    counts = {r.content_id: r["count"] for r in ev.groupBy("content_id").count().collect()}
    got = {r.content_id: r.est_events for r in approx.approx_top_titles(ev).collect()}
    must = {t for t, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    assert all(counts[t] >= 0.9 * 0.01 * n for t in got)
    assert all(abs(got[t] - counts[t]) <= 0.1 * 0.01 * n for t in got)


def test_taste_clusters_cover_every_user(spark):
    tables = support.tables_dir("sf0.01")
    out = reports.user_taste_clusters(spark, tables, k=4)
    users = events(spark, tables).where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert out.count() == users == out.select("user_id").distinct().count()
    assert 1 < out.select("cluster").distinct().count() <= 4


def test_recommendations_are_unseen_and_ranked(spark):
    tables = support.tables_dir("sf0.001")
    recs = reports.title_recommendations(spark, tables, n=5)
    seen = events(spark, tables).where(F.col("user_id").isNotNull() & F.col("content_id").isNotNull()).select("user_id", "content_id").distinct()
    assert recs.join(seen, ["user_id", "content_id"]).count() == 0
    ranks = recs.groupBy("user_id").agg(F.max("rec_rank").alias("m"), F.count(F.lit(1)).alias("c")).collect()
    assert ranks and all(r.m == r.c <= 5 for r in ranks)
