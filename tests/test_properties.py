"""Laws of deduplication and shares, checked on generated rows."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.operators.dedupe import dedupe_latest
from reelhouse.operators.features import genre_affinity
from reelhouse.schemas import SILVER_SCHEMA
from tests.support import norm

USERS = st.sampled_from(["U1", "U2", "U3", None])
GENRES = st.sampled_from(["drama", "comedy", "Drama", None])
SECONDS = st.one_of(st.none(), st.integers(min_value=-1, max_value=4000))
RUNS = st.sampled_from([("run-1", dt.datetime(2026, 6, 2)), ("run-2", dt.datetime(2026, 6, 3)), ("run-3", dt.datetime(2026, 6, 4))])
ROW = st.tuples(USERS, st.sampled_from(["C1", "C2", None]), GENRES, st.sampled_from(["pause", "abandon"]), SECONDS,
                st.sampled_from(["web", "unknown", ""]), st.sampled_from([dt.datetime(2026, 6, 1, 10), None]), RUNS)


def frame(spark, rows):
    out = []
    for user, content, genre, etype, secs, device, ts, (run, at) in rows:
        out.append((user, content, "t", genre, etype, secs, device, ts, dt.datetime(2026, 6, 1), run, at, "f", at))
    return spark.createDataFrame(out, SILVER_SCHEMA)


def as_set(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_dedupe_is_idempotent_order_free_and_splits_by_run(spark, rows):
    df = frame(spark, rows)
    once = as_set(dedupe_latest(df))
    assert as_set(dedupe_latest(dedupe_latest(df))) == once
    assert as_set(dedupe_latest(frame(spark, list(reversed(rows))).repartition(3))) == once
    early = df.where(F.col("ingestion_run_id") != "run-3")
    late = df.where(F.col("ingestion_run_id") == "run-3")
    assert as_set(dedupe_latest(dedupe_latest(early).unionByName(dedupe_latest(late)))) == once


@settings(max_examples=10, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=25))
def test_shares_sum_to_one_for_positive_totals(spark, rows):
    aff = genre_affinity(dedupe_latest(frame(spark, rows)))
    per_user = aff.groupBy("user_id").agg(
        F.sum("genre_affinity_score").alias("s"), F.first("user_watch_seconds").alias("t")
    ).collect()
    for r in per_user:
        if r.t is not None and r.t > 0:
            assert abs(r.s - 1.0) < 1e-9


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abcXY", min_size=0, max_size=3)), min_size=0, max_size=40))
def test_dense_ids_number_each_value_once(spark, values):
    from reelhouse.operators.ids import dense_ids

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dense_ids(df, "v", "i", buckets=3).collect()
    distinct = {v for v in values if v is not None}
    assert {r.v for r in got} == distinct
    assert sorted(r.i for r in got) == list(range(len(distinct)))
