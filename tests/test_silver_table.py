"""One Silver table written by the build, the catch-up and the stream, also after stops."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.columns import ntz_literal
from reelhouse.plans import layers
from reelhouse.schemas import SILVER_SCHEMA
from reelhouse.session import new_work_dir
from reelhouse.sources.marks import MarkStore
from tests.events_fixture import RUN1_AT, RUN2_AT, bronze_frame

RUN3_AT = dt.datetime(2026, 6, 4)


class StopsBeforeSave(MarkStore):
    """A mark store whose job stops after ``saves`` saved marks, to imitate a crash."""

    saves = 0

    def save(self, job, value, committed_at=None):
        if self.saves == 0:
            raise RuntimeError("stopped before the mark was saved")
        self.saves -= 1
        super().save(job, value, committed_at)


def as_run(rows, run, at):
    return rows.withColumn("ingestion_run_id", F.lit(run)).withColumn("bronze_ingested_at", ntz_literal(at))


def keys(rows):
    return sorted(((r.ingestion_run_id, r.user_id, r.content_id, r.event_type, r.event_ts) for r in rows.collect()), key=repr)


def test_catch_up_keeps_runs_that_share_an_ingestion_time(spark):
    root = new_work_dir(spark, "test_shared_time")
    rows = bronze_frame(spark)
    bronze = as_run(rows, "a", RUN1_AT).unionByName(as_run(rows, "b", RUN1_AT)).unionByName(as_run(rows, "c", RUN2_AT))
    stopping = StopsBeforeSave(spark, f"{root}/marks")
    stopping.saves = 1
    with pytest.raises(RuntimeError):
        layers.silver_catch_up_job(bronze, f"{root}/silver", stopping)
    layers.silver_catch_up_job(bronze, f"{root}/silver", MarkStore(spark, f"{root}/marks"))
    per_run = layers.read_layer(spark, f"{root}/silver", SILVER_SCHEMA).groupBy("ingestion_run_id").count().collect()
    counts = {r.ingestion_run_id: r["count"] for r in per_run}
    assert set(counts) == {"a", "b", "c"} and len(set(counts.values())) == 1
