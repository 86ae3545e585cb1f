"""High-water marks of incremental jobs, kept as a small append-only table.

Each save appends one row ``(job_name, mark_value, committed_at)``; the
current mark of a job is the row with the latest ``committed_at``.  A job
saves its mark only after its data write has committed, so a crash between
the two leaves the mark behind and the retry sees the same increment.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import utc_now
from reelhouse.schemas import MARKS_SCHEMA
from reelhouse.sources.tables import scan_or_empty


def current_mark_row(marks: DataFrame, job: str) -> DataFrame:
    """At most one row: the job's mark with the latest ``committed_at``."""
    return (
        marks.where(F.col("job_name") == job)
        .orderBy(F.col("committed_at").desc(), F.col("mark_value").desc())
        .limit(1)
        .select("mark_value")
    )


def current_mark(marks: DataFrame, job: str) -> _dt.datetime | None:
    """The job's current mark as a value (one row reaches the driver), or None."""
    rows = current_mark_row(marks, job).collect()
    return rows[0]["mark_value"] if rows else None


class MarkStore:
    """Marks read from one or more tables and saved to a writable one."""

    def __init__(self, spark: SparkSession, write_path: str, read_paths: list[str] | None = None):
        self.spark = spark
        self.write_path = write_path
        self.read_paths = list(dict.fromkeys((read_paths or []) + [write_path]))

    def table(self) -> DataFrame:
        frames = [scan_or_empty(self.spark, p, MARKS_SCHEMA) for p in self.read_paths]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def current(self, job: str) -> _dt.datetime | None:
        return current_mark(self.table(), job)

    def save(self, job: str, value: _dt.datetime, committed_at: _dt.datetime | None = None) -> None:
        row = [(job, value, committed_at or utc_now())]
        self.spark.createDataFrame(row, MARKS_SCHEMA).coalesce(1).write.mode("append").parquet(self.write_path)
