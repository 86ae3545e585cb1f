"""Inputs shared by the reports: deduplicated events and the Silver mark."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.dedupe import latest_events
from reelhouse.schemas import SILVER_JOB
from reelhouse.sources.marks import current_mark
from reelhouse.sources.tables import read_table


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_events")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_events")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with each event kept once over all runs; the input of every feature report."""
    return latest_events(silver(spark, tables_dir))


def silver_mark(spark: SparkSession, tables_dir: str) -> _dt.datetime | None:
    """Silver's current high-water mark from the saved marks table."""
    return current_mark(read_table(spark, tables_dir, "ingest_marks"), SILVER_JOB)
