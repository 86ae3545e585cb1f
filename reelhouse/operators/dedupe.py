"""Cleaning and deduplication of at-least-once event deliveries.

An event has no id; it is identified by ``(user_id, content_id, event_type,
event_ts)`` with NULL parts equal to each other.  Among copies, the most
recently ingested wins, then the highest ``watch_seconds`` (a NULL is lowest),
then the remaining columns in table order, ascending with NULLs last, so the
survivor never depends on row order or partitioning.

Rows are spread by their key before they are ranked.  Ranking where they are
read would sort whole file splits, whose number of rows grows with the table
and its compression; a shuffled partition keeps its size.  Hashing on the
whole four-part key keeps a very active account spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import fill_sentinel, ntz_literal, parse_event_time, utc_now
from reelhouse.operators.ranking import top_n_per_group
from reelhouse.schemas import EVENT_KEY, SILVER_SCHEMA


def winner_order(df: DataFrame, keys: list[str], by: str = "bronze_ingested_at", measure: str = "watch_seconds"):
    """Sort order that puts the surviving copy of an event first."""
    rest = [c for c in df.columns if c not in keys and c not in (by, measure)]
    first = [F.col(c).desc_nulls_last() for c in (by, measure) if c in df.columns]
    return first + [F.col(c).asc_nulls_last() for c in rest]


def dedupe_latest(
    df: DataFrame,
    keys: list[str] | None = None,
    by: str = "bronze_ingested_at",
    measure: str = "watch_seconds",
) -> DataFrame:
    """Keep one whole row per key: latest ``by``, then highest ``measure``, then the other columns."""
    keys = list(keys or EVENT_KEY)
    return top_n_per_group(df.repartition(*keys), keys, winner_order(df, keys, by, measure), 1)


def dedupe_within_run(df: DataFrame, run: str = "ingestion_run_id") -> DataFrame:
    """One row per event key inside each ingestion run; copies in other runs survive."""
    return dedupe_latest(df, EVENT_KEY + [run])


def latest_events(silver: DataFrame) -> DataFrame:
    """Silver with each event kept once over all runs, the most recently ingested copy winning."""
    return dedupe_latest(silver)


def clean_bronze(bronze: DataFrame, processed_at: _dt.datetime | None = None) -> DataFrame:
    """Bronze rows in Silver form: device NULL becomes 'unknown', event time parsed, insert time stamped."""
    stamp = ntz_literal(processed_at or utc_now())
    return bronze.select(
        *[
            fill_sentinel("device").alias("device")
            if c == "device"
            else parse_event_time("event_ts").alias("event_ts")
            if c == "event_ts"
            else F.col(c)
            for c in bronze.columns
        ],
        stamp.alias("silver_processed_at"),
    ).select(*SILVER_SCHEMA.fieldNames())


def rows_after(df: DataFrame, mark: _dt.datetime | None, col: str = "bronze_ingested_at") -> DataFrame:
    """Rows strictly after the mark, or all rows when there is no mark.

    The mark is a literal, so the comparison reaches the Parquet scan as a
    pushed filter and row groups entirely at or before the mark are skipped.
    """
    if mark is None:
        return df
    return df.where(F.col(col) > ntz_literal(mark))


def high_water_mark(df: DataFrame, col: str = "bronze_ingested_at") -> _dt.datetime | None:
    """Largest ingestion time of an increment (one value reaches the driver)."""
    return df.agg(F.max(col)).collect()[0][0]


def skip_when_empty(increment: DataFrame, fn) -> int:
    """Run ``fn(increment)`` only when the increment has a row; otherwise write nothing and return 0.

    ``isEmpty`` stops at the first row found, so the test costs at most one
    small job, never a full count.
    """
    if increment.isEmpty():
        return 0
    return fn(increment)


def incremental_by_mark(source: DataFrame, marks, job: str, fn, col: str = "bronze_ingested_at") -> int:
    """Process the rows after ``job``'s saved mark with ``fn``, then advance the mark.

    ``fn(increment)`` writes the increment and returns ``(rows, new_mark)``;
    the mark is saved only after it returns, so a failure in between leaves
    the mark behind and a retry sees the same increment.  With no new rows
    nothing is written and the mark stays.
    """
    increment = rows_after(source, marks.current(job), col)

    def run(inc: DataFrame) -> int:
        rows, new_mark = fn(inc)
        if new_mark is not None:
            marks.save(job, new_mark)
        return rows

    return skip_when_empty(increment, run)
