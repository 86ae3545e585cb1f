"""Jobs that maintain the Bronze, Silver and Gold layers.

Each ``*_job`` function takes DataFrames and target paths and returns what it
wrote; the query functions below them wire a folder of tables to a job with
targets in a fresh folder under the session's shared scratch area, and return
the written table read back.

Retries are safe without a transaction log: an increment is written to its
own ``load=`` folder, named after the mark it started from, with overwrite, and
the mark is saved only after that write has committed.  A crash between the
two leaves the mark behind; the retry, by either Silver job, rewrites the
same folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.columns import count_where, ntz_literal, utc_now
from reelhouse.operators import governance, quality
from reelhouse.operators.dedupe import clean_bronze, dedupe_latest, dedupe_within_run, incremental_by_mark, rows_after
from reelhouse.operators.features import feature_view_frame, user_features
from reelhouse.plans.common import bronze, events, silver
from reelhouse.plans.view_sql import feature_view_sql
from reelhouse.schemas import (
    BRONZE_SCHEMA,
    GOLD_SCHEMA,
    LANDING_LINES_SCHEMA,
    QUARANTINE_SCHEMA,
    SILVER_JOB,
    SILVER_SCHEMA,
    TYPED_BRONZE_SCHEMA,
)
from reelhouse.session import new_work_dir
from reelhouse.sources.landing import bronze_rows, load_by_name
from reelhouse.sources.marks import MarkStore
from reelhouse.sources.tables import (
    SnapshotTable,
    append_partitioned,
    observed_write,
    read_table,
    scan_or_empty,
    table_path,
    write_load,
)


class NoInputError(RuntimeError):
    """Raised when an ingestion run finds no landing file or no record."""


def load_after(mark: _dt.datetime | None) -> str:
    """Name of the load that starts at ``mark``, shared by all jobs that advance the mark."""
    return "initial" if mark is None else f"after-{mark:%Y%m%dT%H%M%S%f}"


def read_layer(spark: SparkSession, path: str, schema) -> DataFrame:
    """A layer folder read with its schema; helper partition folders are dropped."""
    return scan_or_empty(spark, path, schema).select(*schema.fieldNames())


# Bronze


def ingest_bronze_job(lines: DataFrame, bronze_path: str, run_id: str, run_start: _dt.datetime) -> int:
    """Append every non-blank landing line to Bronze with run and file lineage; returns rows appended."""
    n = append_partitioned(bronze_rows(lines, run_id, run_start), bronze_path, "ingestion_batch_ts")
    if n == 0:
        raise NoInputError("no landing record found to ingest")
    return n


def bronze_ingest(
    spark: SparkSession, tables_dir: str, run_id: str | None = None, run_start: _dt.datetime | None = None
) -> DataFrame:
    """Land the landing lines into a new append-only Bronze table and read it back."""
    path = f"{new_work_dir(spark, 'bronze_ingest')}/bronze_events"
    ingest_bronze_job(read_table(spark, tables_dir, "landing_lines"), path, run_id or str(uuid.uuid4()), run_start or utc_now())
    return read_layer(spark, path, BRONZE_SCHEMA)


def load_by_name_job(lines: DataFrame, typed_path: str, rejects_path: str, load_time: _dt.datetime) -> int:
    """Append case-insensitively matched records to typed Bronze; store rejected-line counts per file."""
    parsed = load_by_name(lines, load_time).cache()
    try:
        n = append_partitioned(parsed.where(~F.col("_rejected")).drop("_rejected"), typed_path, "ingestion_batch_ts")
        counts = parsed.groupBy("source_file").agg(F.count(F.when(F.col("_rejected"), 1)).alias("rejected_lines"))
        counts.write.mode("overwrite").parquet(rejects_path)
    finally:
        parsed.unpersist()
    return n


def landing_load_by_name(spark: SparkSession, tables_dir: str, load_time: _dt.datetime | None = None) -> DataFrame:
    """Bulk-load landing records by field name regardless of case; read the typed table back."""
    work = new_work_dir(spark, "landing_load_by_name")
    load_by_name_job(read_table(spark, tables_dir, "landing_lines"), f"{work}/typed_bronze", f"{work}/rejected_per_file", load_time or utc_now())
    return read_layer(spark, f"{work}/typed_bronze", TYPED_BRONZE_SCHEMA)


def landing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the landing files; store the per-file report and the rejected lines; read the report back."""
    work = new_work_dir(spark, "landing_validation")
    lines = read_table(spark, tables_dir, "landing_lines")
    quality.landing_validation(lines).write.mode("overwrite").parquet(f"{work}/report")
    quality.rejected_lines(lines).write.mode("overwrite").parquet(f"{work}/rejects")
    return spark.read.parquet(f"{work}/report")


def event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Bronze rows breaking the event rules, with reasons, to a quarantine table; read it back."""
    path = f"{new_work_dir(spark, 'event_quarantine')}/quarantine"
    append_partitioned(quality.event_quarantine(bronze(spark, tables_dir)), path, "ingestion_batch_ts")
    return read_layer(spark, path, QUARANTINE_SCHEMA)


# Silver


def silver_build_job(
    bronze_df: DataFrame, silver_path: str, marks: MarkStore, processed_at: _dt.datetime | None = None
) -> int:
    """Clean and deduplicate Bronze rows after Silver's mark, append them, then advance the mark.

    With no new rows nothing is written and the mark stays.
    """
    load = load_after(marks.current(SILVER_JOB))

    def append(increment: DataFrame):
        kept = dedupe_latest(clean_bronze(increment, processed_at))
        # The newest copy of an event always survives, so the largest ingestion
        # time among kept rows is the increment's largest.
        got = write_load(kept, silver_path, load, new_mark=F.max("bronze_ingested_at"))
        return got["rows"], got["new_mark"]

    return incremental_by_mark(bronze_df, marks, SILVER_JOB, append)


def _marks_for(spark: SparkSession, tables_dir: str, work: str) -> MarkStore:
    return MarkStore(spark, f"{work}/ingest_marks", [table_path(tables_dir, "ingest_marks")])


def silver_build(spark: SparkSession, tables_dir: str, processed_at: _dt.datetime | None = None) -> DataFrame:
    """Run the Silver increment over the pending Bronze rows; read the appended rows back."""
    work = new_work_dir(spark, "silver_build")
    silver_build_job(bronze(spark, tables_dir), f"{work}/silver_events", _marks_for(spark, tables_dir, work), processed_at or utc_now())
    return read_layer(spark, f"{work}/silver_events", SILVER_SCHEMA)


def silver_merge_job(
    current: DataFrame, bronze_df: DataFrame, snapshot: SnapshotTable, marks: MarkStore, processed_at: _dt.datetime | None = None
) -> int:
    """Upsert the pending increment into a snapshot holding each event once; newest copy wins.

    The merged snapshot is stored first and the mark saved after, so a retry
    recomputes the same snapshot from the same inputs.
    """
    mark = marks.current(SILVER_JOB)
    increment = rows_after(bronze_df, mark)
    new_mark = increment.agg(F.max("bronze_ingested_at")).collect()[0][0]
    merged = dedupe_latest(current.unionByName(clean_bronze(increment, processed_at)))
    rows = snapshot.overwrite(merged)
    if new_mark is not None:
        marks.save(SILVER_JOB, new_mark)
    return rows


def silver_merge_latest(spark: SparkSession, tables_dir: str, processed_at: _dt.datetime | None = None) -> DataFrame:
    """Merge the pending Bronze increment into a deduplicated Silver snapshot; read it back."""
    work = new_work_dir(spark, "silver_merge_latest")
    snap = SnapshotTable(spark, f"{work}/silver_snapshot", SILVER_SCHEMA, "ingestion_batch_ts")
    silver_merge_job(silver(spark, tables_dir), bronze(spark, tables_dir), snap, _marks_for(spark, tables_dir, work), processed_at or utc_now())
    return snap.read()


def silver_catch_up_job(bronze_df: DataFrame, silver_path: str, marks: MarkStore) -> int:
    """Process the pending ingestion runs one after another, oldest first, advancing the mark after each.

    The mark is an ingestion time, so runs that share one form a single step;
    a stop between steps then never leaves a run behind the mark.  Only the
    pending ingestion times (one row per step) reach the driver.
    """
    mark = marks.current(SILVER_JOB)
    steps = rows_after(bronze_df, mark).select("bronze_ingested_at").distinct().orderBy("bronze_ingested_at").collect()
    total = 0
    for (ingested_at,) in steps:
        step = bronze_df.where(F.col("bronze_ingested_at") == ntz_literal(ingested_at))
        total += write_load(dedupe_within_run(clean_bronze(step, utc_now())), silver_path, load_after(mark))["rows"]
        marks.save(SILVER_JOB, ingested_at)
        mark = ingested_at
    return total


def silver_catch_up_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch Silver up one pending run at a time; read all appended rows back."""
    work = new_work_dir(spark, "silver_catch_up_by_run")
    silver_catch_up_job(bronze(spark, tables_dir), f"{work}/silver_events", _marks_for(spark, tables_dir, work))
    return read_layer(spark, f"{work}/silver_events", SILVER_SCHEMA)


# Gold


def gold_snapshot(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, root, GOLD_SCHEMA, "event_date")


def register_gold_view(spark: SparkSession, snapshot: SnapshotTable, name: str = "user_features", database: str = "gold") -> str:
    """Point the catalog view ``database.name`` at the current snapshot (an atomic catalog update)."""
    path = snapshot.current_path()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{snapshot.root}/_catalog/{database}.db'")
    cols = ", ".join(GOLD_SCHEMA.fieldNames())
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {cols} FROM parquet.`{path}`")
    return f"{database}.{name}"


def gold_build_job(events_df: DataFrame, snapshot: SnapshotTable) -> int:
    """Replace the whole Gold snapshot (schema included) with the features; returns rows written."""
    return snapshot.overwrite(user_features(events_df).select(*GOLD_SCHEMA.fieldNames()))


def gold_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the Gold feature table as a new snapshot, publish it in the catalog, read it back."""
    snap = gold_snapshot(spark, f"{new_work_dir(spark, 'gold_user_features')}/user_features")
    gold_build_job(events(spark, tables_dir), snap)
    register_gold_view(spark, snap)
    return snap.read()


def gold_refresh_job(
    stored: DataFrame, silver_df: DataFrame, increment: DataFrame, snapshot: SnapshotTable
) -> int:
    """Recompute the features of users touched by ``increment``; keep everyone else's rows.

    A user's rows depend only on that user's events, so rebuilding touched
    users from their full history equals a full rebuild.  NULL users match
    each other (null-safe joins).  Their events are found by hash, as sorting
    would put a very active user's whole history in order in one task.
    """
    touched = increment.select("user_id").distinct()
    union = silver_df.unionByName(increment)
    theirs = union.join(touched.hint("shuffle_hash"), union["user_id"].eqNullSafe(touched["user_id"]), "left_semi")
    rebuilt = user_features(dedupe_latest(theirs)).select(*GOLD_SCHEMA.fieldNames())
    kept = stored.join(touched, stored["user_id"].eqNullSafe(touched["user_id"]), "left_anti")
    return snapshot.overwrite(kept.unionByName(rebuilt))


def publish_feature_view(spark: SparkSession, silver_path: str, name: str = "user_features_view", database: str = "gold", location: str | None = None) -> str:
    """Register the always-current feature view over Silver in the catalog, replacing any older one."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {feature_view_sql(silver_path)}")
    return f"{database}.{name}"


def gold_feature_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the Silver-backed feature view under the Gold layer and read it."""
    work = new_work_dir(spark, "gold_feature_view")
    name = publish_feature_view(spark, table_path(tables_dir, "silver_events"), location=f"{work}/gold.db")
    return spark.table(name)


def feature_view_dataframe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same view computed with the DataFrame operators."""
    return feature_view_frame(events(spark, tables_dir))


# Whole pipeline


def run_pipeline_job(
    spark: SparkSession,
    lines: DataFrame,
    bronze_sources: list[DataFrame],
    silver_sources: list[DataFrame],
    work: str,
    marks: MarkStore,
    run_start: _dt.datetime,
    run_id: str | None = None,
) -> dict:
    """Landing files to Bronze to Silver to a fresh Gold snapshot, counting each event once.

    Files already present in Bronze are skipped, the Silver increment is
    written per starting mark and the mark advanced after it, and Gold reads
    Silver deduplicated across runs; a rerun therefore neither repeats rows
    nor changes the output.
    """
    own_bronze = f"{work}/bronze_events"
    own_silver = f"{work}/silver_events"
    existing_bronze = [read_layer(spark, own_bronze, BRONZE_SCHEMA)] + bronze_sources
    all_bronze = existing_bronze[0]
    for b in existing_bronze[1:]:
        all_bronze = all_bronze.unionByName(b)
    seen_files = all_bronze.select("source_file").distinct()
    new_lines = lines.join(seen_files, "source_file", "left_anti")
    counts = {"bronze": 0, "silver": 0, "gold": 0}
    if not new_lines.isEmpty():
        counts["bronze"] = append_partitioned(
            bronze_rows(new_lines, run_id or str(uuid.uuid4()), run_start), own_bronze, "ingestion_batch_ts"
        )
    bronze_now = read_layer(spark, own_bronze, BRONZE_SCHEMA)
    for b in bronze_sources:
        bronze_now = bronze_now.unionByName(b)
    counts["silver"] = silver_build_job(bronze_now, own_silver, marks, run_start)
    silver_now = read_layer(spark, own_silver, SILVER_SCHEMA)
    for s in silver_sources:
        silver_now = silver_now.unionByName(s)
    snap = gold_snapshot(spark, f"{work}/user_features")
    counts["gold"] = gold_build_job(dedupe_latest(silver_now), snap)
    return counts


def run_all_layers(spark: SparkSession, tables_dir: str, run_start: _dt.datetime | None = None, work: str | None = None) -> DataFrame:
    """New landing files through Bronze and Silver to a fresh Gold table; read Gold back."""
    work = work or new_work_dir(spark, "run_all_layers")
    run_pipeline_job(
        spark,
        read_table(spark, tables_dir, "landing_lines"),
        [bronze(spark, tables_dir)],
        [silver(spark, tables_dir)],
        work,
        _marks_for(spark, tables_dir, work),
        run_start or utc_now(),
    )
    return gold_snapshot(spark, f"{work}/user_features").read()


# Maintenance and export


def retract_run_job(
    bronze_df: DataFrame, silver_df: DataFrame, run_id: str, bronze_now: SnapshotTable, silver_now: SnapshotTable, gold_now: SnapshotTable, files_path: str
) -> int:
    """Store Bronze and Silver without one ingestion run, and Gold as if it had never run; returns Gold's rows.

    Where the run had delivered an event again, the next best copy counts once more.  ``files_path`` gets the landing
    files that no remaining run has loaded, for another try.  Inputs stay as they are, so a stopped retraction is simply repeated.
    """
    others = ~F.col("ingestion_run_id").eqNullSafe(F.lit(run_id))
    bronze_now.overwrite(bronze_df.where(others))
    silver_now.overwrite(silver_df.where(others))
    loaded = bronze_now.read().select("source_file").distinct()
    bronze_df.where(~others).select("source_file").distinct().join(loaded, "source_file", "left_anti").write.mode("overwrite").parquet(files_path)
    return gold_build_job(dedupe_latest(silver_now.read()), gold_now)


def retract_run(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Take one ingestion run (by default Silver's latest) back out of all layers; read Gold back."""
    work, stored = new_work_dir(spark, "retract_run"), silver(spark, tables_dir)
    if run_id is None:
        latest = stored.orderBy(F.desc("bronze_ingested_at"), "ingestion_run_id").select("ingestion_run_id").first()
        run_id = latest and latest[0]
    gold_now = gold_snapshot(spark, f"{work}/user_features")
    layer = lambda name, schema: SnapshotTable(spark, f"{work}/{name}", schema, "ingestion_batch_ts")
    bronze_now, silver_now = layer("bronze_events", BRONZE_SCHEMA), layer("silver_events", SILVER_SCHEMA)
    retract_run_job(bronze(spark, tables_dir), stored, run_id, bronze_now, silver_now, gold_now, f"{work}/files_to_load_again")
    return gold_now.read()


def erase_users_job(
    lines: DataFrame, bronze_df: DataFrame, silver_df: DataFrame, user_ids: list[str], tables: dict[str, SnapshotTable]
) -> list[tuple[str, int, int]]:
    """Store all four layers without the given users; returns each layer's name, rows before and rows erased.

    A landing line goes if it holds an id between double quotes anywhere, even in broken JSON.  Ids are compared exactly.
    Features depend on a user's own events only, so Gold without the users equals Gold rebuilt from the remaining Silver.
    Rows are counted while they are written.  Inputs stay as they are, so a stopped erasure is simply repeated.
    """
    quoted = F.array(*[F.lit(f'"{u}"') for u in user_ids]).cast("array<string>")
    theirs = F.coalesce(F.col("user_id").isin(*user_ids), F.lit(False)) if user_ids else F.lit(False)
    named = F.coalesce(F.exists(quoted, lambda u: F.col("line").contains(u)), F.lit(False))
    gold = user_features(dedupe_latest(silver_df)).select(*GOLD_SCHEMA.fieldNames())
    report = []
    for layer, rows, erased in (("landing", lines, named), ("bronze", bronze_df, theirs), ("silver", silver_df, theirs), ("gold", gold, theirs)):
        table = tables[layer]
        counts = observed_write(rows, lambda d, e=erased, t=table: t.overwrite(d.where(~e)), erased=count_where(erased))
        report.append((layer, counts["rows"], counts["erased"] or 0))
    return report


def erase_users(spark: SparkSession, tables_dir: str, user_ids: tuple[str, ...] = ("U000000001",)) -> DataFrame:
    """Remove users from landing files, Bronze, Silver and Gold; per layer, the rows before, erased and after."""
    work = new_work_dir(spark, "erase_users")
    tables = {
        "landing": SnapshotTable(spark, f"{work}/landing_lines", LANDING_LINES_SCHEMA),
        "bronze": SnapshotTable(spark, f"{work}/bronze_events", BRONZE_SCHEMA, "ingestion_batch_ts"),
        "silver": SnapshotTable(spark, f"{work}/silver_events", SILVER_SCHEMA, "ingestion_batch_ts"),
        "gold": gold_snapshot(spark, f"{work}/user_features"),
    }
    lines = read_table(spark, tables_dir, "landing_lines")
    report = erase_users_job(lines, bronze(spark, tables_dir), silver(spark, tables_dir), list(user_ids), tables)
    counts = spark.createDataFrame(report, "layer string, rows_before long, rows_erased long")
    return counts.withColumn("rows_after", F.col("rows_before") - F.col("rows_erased"))


def recluster_job(df: DataFrame, snapshot: SnapshotTable, by: str = "ingestion_batch_ts", num_files: int | None = None) -> int:
    """Rewrite a table range-clustered on ``by`` as a new snapshot; readers switch once it is complete.

    ``repartitionByRange`` samples ``by`` to cut ranges of similar size, each
    task sorts its range and writes one file, so every file covers a narrow,
    mostly disjoint span and Parquet statistics let scans on ``by`` skip files.
    """
    n = num_files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return snapshot.overwrite(df.repartitionByRange(n, F.col(by)).sortWithinPartitions(by))


def bronze_recluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite Bronze ordered by landing window into a new snapshot and read it back."""
    snap = SnapshotTable(spark, f"{new_work_dir(spark, 'bronze_recluster')}/bronze_events", BRONZE_SCHEMA)
    recluster_job(bronze(spark, tables_dir), snap, "ingestion_batch_ts")
    return snap.read()


def masked_user_features(
    spark: SparkSession, tables_dir: str, allowed: tuple[str, ...] = ("behavioral",), salt: str = "reelhouse"
) -> DataFrame:
    """Export the features with tagged columns masked and tags in column metadata; read the export back."""
    tags = governance.column_tags_for(read_table(spark, tables_dir, "column_tags"), "user_features")
    masked = governance.mask_tagged(user_features(events(spark, tables_dir)), tags, set(allowed), salt)
    path = f"{new_work_dir(spark, 'masked_user_features')}/user_features_export"
    masked.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
