"""Table scans and sinks over Parquet folders.

Tables are always read with a declared schema (no inference pass, and
zone-less times stay zone-less).  Writers report the rows they wrote with an
``Observation`` collected during the write itself, so no second pass over the
data is needed to count it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.columns import utc_now
from reelhouse.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Current contents of a Parquet table, read with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the event-pipeline tables by name, with its declared schema."""
    return scan_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def scan_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when it does not exist yet."""
    try:
        return scan_table(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def observed_write(df: DataFrame, write, **metrics) -> dict:
    """Run ``write`` on ``df`` while collecting its row count and ``metrics`` in the same pass."""
    obs = Observation(f"write_{uuid.uuid4().hex}")
    exprs = [F.count(F.lit(1)).alias("rows")] + [m.alias(k) for k, m in metrics.items()]
    write(df.observe(obs, *exprs))
    try:
        got = obs.get
    except Exception:
        # No metrics arrive when the write saw no row at all.
        if df.isEmpty():
            return {"rows": 0, **{k: None for k in metrics}}
        raise
    return {"rows": int(got.get("rows", 0) or 0), **{k: got.get(k) for k in metrics}}


def _observed_write(df: DataFrame, write) -> int:
    return observed_write(df, write)["rows"]


def append_partitioned(df: DataFrame, path: str, by: str | list[str] | None = "ingestion_batch_ts") -> int:
    """Append rows to a partitioned Parquet table, creating it on first use.

    ``rebalance`` on the partition column keeps file counts and sizes even
    without forcing one task per partition value.  Returns the rows written.
    """
    cols = [by] if isinstance(by, str) else list(by or [])

    def write(d: DataFrame) -> None:
        if cols:
            d = d.hint("rebalance", *cols)
        w = d.write.mode("append")
        if cols:
            w = w.partitionBy(*cols)
        w.parquet(path)

    return _observed_write(df, write)


def write_load(df: DataFrame, path: str, load: str, by: str = "ingestion_batch_ts", **metrics) -> dict:
    """Store one load's rows as the ``load=`` partition of a table; repeating the load replaces it whole.

    Every writer of a table with loads uses this layout, so the table reads
    the same by path and through the catalog.  Returns what ``observed_write`` does.
    """
    target = f"{path.rstrip('/')}/load={load}"
    return observed_write(
        df, lambda d: d.hint("rebalance", by).write.mode("overwrite").partitionBy(by).parquet(target), **metrics
    )


def insert_with_defaults(df: DataFrame, path: str, schema: StructType, defaults: dict, by: str | None = None) -> int:
    """Append ``df``'s named columns to a table; omitted columns take ``defaults`` (else NULL).

    Defaults are column expressions such as the insert time; the table's
    column order and types come from ``schema``.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return append_partitioned(df.select(*cols), path, by)


def register_layers(spark: SparkSession, root: str) -> list[str]:
    """Declare the bronze, silver and gold schemas and the two event tables in the catalog; idempotent.

    Tables are Parquet at fixed locations under ``root``, so the catalog and
    path-based jobs see the same files.  Bronze is partitioned by landing
    window, Silver by load and landing window.
    """
    root = root.rstrip("/")
    names = []
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")
    for layer, loads in (("bronze", []), ("silver", ["load"])):
        fields = [f"{f.name} {f.dataType.simpleString()}" for f in TABLE_SCHEMAS[f"{layer}_events"].fields]
        cols = ", ".join(fields + [f"{c} string" for c in loads])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {layer}.events ({cols}) USING parquet "
            f"PARTITIONED BY ({', '.join([*loads, 'ingestion_batch_ts'])}) LOCATION '{root}/{layer}/events'"
        )
        names.append(f"{layer}.events")
    return names


def publish_partitions(spark: SparkSession, table: str) -> None:
    """Make partitions written by path visible in the catalog table, and forget those that are gone."""
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


COMMIT_SCHEMA = "snapshot_path string, rows bigint, committed_at timestamp_ntz"


class SnapshotTable:
    """A table replaced as a whole, where readers never see a half-written state.

    Each overwrite writes a complete new snapshot folder, and only then appends
    one row naming it to the table's commit log.  Readers take the latest
    committed snapshot, so they see either the old table or the new one.  A
    failed write leaves an orphan folder that no commit names.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        return scan_or_empty(self.spark, self.commits_path, StructType.fromDDL(COMMIT_SCHEMA))

    def current_commit(self):
        """The latest commit row (path, rows, time), or None before the first write."""
        rows = self.commits().orderBy(F.col("committed_at").desc()).limit(1).collect()
        return rows[0] if rows else None

    def current_path(self) -> str | None:
        commit = self.current_commit()
        return commit["snapshot_path"] if commit else None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return scan_table(self.spark, path, self.schema).select(*self.schema.fieldNames())

    def overwrite(self, df: DataFrame) -> int:
        """Write ``df`` as the new snapshot (schema included) and commit it; returns its rows."""
        now = utc_now()
        path = f"{self.root}/snapshots/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

        def write(d: DataFrame) -> None:
            if self.partition_by:
                d.hint("rebalance", self.partition_by).write.mode("errorifexists").partitionBy(self.partition_by).parquet(path)
            else:
                d.write.mode("errorifexists").parquet(path)

        rows = _observed_write(df, write)
        commit = self.spark.createDataFrame([(path, rows, now)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        return rows
