"""The daily job: landing files through Bronze and Silver to Gold, on tables that last.

Everything lies under one root folder::

    bronze/events/load=.../     one partition per load of landing files
    loaded_files/               which landing file came with which load
    silver/events/load=.../     one partition per increment of Bronze
    gold/user_features/as_of=.../   one complete feature table per state of Silver
    ingest_marks/               how far Silver and Gold have come

Each stage writes its rows first and then one small record of them: the file
list for Bronze, a mark for Silver and Gold.  A partition is named after the
record before it, so a run that was stopped in between finds the same name
again and replaces the partition whole.  Nothing is counted twice and no
line of a half-loaded file is lost.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.dedupe import latest_events
from reelhouse.operators.features import user_features
from reelhouse.plans.layers import load_after, read_layer, silver_build_job
from reelhouse.schemas import BRONZE_SCHEMA, EVENT_KEY, GOLD_SCHEMA, LOADED_FILES_SCHEMA, SILVER_JOB, SILVER_SCHEMA
from reelhouse.sources.landing import bronze_rows, landing_files, scan_json_lines
from reelhouse.sources.marks import MarkStore
from reelhouse.sources.tables import scan_or_empty, write_load

#: The job name under which Gold saves the Silver mark that it covers.
GOLD_JOB = "gold_user_features"


@dataclass(frozen=True)
class DailyRun:
    """What one run added, and the Gold table after it."""

    files_loaded: int
    bronze_rows: int
    silver_rows: int
    gold_rows: int
    gold_watch_seconds: int | None


class DailyLayers:
    """The layers under one root folder, and the stages that bring them up to date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.marks = MarkStore(spark, f"{self.root}/ingest_marks")

    def bronze(self) -> DataFrame:
        return read_layer(self.spark, f"{self.root}/bronze/events", BRONZE_SCHEMA)

    def silver(self) -> DataFrame:
        return read_layer(self.spark, f"{self.root}/silver/events", SILVER_SCHEMA)

    def gold(self) -> DataFrame:
        """The last complete feature table; one that is being written does not count yet."""
        covered = self.marks.current(GOLD_JOB)
        if covered is None:
            return self.spark.createDataFrame([], GOLD_SCHEMA)
        return read_layer(self.spark, self._gold_path(covered), GOLD_SCHEMA)

    def loaded_files(self) -> DataFrame:
        return scan_or_empty(self.spark, f"{self.root}/loaded_files", LOADED_FILES_SCHEMA)

    def _gold_path(self, covered: _dt.datetime) -> str:
        return f"{self.root}/gold/user_features/as_of={covered:%Y%m%dT%H%M%S%f}"

    def load_bronze(self, landing: str | list[str], run_start: _dt.datetime, run_id: str | None = None) -> tuple[int, int]:
        """Append the records of all files below ``landing`` that no finished load has; returns files and rows.

        The names of the new files pass through the driver, as they do in any Spark scan of files.
        """
        loaded = self.loaded_files()
        last = loaded.agg(F.max("loaded_at")).collect()[0][0]
        new = landing_files(self.spark, landing).join(loaded, "source_file", "left_anti").collect()
        if not new:
            return 0, 0
        if last is not None and run_start <= last:
            # Silver reads what is later than its mark and would never see these rows.
            raise ValueError(f"run_start {run_start} is not after the last load at {last}")
        load = load_after(last)
        rows = bronze_rows(scan_json_lines(self.spark, [f["path"] for f in new]), run_id or str(uuid.uuid4()), run_start)
        written = write_load(rows, f"{self.root}/bronze/events", load)["rows"]
        record = self.spark.createDataFrame([(f["source_file"], load, run_start) for f in new], LOADED_FILES_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/loaded_files")
        return len(new), written

    def build_silver(self, processed_at: _dt.datetime) -> int:
        """Append the cleaned Bronze rows after Silver's mark; returns rows."""
        return silver_build_job(self.bronze(), f"{self.root}/silver/events", self.marks, processed_at)

    def build_gold(self) -> None:
        """Write the features of all of Silver beside the current table, then let readers see them.

        Nothing is done if Gold covers Silver's mark already.
        """
        covered = self.marks.current(SILVER_JOB)
        if covered is None or covered == self.marks.current(GOLD_JOB):
            return
        # A load of Silver holds each event once and loads differ in ingestion time, so that time alone
        # decides between copies.  No other column is needed to rank them, and none is shuffled for it.
        silver = self.silver().select(*EVENT_KEY, "genre", "watch_seconds", "bronze_ingested_at")
        features = user_features(latest_events(silver)).select(*GOLD_SCHEMA.fieldNames())
        features.write.mode("overwrite").parquet(self._gold_path(covered))
        self.marks.save(GOLD_JOB, covered)

    def run(self, landing: str | list[str], run_start: _dt.datetime, run_id: str | None = None) -> DailyRun:
        """One day's run over the landing folder or folders; also the way to finish a run that was stopped."""
        files, bronze = self.load_bronze(landing, run_start, run_id)
        silver = self.build_silver(run_start)
        self.build_gold()
        rows, seconds = self.gold().agg(F.count(F.lit(1)), F.sum("total_watch_seconds")).collect()[0]
        return DailyRun(files, bronze, silver, rows, seconds)
