"""Continuously updated aggregates over the event feeds.

Streaming aggregations run in update mode without a watermark, so late rows
are never dropped however late they are; state holds one entry per group
(a user-day or a title-hour), bounded by the calendar and the catalogue.
The groups that a micro-batch changes are stored in a partition per batch id;
readers take the latest version of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.functions.columns import count_where, event_date, parse_event_time
from reelhouse.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from reelhouse.session import new_work_dir
from reelhouse.sources.tables import scan_or_empty, table_path
from reelhouse.streaming.common import drain, latest_values, publish_updates, stream_table, write_batch


def read_published(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current value of every group: its latest published version."""
    return latest_values(spark.read.parquet(path), keys, columns)


def daily_watch_totals(silver_stream: DataFrame) -> DataFrame:
    """Streaming per user-day totals over Silver rows as given (copies from other runs counted)."""
    t = F.col("event_type")
    return silver_stream.groupBy("user_id", event_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("watch_seconds").alias("total_watch_seconds"),
        count_where(t == "play_complete").alias("completions"),
        count_where(t == "abandon").alias("abandons"),
    )


DAILY_COLUMNS = ["user_id", "event_date", "events", "total_watch_seconds", "completions", "abandons"]


def streaming_daily_watch(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-user daily totals current from the Silver stream; read the published totals."""
    work = new_work_dir(spark, "streaming_daily_watch")
    feed = stream_table(spark, table_path(tables_dir, "silver_events"), SILVER_SCHEMA, max_files_per_trigger)
    publish_updates(daily_watch_totals(feed), f"{work}/updates", f"{work}/_checkpoint")
    return read_published(spark, f"{work}/updates", ["user_id", "event_date"], DAILY_COLUMNS)


def hourly_title_plays(bronze_stream: DataFrame) -> DataFrame:
    """Title starts per tumbling hour of event time, every copy counted."""
    t = parse_event_time("event_ts")
    starts = bronze_stream.select(t.alias("_t"), "content_id", "event_type").where(
        F.col("_t").isNotNull() & F.col("content_id").isNotNull() & (F.col("event_type") == "play_start")
    )
    return starts.groupBy(F.window("_t", "1 hour")["start"].alias("window_start"), "content_id").agg(
        F.count(F.lit(1)).alias("plays")
    )


def streaming_hourly_title_plays(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count title starts per event-time hour from the Bronze feed; read the published counts."""
    work = new_work_dir(spark, "streaming_hourly_title_plays")
    feed = stream_table(spark, table_path(tables_dir, "bronze_events"), BRONZE_SCHEMA, max_files_per_trigger)
    publish_updates(hourly_title_plays(feed), f"{work}/updates", f"{work}/_checkpoint")
    return read_published(spark, f"{work}/updates", ["window_start", "content_id"], ["window_start", "content_id", "plays"])


ALERT_KEYS = ["user_id", "event_date"]
ALERT_SCHEMA = "user_id string, event_date date, abandons long, action string"


def churn_counts(silver_stream: DataFrame) -> DataFrame:
    """Streaming completions and abandons per user-day, over Silver rows as given."""
    return daily_watch_totals(silver_stream).select(*ALERT_KEYS, "completions", "abandons")


def alert_events(counts: DataFrame, standing: DataFrame) -> DataFrame:
    """Alert, update and withdrawal events of the user-days in ``counts``, given the alerts ``standing`` so far."""
    old = standing.select(F.col("user_id").alias("_user"), F.col("event_date").alias("_day"), F.lit(True).alias("_before"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("event_date").eqNullSafe(F.col("_day"))
    now, before = (F.col("completions") == 0) & (F.col("abandons") >= 1), F.col("_before").isNotNull()
    action = F.when(now & before, "update").when(now, "alert").when(before, "withdraw")
    events = counts.join(old, same, "left").select(*ALERT_KEYS, "abandons", action.alias("action"))
    return events.where("action is not null")


def publish_alerts(silver_stream: DataFrame, path: str, checkpoint: str) -> None:
    """Store each micro-batch's alert, update and withdrawal events.

    Which alerts stood before a batch is read from the events of earlier batches, so a replayed batch finds the same.
    """
    stored = StructType.fromDDL(f"{ALERT_SCHEMA}, batch_id int")

    def publish(counts: DataFrame, batch_id: int) -> None:
        earlier = scan_or_empty(counts.sparkSession, path, stored).where(F.col("batch_id") < batch_id)
        write_batch(alert_events(counts, standing_alerts(earlier)), path, batch_id)

    drain(churn_counts(silver_stream).writeStream.outputMode("update").foreachBatch(publish), checkpoint)


def standing_alerts(events: DataFrame) -> DataFrame:
    """User-days whose latest alert event is not a withdrawal."""
    latest = latest_values(events, ALERT_KEYS, [*ALERT_KEYS, "abandons", "action"])
    return latest.where(F.col("action") != "withdraw").drop("action")


def current_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that stand after all stored micro-batches."""
    return standing_alerts(spark.read.parquet(path))


def streaming_churn_alerts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raise and withdraw churn alerts from the Silver stream; read the alerts standing at the end."""
    work = new_work_dir(spark, "streaming_churn_alerts")
    feed = stream_table(spark, table_path(tables_dir, "silver_events"), SILVER_SCHEMA, max_files_per_trigger)
    publish_alerts(feed, f"{work}/alerts", f"{work}/_checkpoint")
    return current_alerts(spark, f"{work}/alerts")
