"""Declared schemas and vocabulary of the event tables.

Tables are always read with these schemas, so no job pays for schema
inference and time columns stay zone-less (``timestamp_ntz``).
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The nine fields a producer writes for each viewing event, in record order.
EVENT_FIELDS = [
    "user_id",
    "content_id",
    "content_title",
    "genre",
    "event_type",
    "watch_seconds",
    "device",
    "event_ts",
    "ingestion_batch_ts",
]

# Event types a player emits; anything else is a rule violation.
EVENT_TYPES = ["play_start", "pause", "resume", "play_complete", "abandon"]

# Genres of the catalogue, as the wide per-user genre table names them.
KNOWN_GENRES = ["drama", "comedy", "documentary", "sci-fi", "mystery", "reality", "sports"]

# An event has no id; these columns identify it.
EVENT_KEY = ["user_id", "content_id", "event_type", "event_ts"]

# The job name under which Silver saves its high-water mark.
SILVER_JOB = "silver_events"

# Width of one landing window.
LANDING_WINDOW_HOURS = 6

# Text forms of an event time: date, 'T' or a blank, time, no zone.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _s(name, kind=StringType()):
    return StructField(name, kind, True)


BRONZE_SCHEMA = StructType(
    [
        _s("user_id"),
        _s("content_id"),
        _s("content_title"),
        _s("genre"),
        _s("event_type"),
        _s("watch_seconds", LongType()),
        _s("device"),
        _s("event_ts"),
        _s("ingestion_batch_ts", TimestampNTZType()),
        _s("ingestion_run_id"),
        _s("bronze_ingested_at", TimestampNTZType()),
        _s("source_file"),
    ]
)

SILVER_SCHEMA = StructType(
    [f if f.name != "event_ts" else _s("event_ts", TimestampNTZType()) for f in BRONZE_SCHEMA.fields]
    + [_s("silver_processed_at", TimestampNTZType())]
)

LANDING_LINES_SCHEMA = StructType([_s("source_file"), _s("line_no", LongType()), _s("line")])

MARKS_SCHEMA = StructType(
    [_s("job_name"), _s("mark_value", TimestampNTZType()), _s("committed_at", TimestampNTZType())]
)

# Which landing file came with which load of Bronze.
LOADED_FILES_SCHEMA = StructType([_s("source_file"), _s("load"), _s("loaded_at", TimestampNTZType())])

COLUMN_TAGS_SCHEMA = StructType([_s("table_name"), _s("column_name"), _s("tag")])

CONTENT_GRANTS_SCHEMA = StructType(
    [_s("principal"), _s("content_id"), _s("granted_at", TimestampNTZType())]
)

GOLD_SCHEMA = StructType(
    [
        _s("user_id"),
        _s("event_date", DateType()),
        _s("total_watch_seconds", LongType()),
        _s("distinct_titles_watched", LongType()),
        _s("completions", LongType()),
        _s("abandons", LongType()),
        _s("top_genre"),
        _s("genre_affinity_score", DoubleType()),
        _s("churn_risk_flag", BooleanType()),
    ]
)

# Typed Bronze as loaded by name: both times parsed, no run id.
TYPED_BRONZE_SCHEMA = StructType(
    [f if f.name != "event_ts" else _s("event_ts", TimestampNTZType()) for f in BRONZE_SCHEMA.fields if f.name != "ingestion_run_id"]
)

QUARANTINE_SCHEMA = StructType(BRONZE_SCHEMA.fields + [_s("reasons", ArrayType(StringType()))])

TABLE_SCHEMAS = {
    "bronze_events": BRONZE_SCHEMA,
    "silver_events": SILVER_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "ingest_marks": MARKS_SCHEMA,
    "column_tags": COLUMN_TAGS_SCHEMA,
    "content_grants": CONTENT_GRANTS_SCHEMA,
}
