"""DuckDB reference SQL for the layer jobs and the streams, over views named after the tables.

Only jobs whose output does not depend on a run id or a clock have an entry;
run-stamped columns are checked separately by the tests.
"""

from reelhouse.plans.features_sql import AFFINITY_CTE, DAILY_CTE, GOLD_USER_FEATURES_SQL
from reelhouse.plans.reports_sql import CURRENT_MARK, PARSED_TS

FIELDS = "['user_id', 'content_id', 'content_title', 'genre', 'event_type', 'watch_seconds', 'device', 'event_ts', 'ingestion_batch_ts']"


def _parsed(col: str) -> str:
    return PARSED_TS.replace("event_ts", col)


def _text(name: str) -> str:
    return f"CASE WHEN json_type(line, '$.{name}') = 'VARCHAR' THEN json_extract_string(line, '$.{name}') END"


# Landing lines read by exact field name, as Bronze's nine fields.
LANDING_RECORDS_CTE = f"""lines AS (
  SELECT source_file, line_no,
         CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END THEN line END AS line
  FROM landing_lines WHERE NOT regexp_full_match(line, '\\s*')),
records AS (
  SELECT {_text('user_id')} AS user_id, {_text('content_id')} AS content_id,
         {_text('content_title')} AS content_title, {_text('genre')} AS genre,
         {_text('event_type')} AS event_type,
         CASE WHEN json_type(line, '$.watch_seconds') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(line, '$.watch_seconds') AS BIGINT) END AS watch_seconds,
         {_text('device')} AS device, {_text('event_ts')} AS event_ts,
         {_parsed(_text('ingestion_batch_ts'))} AS ingestion_batch_ts,
         source_file
  FROM lines)"""

BRONZE_INGEST_FIELDS_SQL = f"""
WITH {LANDING_RECORDS_CTE} SELECT * FROM records
"""

LANDING_VALIDATION_SQL = f"""
WITH l0 AS (
  SELECT source_file, line, regexp_full_match(line, '\\s*') AS blank,
         NOT regexp_full_match(line, '\\s*') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS valid
  FROM landing_lines),
l AS (SELECT *, CASE WHEN valid THEN line END AS vline FROM l0),
f AS (
  SELECT *,
    coalesce(len(list_filter(json_keys(vline), lambda k: list_contains({FIELDS}, lower(k)) AND NOT list_contains({FIELDS}, k))) > 0, false) AS case_variant,
    coalesce(len(list_filter(json_keys(vline), lambda k: NOT list_contains({FIELDS}, lower(k)))) > 0, false) AS extra_key,
    coalesce(NOT list_has_all(json_keys(vline), {FIELDS}), false) AS missing,
    coalesce(json_type(vline, '$.watch_seconds') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(json_type(vline, '$.event_ts') <> 'NULL'
                  AND {_parsed(_text('event_ts').replace('line', 'vline'))} IS NULL, false) AS bad_value
  FROM l),
r AS (SELECT source_file, line, count(*) - 1 AS extra FROM l WHERE NOT blank GROUP BY 1, 2)
SELECT f.source_file, count(*) AS total_lines,
       count(CASE WHEN blank THEN 1 END) AS blank_lines,
       count(CASE WHEN NOT blank AND NOT valid THEN 1 END) AS invalid_lines,
       count(CASE WHEN case_variant THEN 1 END) AS case_variant_lines,
       count(CASE WHEN extra_key THEN 1 END) AS extra_key_lines,
       count(CASE WHEN missing THEN 1 END) AS missing_field_lines,
       count(CASE WHEN bad_value THEN 1 END) AS bad_value_lines,
       CAST(coalesce((SELECT sum(extra) FROM r WHERE r.source_file = f.source_file), 0) AS BIGINT) AS repeated_lines
FROM f GROUP BY f.source_file
"""

LANDING_KEY_INVENTORY_SQL = f"""
WITH v AS (SELECT source_file, line_no, line FROM landing_lines
           WHERE NOT regexp_full_match(line, '\\s*') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END),
k AS (SELECT source_file, line_no, line, unnest(json_keys(line)) AS key_name FROM v),
t AS (SELECT *, json_type(line, '$."' || key_name || '"') AS jt FROM k)
SELECT key_name, count(*) AS lines, count(DISTINCT source_file) AS files,
       list_sort(list_distinct(list(CASE WHEN jt = 'VARCHAR' THEN 'string' WHEN jt = 'NULL' THEN 'null'
                                          WHEN jt = 'OBJECT' THEN 'object' WHEN jt = 'ARRAY' THEN 'array'
                                          WHEN jt = 'BOOLEAN' THEN 'boolean' ELSE 'number' END))) AS json_types,
       list_contains({FIELDS}, key_name) AS is_field,
       CASE WHEN NOT list_contains({FIELDS}, key_name) AND list_contains({FIELDS}, lower(key_name))
            THEN lower(key_name) END AS case_variant_of
FROM t GROUP BY key_name
"""

EVENT_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT *, list_filter([
    CASE WHEN {PARSED_TS} IS NULL THEN 'bad_event_ts' END,
    CASE WHEN watch_seconds IS NULL OR watch_seconds < 0 OR watch_seconds > 3600 THEN 'bad_watch_seconds' END,
    CASE WHEN content_id IS NULL THEN 'null_content' END,
    CASE WHEN user_id IS NULL THEN 'null_user' END,
    CASE WHEN event_type = 'play_start' AND watch_seconds IS NOT NULL AND watch_seconds <> 0 THEN 'start_with_seconds' END,
    CASE WHEN event_type IS NULL OR event_type NOT IN ('play_start', 'pause', 'resume', 'play_complete', 'abandon')
         THEN 'unknown_event_type' END], lambda x: x IS NOT NULL) AS reasons
  FROM bronze_events)
SELECT * FROM r WHERE len(reasons) > 0
"""

BRONZE_RECLUSTER_SQL = "SELECT * FROM bronze_events"

BRONZE_CHANGE_FEED_SQL = "SELECT * FROM bronze_events"

# Bronze rows after Silver's mark, cleaned into Silver's form.
CLEANED_INCREMENT_CTE = f"""increment AS (
  SELECT user_id, content_id, content_title, genre, event_type, watch_seconds, coalesce(device, 'unknown') AS device,
         {PARSED_TS} AS event_ts, ingestion_batch_ts, ingestion_run_id, bronze_ingested_at, source_file
  FROM bronze_events WHERE {CURRENT_MARK} IS NULL OR bronze_ingested_at > {CURRENT_MARK})"""


def _latest(source: str) -> str:
    return f"""events AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, content_id, event_type, event_ts
      ORDER BY bronze_ingested_at DESC NULLS LAST, watch_seconds DESC NULLS LAST,
               content_title ASC NULLS LAST, genre ASC NULLS LAST, device ASC NULLS LAST,
               ingestion_batch_ts ASC NULLS LAST, ingestion_run_id ASC NULLS LAST,
               source_file ASC NULLS LAST) AS copy_rank
    FROM {source}) WHERE copy_rank = 1)"""


_GOLD_SELECT = f"""{DAILY_CTE}, {AFFINITY_CTE}
SELECT d.user_id, d.event_date, d.total_watch_seconds, d.distinct_titles_watched, d.completions,
       d.abandons, t.top_genre, t.genre_affinity_score,
       (d.completions = 0 AND d.abandons >= 1) AS churn_risk_flag
FROM daily d LEFT JOIN top_genre t ON d.user_id = t.user_id
"""

_SILVER_COLS = ("user_id, content_id, content_title, genre, event_type, watch_seconds, device, event_ts, "
                "ingestion_batch_ts, ingestion_run_id, bronze_ingested_at, source_file")

GOLD_REFRESH_SQL = f"""
WITH {CLEANED_INCREMENT_CTE},
both_layers AS (SELECT {_SILVER_COLS} FROM silver_events UNION ALL SELECT * FROM increment),
{_latest('both_layers')}, {_GOLD_SELECT}
"""

# Landing records count as ingested after everything else, so they win ties on ingestion time.
RUN_ALL_LAYERS_SQL = f"""
WITH {CLEANED_INCREMENT_CTE}, {LANDING_RECORDS_CTE},
landed AS (
  SELECT user_id, content_id, content_title, genre, event_type, watch_seconds, coalesce(device, 'unknown') AS device,
         {PARSED_TS} AS event_ts, ingestion_batch_ts, 'landing' AS ingestion_run_id,
         TIMESTAMP '9999-12-31 00:00:00' AS bronze_ingested_at, source_file
  FROM records),
all_layers AS (SELECT {_SILVER_COLS} FROM silver_events UNION ALL SELECT * FROM increment UNION ALL SELECT * FROM landed),
{_latest('all_layers')}, {_GOLD_SELECT}
"""

MASKED_USER_FEATURES_SQL = f"""
WITH {_latest('silver_events')}, {_GOLD_SELECT.replace('SELECT d.user_id,', "SELECT CASE WHEN d.user_id IS NOT NULL THEN sha256('reelhouse' || d.user_id) END AS user_id,")}
"""

MASK_TAGGED_COLUMNS_SQL = """
SELECT CASE WHEN user_id IS NOT NULL THEN sha256('reelhouse' || user_id) END AS user_id,
       content_id, content_title, genre, event_type, watch_seconds, CAST(NULL AS VARCHAR) AS device, event_ts,
       ingestion_batch_ts, ingestion_run_id, bronze_ingested_at, source_file, silver_processed_at
FROM silver_events
"""

STREAMING_DAILY_WATCH_SQL = """
SELECT user_id, CAST(event_ts AS DATE) AS event_date, count(*) AS events,
       CAST(sum(watch_seconds) AS BIGINT) AS total_watch_seconds,
       count(CASE WHEN event_type = 'play_complete' THEN 1 END) AS completions,
       count(CASE WHEN event_type = 'abandon' THEN 1 END) AS abandons
FROM silver_events GROUP BY 1, 2
"""

STREAMING_HOURLY_TITLE_PLAYS_SQL = f"""
SELECT date_trunc('hour', {PARSED_TS}) AS window_start, content_id, count(*) AS plays
FROM bronze_events
WHERE {PARSED_TS} IS NOT NULL AND content_id IS NOT NULL AND event_type = 'play_start'
GROUP BY 1, 2
"""

STREAMING_CHURN_ALERTS_SQL = """
SELECT user_id, CAST(event_ts AS DATE) AS event_date, count(CASE WHEN event_type = 'abandon' THEN 1 END) AS abandons
FROM silver_events GROUP BY 1, 2
HAVING count(CASE WHEN event_type = 'play_complete' THEN 1 END) = 0
   AND count(CASE WHEN event_type = 'abandon' THEN 1 END) >= 1
"""

# The Silver increment as silver_build appends it, without the insert time.
SILVER_BUILD_SQL = f"""
WITH {CLEANED_INCREMENT_CTE}, {_latest('increment')} SELECT * FROM events
"""


def _per_run(source: str) -> str:
    return f"""SELECT * EXCLUDE (copy_rank) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, content_id, event_type, event_ts, ingestion_run_id
    ORDER BY watch_seconds DESC NULLS LAST, content_title ASC NULLS LAST, genre ASC NULLS LAST,
             device ASC NULLS LAST, ingestion_batch_ts ASC NULLS LAST, source_file ASC NULLS LAST) AS copy_rank
  FROM {source}) WHERE copy_rank = 1"""


# Every pending run deduplicated on its own, without the insert time.
SILVER_CATCH_UP_BY_RUN_SQL = f"""
WITH {CLEANED_INCREMENT_CTE} {_per_run('increment')}
"""

# All of Bronze cleaned and deduplicated within each run, as the Silver stream inserts it.
SILVER_STREAM_INSERT_SQL = f"""
WITH cleaned AS (
  SELECT user_id, content_id, content_title, genre, event_type, watch_seconds, coalesce(device, 'unknown') AS device,
         {PARSED_TS} AS event_ts, ingestion_batch_ts, ingestion_run_id, bronze_ingested_at, source_file
  FROM bronze_events) {_per_run('cleaned')}
"""

# The merged Silver snapshot without the insert time (which only breaks ties between identical copies).
SILVER_MERGE_LATEST_SQL = f"""
WITH {CLEANED_INCREMENT_CTE},
both_layers AS (SELECT {_SILVER_COLS} FROM silver_events UNION ALL SELECT * FROM increment),
{_latest('both_layers')} SELECT * FROM events
"""

_SERVING = "SELECT * FROM ({gold}) WHERE user_id IS NOT NULL AND event_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_date DESC) = 1"

SERVING_FEATURE_DELTA_SQL = f"""
WITH before AS ({_SERVING.format(gold=GOLD_USER_FEATURES_SQL)}), after AS ({_SERVING.format(gold=GOLD_REFRESH_SQL)}),
changed AS (SELECT * FROM after EXCEPT SELECT * FROM before)
SELECT c.*, CASE WHEN b.user_id IS NULL THEN 'insert' ELSE 'update' END AS change FROM changed c LEFT JOIN before b USING (user_id)
"""

_LATEST_RUN = "(SELECT ingestion_run_id FROM silver_events ORDER BY bronze_ingested_at DESC, ingestion_run_id LIMIT 1)"

RETRACT_RUN_SQL = GOLD_USER_FEATURES_SQL.replace(
    "FROM silver_events", f"FROM (SELECT * FROM silver_events WHERE ingestion_run_id IS DISTINCT FROM {_LATEST_RUN})"
)
