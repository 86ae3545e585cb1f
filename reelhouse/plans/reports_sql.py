"""DuckDB reference SQL for the activity, title, quality and governance reports.

Views are named after the tables.  Windowed rules are restated as plain
self-joins or single-machine windows, so the comparison checks the
distributed plans (chunked lags, calendar-bounded windows) against a direct
reading of the definition.
"""

from reelhouse.plans.features_sql import DAILY_CTE, GOLD_USER_FEATURES_SQL, LATEST_EVENTS_CTE

E = LATEST_EVENTS_CTE

# 'YYYY-MM-DD[T or space]HH:MM:SS' text as a zone-less time, else NULL.
PARSED_TS = (
    "CASE WHEN regexp_full_match(event_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN TRY_CAST(replace(event_ts, 'T', ' ') AS TIMESTAMP) END"
)

# Silver's current mark, or NULL when the job never saved one.
CURRENT_MARK = (
    "(SELECT mark_value FROM ingest_marks WHERE job_name = 'silver_events' "
    "ORDER BY committed_at DESC, mark_value DESC LIMIT 1)"
)

SESSIONS_CTE = """flagged AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                   OR event_ts - lag(event_ts) OVER w > INTERVAL (gap) MINUTE THEN 1 ELSE 0 END AS new_session
  FROM events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, content_id, event_type)),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_ts, content_id, event_type
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged)"""

USER_SESSIONS_SQL = f"""
WITH {E}, {SESSIONS_CTE.replace('(gap)', '30')}
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds, count(DISTINCT content_id) AS titles,
       count(CASE WHEN event_type = 'play_complete' THEN 1 END) AS completions
FROM numbered GROUP BY user_id, session_no
"""

BINGE_SESSIONS_SQL = f"""
WITH {E}, {SESSIONS_CTE.replace('(gap)', '30')}
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(CASE WHEN event_type = 'play_complete' THEN 1 END) AS completions,
       count(DISTINCT CASE WHEN event_type = 'play_complete' THEN content_id END) AS titles_completed,
       CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM numbered GROUP BY user_id, session_no
HAVING count(CASE WHEN event_type = 'play_complete' THEN 1 END) >= 3
"""

ROLLING_7DAY_WATCH_SQL = f"""
WITH {E}, {DAILY_CTE},
d AS (SELECT * FROM daily WHERE user_id IS NOT NULL AND event_date IS NOT NULL)
SELECT a.user_id, a.event_date, CAST(sum(b.total_watch_seconds) AS BIGINT) AS watch_seconds_window,
       count(*) AS active_days_window, CAST(sum(b.completions) AS BIGINT) AS completions_window
FROM d a JOIN d b ON a.user_id = b.user_id AND b.event_date BETWEEN a.event_date - INTERVAL 6 DAY AND a.event_date
GROUP BY 1, 2
"""

WEEKLY_USER_FEATURES_SQL = f"""
WITH {E}
SELECT user_id, CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE) AS week_start,
       CAST(sum(watch_seconds) AS BIGINT) AS total_watch_seconds,
       count(DISTINCT CAST(event_ts AS DATE)) AS active_days, count(*) AS events,
       count(CASE WHEN event_type = 'play_complete' THEN 1 END) AS completions,
       count(CASE WHEN event_type = 'abandon' THEN 1 END) AS abandons,
       count(DISTINCT content_id) AS distinct_titles
FROM events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2
"""

# Brute force: each active day against all of the user's rows up to that day.
TOP_GENRE_AS_OF_DAY_SQL = f"""
WITH {E},
e AS (SELECT user_id, genre, watch_seconds, CAST(event_ts AS DATE) AS d FROM events
      WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
days AS (SELECT DISTINCT user_id, d AS event_date FROM e),
g AS (SELECT days.user_id, days.event_date, e.genre, sum(e.watch_seconds) AS gs
      FROM days JOIN e ON e.user_id = days.user_id AND e.d <= days.event_date GROUP BY 1, 2, 3),
t AS (SELECT user_id, event_date, sum(gs) AS ts FROM g GROUP BY 1, 2),
s AS (SELECT g.user_id, g.event_date, g.genre,
             CASE WHEN t.ts > 0 THEN g.gs::DOUBLE / t.ts ELSE 0.0 END AS share
      FROM g JOIN t USING (user_id, event_date))
SELECT user_id, event_date, genre AS top_genre, share AS genre_affinity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, event_date ORDER BY share DESC NULLS LAST, genre ASC NULLS LAST) AS r
  FROM s) WHERE r = 1
"""

DENSE_DAILY_FEATURES_SQL = f"""
WITH {E},
e AS (SELECT user_id, CAST(event_ts AS DATE) AS d, watch_seconds FROM events
      WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
daily AS (SELECT user_id, d, count(*) AS n, sum(watch_seconds) AS s FROM e GROUP BY 1, 2),
spans AS (SELECT user_id, min(d) AS lo, max(d) AS hi FROM daily GROUP BY 1),
cal AS (SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date FROM spans)
SELECT c.user_id, c.event_date, CAST(coalesce(x.n, 0) AS BIGINT) AS events,
       CAST(coalesce(x.s, 0) AS BIGINT) AS total_watch_seconds, coalesce(x.n, 0) > 0 AS active,
       CAST(c.event_date - (SELECT max(y.d) FROM daily y WHERE y.user_id = c.user_id AND y.d <= c.event_date) AS INTEGER)
         AS days_since_active
FROM cal c LEFT JOIN daily x ON x.user_id = c.user_id AND x.d = c.event_date
"""

USER_LIFETIME_SUMMARY_SQL = f"""
WITH {E}
SELECT user_id, count(*) AS events, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(DISTINCT CAST(event_ts AS DATE)) AS active_days, CAST(sum(watch_seconds) AS BIGINT) AS total_watch_seconds,
       count(DISTINCT content_id) AS distinct_titles,
       count(CASE WHEN event_type = 'play_complete' THEN 1 END) AS completions
FROM events GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH {E}
SELECT CAST(event_ts AS DATE) AS event_date, count(DISTINCT user_id) AS active_users, count(*) AS events,
       CAST(sum(watch_seconds) AS BIGINT) AS total_watch_seconds
FROM events WHERE event_ts IS NOT NULL GROUP BY 1
"""

NEW_USERS_PER_DAY_SQL = f"""
WITH {E},
f AS (SELECT user_id, min(CAST(event_ts AS DATE)) AS first_date FROM events
      WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1),
days AS (SELECT DISTINCT first_date FROM f)
SELECT days.first_date,
       (SELECT count(*) FROM f WHERE f.first_date = days.first_date) AS new_users,
       (SELECT count(*) FROM f WHERE f.first_date <= days.first_date) AS cumulative_users
FROM days
"""

RETENTION_COHORTS_SQL = f"""
WITH {E},
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(event_ts AS DATE)) AS DATE) AS wk FROM events
      WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
c AS (SELECT user_id, min(wk) AS cohort_week FROM w GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1),
act AS (SELECT c.cohort_week, CAST((w.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
        FROM w JOIN c USING (user_id) GROUP BY 1, 2)
SELECT act.cohort_week, act.week_offset, sizes.cohort_users, act.active_users,
       act.active_users::DOUBLE / sizes.cohort_users AS retention
FROM act JOIN sizes USING (cohort_week)
"""

REACTIVATED_USERS_SQL = f"""
WITH {E},
d AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS event_date FROM events
      WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
p AS (SELECT a.user_id, a.event_date, (SELECT max(b.event_date) FROM d b
         WHERE b.user_id = a.user_id AND b.event_date < a.event_date) AS previous_active_date FROM d a)
SELECT user_id, event_date, previous_active_date,
       CAST(event_date - previous_active_date AS INTEGER) AS days_since_previous
FROM p WHERE previous_active_date IS NOT NULL AND event_date - previous_active_date >= 7
"""

CHURN_STREAKS_SQL = f"""
WITH {E}, {DAILY_CTE},
f AS (SELECT user_id, event_date FROM daily
      WHERE user_id IS NOT NULL AND event_date IS NOT NULL AND completions = 0 AND abandons >= 1),
starts AS (SELECT a.* FROM f a WHERE NOT EXISTS (
             SELECT 1 FROM f b WHERE b.user_id = a.user_id AND b.event_date = a.event_date - INTERVAL 1 DAY)),
ends AS (SELECT a.* FROM f a WHERE NOT EXISTS (
             SELECT 1 FROM f b WHERE b.user_id = a.user_id AND b.event_date = a.event_date + INTERVAL 1 DAY)),
runs AS (SELECT s.user_id, s.event_date AS streak_start,
                (SELECT min(e.event_date) FROM ends e WHERE e.user_id = s.user_id AND e.event_date >= s.event_date) AS streak_end
         FROM starts s)
SELECT user_id, streak_start, streak_end, CAST(streak_end - streak_start + 1 AS INTEGER) AS streak_days
FROM runs WHERE streak_end - streak_start + 1 >= 2
"""

USER_DEVICE_MIX_SQL = f"""
WITH {E},
g AS (SELECT user_id, device, count(*) AS events, CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
      FROM events GROUP BY 1, 2)
SELECT g.*, g.events::DOUBLE / sum(g.events) OVER (PARTITION BY g.user_id) AS event_share FROM g
"""

HEAVY_VIEWERS_SQL = f"""
WITH {E},
t AS (SELECT user_id, CAST(sum(watch_seconds) AS BIGINT) AS total_watch_seconds, count(*) AS events
      FROM events WHERE user_id IS NOT NULL GROUP BY 1 HAVING sum(watch_seconds) IS NOT NULL)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY total_watch_seconds DESC, user_id ASC) AS INTEGER) AS viewer_rank FROM t)
WHERE viewer_rank <= 100
"""

TITLE_REACH_SQL = f"""
WITH {E}
SELECT content_id, count(DISTINCT user_id) AS viewers, count(*) AS events,
       CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM events WHERE content_id IS NOT NULL GROUP BY 1
"""

TITLE_DAILY_ENGAGEMENT_SQL = f"""
WITH {E},
g AS (SELECT content_id, CAST(event_ts AS DATE) AS event_date,
             count(CASE WHEN event_type = 'play_start' THEN 1 END) AS plays,
             count(CASE WHEN event_type = 'play_complete' THEN 1 END) AS completions,
             count(CASE WHEN event_type = 'abandon' THEN 1 END) AS abandons,
             count(DISTINCT user_id) AS viewers, CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
      FROM events WHERE content_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN plays > 0 THEN completions::DOUBLE / plays END AS completion_rate FROM g
"""

TITLE_COMPLETION_FUNNEL_SQL = f"""
WITH {E},
e AS (SELECT * FROM events WHERE user_id IS NOT NULL AND content_id IS NOT NULL),
g AS (SELECT content_id,
             count(DISTINCT CASE WHEN event_type = 'play_start' THEN user_id END) AS starters,
             count(DISTINCT CASE WHEN event_type = 'play_complete' THEN user_id END) AS completers
      FROM e GROUP BY 1),
ab AS (SELECT content_id, count(DISTINCT user_id) AS abandoners FROM e a
       WHERE event_type = 'abandon' AND NOT EXISTS (
         SELECT 1 FROM e b WHERE b.content_id = a.content_id AND b.user_id = a.user_id AND b.event_type = 'play_complete')
       GROUP BY 1)
SELECT g.content_id, g.starters, g.completers, coalesce(ab.abandoners, 0) AS abandoners,
       CASE WHEN g.starters > 0 THEN g.completers::DOUBLE / g.starters END AS completion_rate
FROM g LEFT JOIN ab USING (content_id)
"""

TOP_TITLES_PER_DAY_SQL = f"""
WITH {E},
g AS (SELECT CAST(event_ts AS DATE) AS event_date, content_id, CAST(coalesce(sum(watch_seconds), 0) AS BIGINT) AS watch_seconds
      FROM events WHERE content_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY watch_seconds DESC, content_id ASC) AS INTEGER) AS title_rank
  FROM g) WHERE title_rank <= 10
"""

CO_WATCHED_TITLE_PAIRS_SQL = f"""
WITH {E},
w AS (SELECT DISTINCT user_id, content_id FROM events
      WHERE user_id IS NOT NULL AND content_id IS NOT NULL AND watch_seconds > 0)
SELECT a.content_id AS title_a, b.content_id AS title_b, count(*) AS shared_users
FROM w a JOIN w b ON a.user_id = b.user_id AND a.content_id < b.content_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""

ABANDON_TIME_HISTOGRAM_SQL = f"""
WITH {E}
SELECT genre, CAST(300 * floor(watch_seconds / 300) AS BIGINT) AS bucket_start_seconds, count(*) AS abandons
FROM events WHERE event_type = 'abandon' AND watch_seconds BETWEEN 0 AND 3600 GROUP BY 1, 2
"""

HOURLY_VIEWING_PROFILE_SQL = f"""
WITH {E}
SELECT CAST(hour(event_ts) AS INTEGER) AS hour_of_day, genre, count(*) AS events,
       CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds, count(DISTINCT user_id) AS users
FROM events WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

GENRE_DAILY_SHARE_SQL = f"""
WITH {E},
g AS (SELECT CAST(event_ts AS DATE) AS event_date, genre, CAST(sum(watch_seconds) AS BIGINT) AS genre_watch_seconds
      FROM events WHERE event_ts IS NOT NULL GROUP BY 1, 2),
d AS (SELECT CAST(event_ts AS DATE) AS event_date, CAST(sum(watch_seconds) AS BIGINT) AS day_watch_seconds
      FROM events WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT g.event_date, g.genre, g.genre_watch_seconds, d.day_watch_seconds,
       CASE WHEN d.day_watch_seconds > 0 THEN g.genre_watch_seconds::DOUBLE / d.day_watch_seconds ELSE 0.0 END AS share
FROM g JOIN d USING (event_date)
"""

DEVICE_DAILY_USAGE_SQL = f"""
WITH {E}
SELECT CAST(event_ts AS DATE) AS event_date, device, count(*) AS events, count(DISTINCT user_id) AS users,
       CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds
FROM events WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""

GENRE_PIVOT_PER_USER_SQL = f"""
WITH {E},
p AS (SELECT user_id,
  CAST(coalesce(sum(CASE WHEN genre = 'drama' THEN watch_seconds END), 0) AS BIGINT) AS drama_seconds,
  CAST(coalesce(sum(CASE WHEN genre = 'comedy' THEN watch_seconds END), 0) AS BIGINT) AS comedy_seconds,
  CAST(coalesce(sum(CASE WHEN genre = 'documentary' THEN watch_seconds END), 0) AS BIGINT) AS documentary_seconds,
  CAST(coalesce(sum(CASE WHEN genre = 'sci-fi' THEN watch_seconds END), 0) AS BIGINT) AS sci_fi_seconds,
  CAST(coalesce(sum(CASE WHEN genre = 'mystery' THEN watch_seconds END), 0) AS BIGINT) AS mystery_seconds,
  CAST(coalesce(sum(CASE WHEN genre = 'reality' THEN watch_seconds END), 0) AS BIGINT) AS reality_seconds,
  CAST(coalesce(sum(CASE WHEN genre = 'sports' THEN watch_seconds END), 0) AS BIGINT) AS sports_seconds,
  CAST(coalesce(sum(CASE WHEN genre IS NULL OR genre NOT IN
       ('drama', 'comedy', 'documentary', 'sci-fi', 'mystery', 'reality', 'sports') THEN watch_seconds END), 0) AS BIGINT)
       AS other_seconds
  FROM events WHERE user_id IS NOT NULL GROUP BY 1)
SELECT *, drama_seconds + comedy_seconds + documentary_seconds + sci_fi_seconds + mystery_seconds
          + reality_seconds + sports_seconds + other_seconds AS total_seconds FROM p
"""

ENGAGEMENT_ROLLUP_SQL = f"""
WITH {E},
e AS (SELECT *, CAST(event_ts AS DATE) AS event_date FROM events WHERE event_ts IS NOT NULL)
SELECT 0 AS level, event_date, genre, device, count(*) AS events, count(DISTINCT user_id) AS users,
       CAST(sum(watch_seconds) AS BIGINT) AS watch_seconds FROM e GROUP BY event_date, genre, device
UNION ALL
SELECT 1, event_date, genre, NULL, count(*), count(DISTINCT user_id), CAST(sum(watch_seconds) AS BIGINT)
FROM e GROUP BY event_date, genre
UNION ALL
SELECT 2, event_date, NULL, NULL, count(*), count(DISTINCT user_id), CAST(sum(watch_seconds) AS BIGINT)
FROM e GROUP BY event_date
UNION ALL
SELECT 3, NULL, NULL, NULL, count(*), count(DISTINCT user_id), CAST(sum(watch_seconds) AS BIGINT) FROM e
"""

GENRE_TRANSITIONS_SQL = f"""
WITH {E},
s AS (SELECT user_id, genre, lag(genre) OVER w AS from_genre, row_number() OVER w AS n
      FROM events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND event_type = 'play_start'
      WINDOW w AS (PARTITION BY user_id ORDER BY event_ts ASC NULLS LAST, content_id ASC NULLS LAST, genre ASC NULLS LAST)),
t AS (SELECT from_genre, genre AS to_genre, count(*) AS transitions FROM s WHERE n > 1 GROUP BY 1, 2)
SELECT *, transitions::DOUBLE / sum(transitions) OVER (PARTITION BY from_genre) AS from_share FROM t
"""

WATCH_SECONDS_PERCENTILES_SQL = f"""
WITH {E}
SELECT genre, count(*) AS n,
       quantile_cont(watch_seconds, 0.5)::DOUBLE AS p50,
       quantile_cont(watch_seconds, 0.9)::DOUBLE AS p90,
       quantile_cont(watch_seconds, 0.99)::DOUBLE AS p99
FROM events WHERE watch_seconds IS NOT NULL AND event_type IS DISTINCT FROM 'play_start' GROUP BY 1
"""

SILVER_PENDING_ROWS_SQL = f"""
SELECT * FROM bronze_events WHERE {CURRENT_MARK} IS NULL OR bronze_ingested_at > {CURRENT_MARK}
"""

NEXT_SILVER_MARK_SQL = f"""
WITH m AS (SELECT {CURRENT_MARK} AS current_mark),
p AS (SELECT count(*) AS pending_rows, max(bronze_ingested_at) AS mx FROM bronze_events
      WHERE {CURRENT_MARK} IS NULL OR bronze_ingested_at > {CURRENT_MARK})
SELECT m.current_mark, p.pending_rows, coalesce(p.mx, m.current_mark) AS next_mark FROM m, p
"""

SILVER_CRASH_AUDIT_SQL = f"""
WITH s AS (SELECT ingestion_run_id, bronze_ingested_at, count(*) AS silver_rows FROM silver_events
           WHERE {CURRENT_MARK} IS NULL OR bronze_ingested_at > {CURRENT_MARK} GROUP BY 1, 2),
b AS (SELECT ingestion_run_id, bronze_ingested_at, count(*) AS bronze_rows FROM bronze_events GROUP BY 1, 2)
SELECT s.ingestion_run_id, s.bronze_ingested_at, s.silver_rows, coalesce(b.bronze_rows, 0) AS bronze_rows,
       {CURRENT_MARK} AS current_mark
FROM s LEFT JOIN b USING (ingestion_run_id, bronze_ingested_at)
"""

REDELIVERY_CORRECTIONS_SQL = f"""
WITH b AS (SELECT *, {PARSED_TS} AS ts FROM bronze_events),
g AS (SELECT user_id, content_id, event_type, ts AS event_ts, count(*) AS copies,
             count(DISTINCT ingestion_run_id) AS runs, min(bronze_ingested_at) AS first_ingested_at,
             max(bronze_ingested_at) AS last_ingested_at, min(watch_seconds) AS min_watch_seconds,
             max(watch_seconds) AS max_watch_seconds,
             count(DISTINCT (watch_seconds, device)) AS variants
      FROM b GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT ingestion_run_id) >= 2),
l AS (SELECT user_id, content_id, event_type, ts, watch_seconds AS latest_watch_seconds FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, content_id, event_type, ts
                                     ORDER BY bronze_ingested_at DESC, watch_seconds DESC NULLS LAST) AS r FROM b)
      WHERE r = 1)
SELECT g.user_id, g.content_id, g.event_type, g.event_ts, g.copies, g.runs, g.first_ingested_at, g.last_ingested_at,
       g.min_watch_seconds, g.max_watch_seconds, l.latest_watch_seconds, g.variants > 1 AS changed
FROM g JOIN l ON g.user_id IS NOT DISTINCT FROM l.user_id AND g.content_id IS NOT DISTINCT FROM l.content_id
             AND g.event_type IS NOT DISTINCT FROM l.event_type AND g.event_ts IS NOT DISTINCT FROM l.ts
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH b AS (SELECT *, {PARSED_TS} AS ts FROM bronze_events),
firsts AS (SELECT user_id, content_id, event_type, ts, min(bronze_ingested_at) AS first_at FROM b GROUP BY 1, 2, 3, 4),
j AS (SELECT b.*, f.first_at FROM b JOIN firsts f
        ON b.user_id IS NOT DISTINCT FROM f.user_id AND b.content_id IS NOT DISTINCT FROM f.content_id
       AND b.event_type IS NOT DISTINCT FROM f.event_type AND b.ts IS NOT DISTINCT FROM f.ts)
SELECT source_file, ingestion_run_id, count(*) AS row_count,
       count(DISTINCT (user_id, content_id, content_title, genre, event_type, watch_seconds, device, event_ts,
                       ingestion_batch_ts, ingestion_run_id, bronze_ingested_at, source_file)) AS distinct_rows,
       count(DISTINCT (user_id, content_id, event_type, ts)) AS distinct_event_keys,
       count(DISTINCT CASE WHEN first_at < bronze_ingested_at THEN (user_id, content_id, event_type, ts) END)
         AS keys_seen_before
FROM j GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH b AS (SELECT ingestion_batch_ts, {PARSED_TS} AS t FROM bronze_events)
SELECT ingestion_batch_ts, count(*) AS row_count, count(CASE WHEN t IS NULL THEN 1 END) AS unparsed_rows,
       count(CASE WHEN t < ingestion_batch_ts THEN 1 END) AS late_rows,
       count(CASE WHEN t > ingestion_batch_ts + INTERVAL 6 HOUR THEN 1 END) AS ahead_rows,
       CASE WHEN count(CASE WHEN t < ingestion_batch_ts THEN 1 END) > 0
            THEN CAST(date_diff('second', min(t), ingestion_batch_ts) AS BIGINT) END AS max_lateness_seconds
FROM b GROUP BY 1
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'landing' AS layer, count(*) AS row_count FROM landing_lines WHERE NOT regexp_full_match(line, '\\s*')
UNION ALL SELECT 'bronze', count(*) FROM bronze_events
UNION ALL SELECT 'bronze_pending', count(*) FROM bronze_events
  WHERE {CURRENT_MARK} IS NULL OR bronze_ingested_at > {CURRENT_MARK}
UNION ALL SELECT 'silver', count(*) FROM silver_events
UNION ALL SELECT 'silver_events_distinct', count(*) FROM (
  SELECT DISTINCT user_id, content_id, event_type, event_ts FROM silver_events)
"""

LINEAGE_BY_RUN_SQL = f"""
WITH b AS (SELECT ingestion_run_id, max(bronze_ingested_at) AS at, count(*) AS n,
                  count(DISTINCT source_file) AS files FROM bronze_events GROUP BY 1),
s AS (SELECT ingestion_run_id, max(bronze_ingested_at) AS at, count(*) AS n FROM silver_events GROUP BY 1),
runs AS (SELECT ingestion_run_id FROM b UNION SELECT ingestion_run_id FROM s)
SELECT r.ingestion_run_id, greatest(b.at, s.at) AS bronze_ingested_at, coalesce(b.n, 0) AS bronze_rows,
       coalesce(s.n, 0) AS silver_rows, coalesce(b.files, 0) AS source_files,
       coalesce(greatest(b.at, s.at) <= {CURRENT_MARK}, false) AS covered_by_mark
FROM runs r LEFT JOIN b USING (ingestion_run_id) LEFT JOIN s USING (ingestion_run_id)
"""

INGESTION_LATENCY_REPORT_SQL = """
WITH b AS (SELECT ingestion_run_id, bronze_ingested_at, count(*) AS row_count,
                  count(DISTINCT ingestion_batch_ts) AS batches, min(ingestion_batch_ts) AS oldest_batch_ts,
                  max(ingestion_batch_ts) AS newest_batch_ts FROM bronze_events GROUP BY 1, 2),
s AS (SELECT ingestion_run_id, bronze_ingested_at, max(silver_processed_at) AS p FROM silver_events GROUP BY 1, 2)
SELECT b.*, CAST(floor(epoch_us(b.bronze_ingested_at - b.oldest_batch_ts) / 1e6) AS BIGINT) AS max_delay_seconds,
       CAST(floor(epoch_us(b.bronze_ingested_at - b.newest_batch_ts) / 1e6) AS BIGINT) AS min_delay_seconds,
       CAST(floor(epoch_us(s.p - b.bronze_ingested_at) / 1e6) AS BIGINT) AS silver_delay_seconds
FROM b LEFT JOIN s USING (ingestion_run_id, bronze_ingested_at)
"""

PARTNER_ROW_FILTER_SQL = """
SELECT * FROM silver_events WHERE content_id IN (
  SELECT content_id FROM content_grants WHERE principal = (SELECT min(principal) FROM content_grants))
"""


FEATURE_DRIFT_REPORT_SQL = f"""
WITH gold AS ({GOLD_USER_FEATURES_SQL})
SELECT event_date, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(CASE WHEN total_watch_seconds IS NULL THEN 1 END) AS null_watch_rows,
       avg(total_watch_seconds) AS mean_watch_seconds, stddev_samp(total_watch_seconds) AS stddev_watch_seconds,
       min(total_watch_seconds) AS min_watch_seconds, max(total_watch_seconds) AS max_watch_seconds,
       avg(distinct_titles_watched) AS mean_titles, avg(CAST(churn_risk_flag AS DOUBLE)) AS churn_share,
       avg(CAST(top_genre IS NULL AS DOUBLE)) AS null_top_genre_share, avg(genre_affinity_score) AS mean_affinity_score
FROM gold GROUP BY event_date
"""

CONTENT_CATALOG_CONFLICTS_SQL = f"""
WITH {E},
e AS (SELECT * FROM events WHERE content_id IS NOT NULL),
s AS (SELECT content_id, count(*) AS events,
             list_sort(list_distinct(list(genre) FILTER (WHERE genre IS NOT NULL))) AS genres,
             bool_or(genre IS NULL) AS null_genre,
             list_sort(list_distinct(list(content_title) FILTER (WHERE content_title IS NOT NULL))) AS titles,
             bool_or(content_title IS NULL) AS null_title
      FROM e GROUP BY 1),
g AS (SELECT content_id, genre AS dominant_genre FROM (
        SELECT content_id, genre, row_number() OVER (PARTITION BY content_id ORDER BY count(*) DESC, genre ASC NULLS LAST) AS r
        FROM e GROUP BY content_id, genre) WHERE r = 1)
SELECT s.content_id, s.events, s.genres, s.null_genre, s.titles, s.null_title, g.dominant_genre
FROM s JOIN g USING (content_id)
WHERE len(s.genres) + CAST(s.null_genre AS INTEGER) > 1 OR len(s.titles) + CAST(s.null_title AS INTEGER) > 1
"""


def _silver_latest(source: str, name: str) -> str:
    return f"""{name} AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, content_id, event_type, event_ts
      ORDER BY bronze_ingested_at DESC NULLS LAST, watch_seconds DESC NULLS LAST,
               content_title ASC NULLS LAST, genre ASC NULLS LAST, device ASC NULLS LAST,
               ingestion_batch_ts ASC NULLS LAST, ingestion_run_id ASC NULLS LAST,
               source_file ASC NULLS LAST, silver_processed_at ASC NULLS LAST) AS copy_rank
    FROM {source}) WHERE copy_rank = 1)"""


def _daily(source: str, name: str) -> str:
    return f"""{name} AS (
  SELECT user_id, CAST(event_ts AS DATE) AS event_date, sum(watch_seconds) AS s,
         count(DISTINCT content_id) AS t,
         count(CASE WHEN event_type = 'play_complete' THEN 1 END) AS c,
         count(CASE WHEN event_type = 'abandon' THEN 1 END) AS a
  FROM {source} GROUP BY 1, 2)"""


# A copy is on time when it was ingested before the end of the day after its event day.
LATE_EVENT_IMPACT_SQL = f"""
WITH on_time AS (
  SELECT * FROM silver_events
  WHERE event_ts IS NULL OR bronze_ingested_at < CAST(CAST(event_ts AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)),
{_silver_latest('on_time', 'early_events')}, {_silver_latest('silver_events', 'final_events')},
{_daily('early_events', 'early')}, {_daily('final_events', 'final')},
cmp AS (
  SELECT f.event_date, f.s AS fs, e.s AS es,
         e.user_id IS NOT NULL OR e.event_date IS NOT NULL OR e.c IS NOT NULL AS present,
         f.s IS NOT DISTINCT FROM e.s AND f.t IS NOT DISTINCT FROM e.t
           AND f.c IS NOT DISTINCT FROM e.c AND f.a IS NOT DISTINCT FROM e.a AS equal
  FROM final f LEFT JOIN early e
    ON f.user_id IS NOT DISTINCT FROM e.user_id AND f.event_date IS NOT DISTINCT FROM e.event_date),
late AS (
  SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS n FROM silver_events
  WHERE event_ts IS NOT NULL AND bronze_ingested_at >= CAST(CAST(event_ts AS DATE) + INTERVAL 2 DAY AS TIMESTAMP)
  GROUP BY 1),
per_day AS (
  SELECT event_date, count(*) AS user_days, count(CASE WHEN NOT (present AND equal) THEN 1 END) AS user_days_changed,
         CAST(coalesce(sum(fs), 0) - coalesce(sum(es), 0) AS BIGINT) AS late_watch_seconds
  FROM cmp GROUP BY 1)
SELECT p.event_date, p.user_days, p.user_days_changed, coalesce(l.n, 0) AS late_rows, p.late_watch_seconds
FROM per_day p LEFT JOIN late l ON p.event_date IS NOT DISTINCT FROM l.event_date
"""

VIEWINGS_CTE = """viewings AS (
  SELECT user_id, device, event_ts - to_seconds(watch_seconds) AS began, event_ts AS ended
  FROM events WHERE event_ts IS NOT NULL AND watch_seconds BETWEEN 1 AND 3600)"""

# The number that are on can only be highest where a viewing begins or a day does.
PEAK_CONCURRENT_VIEWINGS_SQL = f"""
WITH {E}, {VIEWINGS_CTE},
times AS (SELECT began AS t FROM viewings UNION SELECT date_trunc('day', ended) FROM viewings),
levels AS (SELECT t, count(*) AS level FROM times JOIN viewings ON began <= t AND t < ended GROUP BY t)
SELECT CAST(t AS DATE) AS event_date, max(level) AS peak_viewings, arg_min(t, (-level, t)) AS peak_at FROM levels GROUP BY 1
"""

SHARED_ACCOUNTS_SQL = f"""
WITH {E}, {VIEWINGS_CTE},
known AS (SELECT * FROM viewings WHERE user_id IS NOT NULL AND device IS NOT NULL AND device NOT IN ('', 'unknown')),
times AS (SELECT user_id, began AS t FROM known UNION SELECT user_id, ended FROM known
          UNION SELECT user_id, date_trunc('day', ended) FROM known),
spans AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS until FROM times),
levels AS (SELECT s.user_id, s.t, s.until, count(DISTINCT k.device) AS devices
           FROM spans s JOIN known k ON s.user_id = k.user_id AND k.began <= s.t AND s.t < k.ended GROUP BY 1, 2, 3)
SELECT user_id, max(devices) AS max_devices, CAST(floor(sum(epoch_us(until) - epoch_us(t)) / 1e6) AS BIGINT) AS shared_seconds,
       count(DISTINCT CAST(t AS DATE)) AS shared_days
FROM levels WHERE devices >= 2 GROUP BY 1
"""

_RUN_KEY = "ingestion_run_id, bronze_ingested_at, user_id, content_id, event_type"
_VALUES = "content_title, genre, watch_seconds, coalesce(device, 'unknown') AS device, ingestion_batch_ts, source_file"
_SAME_KEY = " AND ".join(
    f"b.{c} IS NOT DISTINCT FROM s.{c}" for c in ("ingestion_run_id", "bronze_ingested_at", "user_id", "content_id", "event_type", "ts")
)
_SAME_ROW = _SAME_KEY + "".join(
    f" AND b.{c} IS NOT DISTINCT FROM s.{c}" for c in ("content_title", "genre", "watch_seconds", "device", "ingestion_batch_ts", "source_file")
)

SILVER_RECONCILIATION_SQL = f"""
WITH b AS (SELECT DISTINCT {_RUN_KEY}, {PARSED_TS} AS ts, {_VALUES} FROM bronze_events),
s AS (SELECT {_RUN_KEY}, event_ts AS ts, {_VALUES} FROM silver_events),
expected AS (SELECT DISTINCT {_RUN_KEY}, ts FROM b),
stored AS (SELECT {_RUN_KEY}, ts, count(*) AS n FROM s GROUP BY ALL),
altered AS (SELECT DISTINCT {_RUN_KEY}, ts FROM s WHERE NOT EXISTS (SELECT 1 FROM b WHERE {_SAME_ROW})
            AND EXISTS (SELECT 1 FROM b WHERE {_SAME_KEY})),
facts AS (
  SELECT ingestion_run_id, bronze_ingested_at, 1 AS e, 0 AS s, 0 AS m, 0 AS r, 0 AS a FROM expected
  UNION ALL SELECT ingestion_run_id, bronze_ingested_at, 0, 1, 0, n - 1, 0 FROM stored
  UNION ALL SELECT ingestion_run_id, bronze_ingested_at, 0, 0, 1, 0, 0 FROM expected b WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE {_SAME_KEY})
  UNION ALL SELECT ingestion_run_id, bronze_ingested_at, 0, 0, 0, 0, 1 FROM altered)
SELECT ingestion_run_id, bronze_ingested_at, CAST(sum(e) AS BIGINT) AS expected_events, CAST(sum(s) AS BIGINT) AS stored_events,
       CAST(sum(m) AS BIGINT) AS missing_events, CAST(sum(s) - sum(e) + sum(m) AS BIGINT) AS unexpected_events,
       CAST(sum(r) AS BIGINT) AS repeated_rows, CAST(sum(a) AS BIGINT) AS altered_events,
       coalesce(bronze_ingested_at <= {CURRENT_MARK}, false) AS covered_by_mark
FROM facts GROUP BY 1, 2
"""

LABELLED_CHURN_FEATURES_SQL = f"""
WITH {E}, {DAILY_CTE}, genres AS ({TOP_GENRE_AS_OF_DAY_SQL}),
d AS (SELECT * FROM daily WHERE user_id IS NOT NULL AND event_date IS NOT NULL)
SELECT a.*, a.completions = 0 AND a.abandons >= 1 AS churn_risk_flag, g.top_genre, g.genre_affinity_score,
       (SELECT CAST(sum(total_watch_seconds) AS BIGINT) FROM d b WHERE b.user_id = a.user_id AND a.event_date - b.event_date BETWEEN 0 AND 6) AS watch_seconds_7d,
       (SELECT count(*) FROM d b WHERE b.user_id = a.user_id AND a.event_date - b.event_date BETWEEN 0 AND 6) AS active_days_7d,
       NOT EXISTS (SELECT 1 FROM d b WHERE b.user_id = a.user_id AND b.event_date - a.event_date BETWEEN 1 AND 7) AS became_inactive
FROM d a JOIN genres g ON a.user_id = g.user_id AND a.event_date = g.event_date
WHERE a.event_date + 7 <= (SELECT max(event_date) FROM d)
"""

ERASE_USERS_SQL = f"""
WITH gold AS ({GOLD_USER_FEATURES_SQL}),
facts AS (
  SELECT 'landing' AS layer, contains(line, '"U000000001"') AS erased FROM landing_lines
  UNION ALL SELECT 'bronze', user_id IS NOT DISTINCT FROM 'U000000001' FROM bronze_events
  UNION ALL SELECT 'silver', user_id IS NOT DISTINCT FROM 'U000000001' FROM silver_events
  UNION ALL SELECT 'gold', user_id IS NOT DISTINCT FROM 'U000000001' FROM gold)
SELECT layer, count(*) AS rows_before, count(*) FILTER (erased) AS rows_erased, count(*) FILTER (NOT erased) AS rows_after FROM facts GROUP BY 1
"""
