"""DuckDB reference SQL for the feature reports, over views named after the tables.

Each constant states what its query returns, written independently of the
Spark plan (for windows, often as a brute-force self-join), so comparing the
two checks the plan.  Sums are cast to BIGINT because DuckDB widens them.
"""

# Silver with each event kept once: latest ingestion, then most seconds, then
# the remaining columns ascending with NULLs last.
LATEST_EVENTS_CTE = """events AS (
  SELECT * EXCLUDE (copy_rank) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, content_id, event_type, event_ts
      ORDER BY bronze_ingested_at DESC NULLS LAST, watch_seconds DESC NULLS LAST,
               content_title ASC NULLS LAST, genre ASC NULLS LAST, device ASC NULLS LAST,
               ingestion_batch_ts ASC NULLS LAST, ingestion_run_id ASC NULLS LAST,
               source_file ASC NULLS LAST, silver_processed_at ASC NULLS LAST) AS copy_rank
    FROM silver_events) WHERE copy_rank = 1)"""

DAILY_CTE = """daily AS (
  SELECT user_id, CAST(event_ts AS DATE) AS event_date,
         CAST(sum(watch_seconds) AS BIGINT) AS total_watch_seconds,
         count(DISTINCT content_id) AS distinct_titles_watched,
         count(CASE WHEN event_type = 'play_complete' THEN 1 END) AS completions,
         count(CASE WHEN event_type = 'abandon' THEN 1 END) AS abandons
  FROM events GROUP BY 1, 2)"""

AFFINITY_CTE = """genre_time AS (
  SELECT user_id, genre, CAST(sum(watch_seconds) AS BIGINT) AS genre_watch_seconds
  FROM events WHERE user_id IS NOT NULL GROUP BY 1, 2),
user_time AS (
  SELECT user_id, CAST(sum(watch_seconds) AS BIGINT) AS user_watch_seconds
  FROM events WHERE user_id IS NOT NULL GROUP BY 1),
affinity AS (
  SELECT g.user_id, g.genre, g.genre_watch_seconds, u.user_watch_seconds,
         CASE WHEN u.user_watch_seconds > 0 THEN g.genre_watch_seconds::DOUBLE / u.user_watch_seconds
              ELSE 0.0 END AS genre_affinity_score
  FROM genre_time g JOIN user_time u USING (user_id)),
top_genre AS (
  SELECT user_id, genre AS top_genre, genre_affinity_score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
              ORDER BY genre_affinity_score DESC NULLS LAST, genre ASC NULLS LAST) AS r
    FROM affinity) WHERE r = 1)"""

DAILY_WATCH_METRICS_SQL = f"""
WITH {LATEST_EVENTS_CTE}, {DAILY_CTE}
SELECT *, (completions = 0 AND abandons >= 1) AS churn_risk_flag FROM daily
"""

GENRE_AFFINITY_SQL = f"""
WITH {LATEST_EVENTS_CTE}, {AFFINITY_CTE}
SELECT user_id, genre, genre_watch_seconds, user_watch_seconds, genre_affinity_score FROM affinity
"""

USER_TOP_GENRE_SQL = f"""
WITH {LATEST_EVENTS_CTE}, {AFFINITY_CTE}
SELECT user_id, top_genre, genre_affinity_score FROM top_genre
"""

GENRE_RANK_SQL = f"""
WITH {LATEST_EVENTS_CTE},
g AS (SELECT user_id, genre, CAST(sum(watch_seconds) AS BIGINT) AS genre_watch_seconds FROM events GROUP BY 1, 2)
SELECT user_id, genre, genre_watch_seconds,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY genre_watch_seconds DESC NULLS LAST,
                                                         genre ASC NULLS LAST) AS INTEGER) AS genre_rank
FROM g
"""

GOLD_USER_FEATURES_SQL = f"""
WITH {LATEST_EVENTS_CTE}, {DAILY_CTE}, {AFFINITY_CTE}
SELECT d.user_id, d.event_date, d.total_watch_seconds, d.distinct_titles_watched, d.completions,
       d.abandons, t.top_genre, t.genre_affinity_score,
       (d.completions = 0 AND d.abandons >= 1) AS churn_risk_flag
FROM daily d LEFT JOIN top_genre t ON d.user_id = t.user_id
"""

GOLD_FEATURE_VIEW_SQL = f"""
WITH {LATEST_EVENTS_CTE}, {DAILY_CTE},
g AS (SELECT user_id, genre, sum(watch_seconds) AS s FROM events WHERE user_id IS NOT NULL GROUP BY 1, 2),
top AS (SELECT user_id, genre AS top_genre FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC NULLS LAST, genre ASC NULLS LAST) AS r FROM g)
  WHERE r = 1)
SELECT d.user_id, d.event_date, d.total_watch_seconds, d.distinct_titles_watched, d.completions, d.abandons,
       t.top_genre, (d.completions = 0 AND d.abandons >= 1) AS churn_risk_flag
FROM daily d LEFT JOIN top t ON d.user_id = t.user_id
"""

FEATURE_PREVIEW_SQL = f"""
SELECT * FROM ({GOLD_USER_FEATURES_SQL}) f
ORDER BY user_id ASC NULLS FIRST, event_date ASC NULLS FIRST LIMIT 20
"""

# Brute force: every pair of a user's days within the window.
TRAILING_CHURN_FLAG_SQL = f"""
WITH {LATEST_EVENTS_CTE}, {DAILY_CTE},
win AS (
  SELECT a.user_id, a.event_date, sum(b.completions) AS wc, sum(b.abandons) AS wa
  FROM daily a JOIN daily b
    ON a.user_id IS NOT DISTINCT FROM b.user_id
   AND b.event_date BETWEEN a.event_date - INTERVAL 6 DAY AND a.event_date
  WHERE a.event_date IS NOT NULL
  GROUP BY 1, 2
  UNION ALL
  SELECT user_id, event_date, completions, abandons FROM daily WHERE event_date IS NULL)
SELECT user_id, event_date, CAST(wc AS BIGINT) AS window_completions, CAST(wa AS BIGINT) AS window_abandons,
       (wc = 0 AND wa >= 1) AS trailing_churn_flag
FROM win
"""

SILVER_DEDUPE_ACROSS_RUNS_SQL = f"""
WITH {LATEST_EVENTS_CTE} SELECT * FROM events
"""
