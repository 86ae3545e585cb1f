"""The always-current feature view, as Spark SQL over the Silver table.

Each user-day of Silver, with every event counted once, together with the
user's favourite genre: the one with the most watch seconds of all time.  The
view has no affinity score.
"""

from __future__ import annotations

FEATURE_VIEW_TEMPLATE = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, content_id, event_type, event_ts
    ORDER BY bronze_ingested_at DESC NULLS LAST, watch_seconds DESC NULLS LAST,
             content_title ASC NULLS LAST, genre ASC NULLS LAST, device ASC NULLS LAST,
             ingestion_batch_ts ASC NULLS LAST, ingestion_run_id ASC NULLS LAST,
             source_file ASC NULLS LAST, silver_processed_at ASC NULLS LAST) AS copy_rank
  FROM parquet.`{silver}`
),
events AS (SELECT * FROM ranked WHERE copy_rank = 1),
favourites AS (
  SELECT user_id, min(struct(seconds IS NULL, -seconds, genre IS NULL, genre)).genre AS top_genre
  FROM (SELECT user_id, genre, sum(watch_seconds) AS seconds FROM events GROUP BY ALL)
  GROUP BY user_id
)
SELECT user_id, event_date, total_watch_seconds, distinct_titles_watched, completions, abandons, top_genre,
       abandons > 0 AND completions = 0 AS churn_risk_flag
FROM favourites RIGHT JOIN (
  SELECT user_id, to_date(event_ts) AS event_date, sum(watch_seconds) AS total_watch_seconds,
         count(DISTINCT content_id) AS distinct_titles_watched,
         count_if(event_type = 'play_complete') AS completions, count_if(event_type = 'abandon') AS abandons
  FROM events
  GROUP BY ALL
) USING (user_id)
"""


def feature_view_sql(silver_path: str) -> str:
    """The view's SELECT over the Silver Parquet table at ``silver_path``."""
    return FEATURE_VIEW_TEMPLATE.format(silver=silver_path.replace("`", "``"))
