"""Small hand-built event rows with the awkward cases: ties, NULLs, zero totals, late and bad times.

Run 2 is ingested after run 1.  Ids, titles and times are made up for the tests.
"""

import datetime as dt

from reelhouse.schemas import BRONZE_SCHEMA

RUN1_AT = dt.datetime(2026, 6, 2, 0, 0, 0)
RUN2_AT = dt.datetime(2026, 6, 3, 0, 0, 0)

# user, content, genre, event_type, watch_seconds, event_ts text, run
ROWS = [
    ("U1", "C1", "drama", "play_start", 0, "2026-06-01T10:00:00", 1),
    ("U1", "C1", "drama", "play_complete", 600, "2026-06-01T10:10:00", 1),
    ("U1", "C1", "drama", "play_complete", 600, "2026-06-01T10:10:00", 1),
    ("U1", "C2", "comedy", "abandon", 300, "2026-06-02T09:00:00", 1),
    ("U2", "C1", "drama", "pause", 100, "2026-06-01T23:59:59", 1),
    ("U2", "C2", "comedy", "abandon", 100, "2026-06-02T00:00:00", 1),
    ("U3", "C3", "sports", "play_start", 0, "2026-06-01T12:00:00", 1),
    ("U4", "C1", "drama", "abandon", None, "2026-06-01T08:00:00", 1),
    (None, "C1", "drama", "abandon", 50, "2026-06-01T08:00:00", 1),
    ("U1", "C2", "comedy", "abandon", 400, "2026-06-02T09:00:00", 2),
    ("U1", "C4", "drama", "pause", 200, "2026-05-30T20:00:00", 2),
    ("U5", "C1", "drama", "abandon", 70, "not-a-time", 2),
]


def bronze_frame(spark):
    rows = []
    for user, content, genre, etype, secs, ts, run in ROWS:
        at = RUN1_AT if run == 1 else RUN2_AT
        rows.append(
            (user, content, f"Title {content}", genre, etype, secs, "web", ts, dt.datetime(2026, 6, 1, 6 * run),
             f"run-{run}", at, f"landing/raw/events_{run}.json")
        )
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


# (user, date, seconds, titles, completions, abandons, top genre, score, churn flag)
EXPECTED_GOLD = [
    ("U1", dt.date(2026, 5, 30), 200, 1, 0, 0, "drama", 800 / 1200, False),
    ("U1", dt.date(2026, 6, 1), 600, 1, 1, 0, "drama", 800 / 1200, False),
    ("U1", dt.date(2026, 6, 2), 400, 1, 0, 1, "drama", 800 / 1200, True),
    ("U2", dt.date(2026, 6, 1), 100, 1, 0, 0, "comedy", 0.5, False),
    ("U2", dt.date(2026, 6, 2), 100, 1, 0, 1, "comedy", 0.5, True),
    ("U3", dt.date(2026, 6, 1), 0, 1, 0, 0, "sports", 0.0, False),
    ("U4", dt.date(2026, 6, 1), None, 1, 0, 1, "drama", 0.0, True),
    ("U5", None, 70, 1, 0, 1, "drama", 1.0, True),
    (None, dt.date(2026, 6, 1), 50, 1, 0, 1, None, None, True),
]
