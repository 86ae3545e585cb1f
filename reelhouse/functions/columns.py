"""Scalar column helpers.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.schemas import EVENT_TIME_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Zone-less time from 'YYYY-MM-DD[T or space]HH:MM:SS' text, else NULL.

    The pattern check rejects other shapes that a cast would accept (a bare
    date, fractional seconds, an offset); ``try_cast`` then rejects impossible
    dates and times such as 2026-06-31 or 25:61, where ANSI mode would throw.
    """
    text = _col(text)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def event_date(ts="event_ts") -> Column:
    """Calendar day of a zone-less time; NULL stays NULL."""
    return F.to_date(_col(ts))


def fill_sentinel(c, value: str = "unknown") -> Column:
    """Replace NULL only; an empty string is a value and stays."""
    return F.coalesce(_col(c), F.lit(value))


def safe_share(part, total) -> Column:
    """``part / total`` as a double when ``total > 0``, else 0.0 (also for a NULL total)."""
    part, total = _col(part), _col(total)
    return F.when(total > 0, part.cast("double") / total.cast("double")).otherwise(F.lit(0.0))


def churn_flag(completions="completions", abandons="abandons", min_abandons: int = 1) -> Column:
    """No completion and at least ``min_abandons`` abandons; never NULL for counted rows."""
    return (_col(completions) == 0) & (_col(abandons) >= min_abandons)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` holds; 0, never NULL, when none do."""
    return F.count(F.when(condition, F.lit(1)))


def ntz_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_now() -> _dt.datetime:
    """Current UTC wall time without a zone, at microsecond precision."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
