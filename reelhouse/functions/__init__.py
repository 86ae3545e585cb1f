"""Column expressions shared by the operators; all evaluate inside the JVM."""

from reelhouse.functions.columns import (
    churn_flag,
    count_where,
    event_date,
    fill_sentinel,
    ntz_literal,
    parse_event_time,
    safe_share,
)

__all__ = [
    "churn_flag",
    "count_where",
    "event_date",
    "fill_sentinel",
    "ntz_literal",
    "parse_event_time",
    "safe_share",
]
