"""Column expressions shared by the jobs; all are built-in Spark functions."""

from socialframe.functions.access import (
    ANCHOR,
    event_date,
    event_time,
    minutes_before_anchor,
)
from socialframe.functions.format import access_summary_line

__all__ = [
    "ANCHOR",
    "event_date",
    "event_time",
    "minutes_before_anchor",
    "access_summary_line",
]
