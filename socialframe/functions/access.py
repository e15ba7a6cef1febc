"""Event time of an access.

``access_time`` counts whole minutes back from a fixed moment (the log's
"minutes ago" clock). The event time is that moment minus ``access_time``
minutes; a slightly negative value (a clock running ahead) lands just after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The moment access ages are measured from, without a time zone.
ANCHOR = "2027-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(access_time="access_time", anchor: str = ANCHOR) -> Column:
    """Timestamp (no time zone) of an access: ``anchor - access_time`` minutes."""
    return F.timestamp_add("MINUTE", -_col(access_time), F.lit(anchor).cast("timestamp_ntz"))


def event_date(access_time="access_time", anchor: str = ANCHOR) -> Column:
    """Calendar date of the event time."""
    return F.to_date(event_time(access_time, anchor))


def minutes_before_anchor(ts, anchor: str = ANCHOR) -> Column:
    """Inverse of :func:`event_time`: whole minutes from ``ts`` back from anchor."""
    return F.timestamp_diff("MINUTE", _col(ts), F.lit(anchor).cast("timestamp_ntz"))
