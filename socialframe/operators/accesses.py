"""Building blocks over the access log and the friendship graph.

Redelivered copies of an access share its ``access_id`` and are identical in
every column, so "one row per access" never needs a full-row dedup before an
aggregate: counting distinct ``access_id`` inside the aggregate is planned as
an exchange on (group, access_id) -- which also spreads the hot page and the
busy visitor -- followed by a partial count per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.operators.relational import symmetric_edges


def distinct_accesses(access_log: DataFrame) -> DataFrame:
    """One row per ``access_id`` with all columns unchanged."""
    return access_log.dropDuplicates(["access_id"])


def pair_visits(access_log: DataFrame, exclude_self: bool = False) -> DataFrame:
    """Distinct accesses per (visitor, page) with a non-null page: ``n_visits``.

    Also carries the smallest and largest ``access_time`` of the pair, so
    later steps can work on pairs instead of raw accesses.
    """
    rows = access_log.where(F.col("what_page").isNotNull())
    if exclude_self:
        rows = rows.where(F.col("what_page") != F.col("by_who"))
    return rows.groupBy("by_who", "what_page").agg(
        F.countDistinct("access_id").alias("n_visits"),
        F.min("access_time").alias("min_access_time"),
        F.max("access_time").alias("max_access_time"),
    )


def friend_pairs(friendships: DataFrame) -> DataFrame:
    """Distinct directed pairs ``(id, friend_id)`` of different recorded friends.

    Both directions of every record, self-loops and repeats removed.
    """
    return (
        symmetric_edges(friendships)
        .where(F.col("id") != F.col("friend_id"))
        .distinct()
    )


def undirected_pairs(friendships: DataFrame) -> DataFrame:
    """Distinct unordered pairs ``(low, high)`` of different recorded friends."""
    return (
        friendships.where(F.col("person_a") != F.col("person_b"))
        .select(
            F.least("person_a", "person_b").alias("low"),
            F.greatest("person_a", "person_b").alias("high"),
        )
        .distinct()
    )
