"""Analytics over the access log: page and visitor counts, time profiles,
sessions and cross-table breakdowns.

Conventions shared by these jobs:

* "one row per distinct access_id" is expressed as a distinct count of
  ``access_id`` inside the aggregate (see ``operators.accesses``);
* every job aggregates to pairs or members before joining with profiles or
  friendships, so the hot page (about a tenth of all accesses) reaches a join
  as a handful of rows, never as raw accesses;
* event time is ``2027-01-01 00:00:00`` minus ``access_time`` minutes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialframe.functions import event_date, event_time, normalise_label
from socialframe.operators import overlaps
from socialframe.operators.accesses import distinct_accesses, friend_pairs, pair_visits, undirected_pairs
from socialframe.operators.relational import above_mean, top_k, top_k_per_group
from socialframe.plans.reports import page_counts, top_pages_ranked
from socialframe.session import materialize
from socialframe.tables import load_table

MINUTES_PER_DAY = 1440


def page_access_type_counts(access_log: DataFrame) -> DataFrame:
    """Distinct accesses per (page, normalised access type)."""
    return (
        access_log.where(F.col("what_page").isNotNull())
        .groupBy("what_page", normalise_label("access_type").alias("access_type"))
        .agg(F.countDistinct("access_id").alias("n_accesses"))
    )


def visitor_page_visits(access_log: DataFrame) -> DataFrame:
    """Per (visitor, page): distinct visits and the first and last event times."""
    pairs = pair_visits(access_log)
    return pairs.select(
        "by_who",
        "what_page",
        "n_visits",
        # The earliest event has the largest age.
        event_time(F.col("max_access_time")).alias("first_visit_at"),
        event_time(F.col("min_access_time")).alias("last_visit_at"),
    )


def mutual_page_visits(access_log: DataFrame, friendships: DataFrame) -> DataFrame:
    """Unordered member pairs who each visited the other's page, with a friend flag.

    Each directed visit is folded onto its unordered pair with a direction
    bit; a pair is mutual when both bits occur. This needs one aggregate, not
    a self-join of the visit graph.
    """
    visits = access_log.where(
        F.col("what_page").isNotNull() & (F.col("what_page") != F.col("by_who"))
    ).select(
        F.least("by_who", "what_page").alias("user_low"),
        F.greatest("by_who", "what_page").alias("user_high"),
        (F.col("by_who") < F.col("what_page")).alias("upward"),
    )
    mutual = (
        visits.groupBy("user_low", "user_high")
        .agg(F.max(F.col("upward").cast("int")).alias("up"), F.min(F.col("upward").cast("int")).alias("down"))
        .where((F.col("up") == 1) & (F.col("down") == 0))
        .select("user_low", "user_high")
    )
    friends = undirected_pairs(friendships).select(
        F.col("low").alias("user_low"), F.col("high").alias("user_high"), F.lit(True).alias("are_friends")
    )
    return mutual.join(friends, ["user_low", "user_high"], "left").select(
        "user_low", "user_high", F.coalesce("are_friends", F.lit(False)).alias("are_friends")
    )


def friend_visit_share(access_log: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per visitor: distinct accesses, those to friends' pages, and their share."""
    pairs = pair_visits(access_log).select("by_who", "what_page", "n_visits")
    friends = friend_pairs(friendships).select(
        F.col("id").alias("by_who"), F.col("friend_id").alias("what_page"), F.lit(1).alias("is_friend")
    )
    tagged = pairs.join(friends, ["by_who", "what_page"], "left")
    return (
        tagged.groupBy("by_who")
        .agg(
            F.sum("n_visits").alias("n_accesses"),
            F.sum(F.when(F.col("is_friend") == 1, F.col("n_visits")).otherwise(0)).alias("n_to_friends"),
        )
        .withColumn("share", F.col("n_to_friends") / F.col("n_accesses"))
    )


def visits_to_non_friends(access_log: DataFrame, friendships: DataFrame) -> DataFrame:
    """(visitor, page) pairs, not self-visits, where the page owner is no recorded friend."""
    pairs = pair_visits(access_log, exclude_self=True).select("by_who", "what_page", "n_visits")
    friends = friend_pairs(friendships).select(
        F.col("id").alias("by_who"), F.col("friend_id").alias("what_page")
    )
    return pairs.join(friends, ["by_who", "what_page"], "left_anti")


def top_visitors(access_log: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """The k members with most distinct accesses, ranked, with their names.

    Only the k winners meet the profiles: profiles are semi-joined with the
    broadcast winners (no shuffle of profiles), then attached to them.
    """
    counts = access_log.groupBy("by_who").agg(F.countDistinct("access_id").alias("n_accesses"))
    best = top_k(counts, "n_accesses", k, "by_who", rank_col="rank")
    names = profiles.join(
        F.broadcast(best.select(F.col("by_who").alias("id"))), "id", "left_semi"
    ).select(F.col("id").alias("by_who"), "name")
    return best.join(names, "by_who", "left").select(
        F.col("rank").cast("int").alias("rank"), "by_who", "n_accesses", "name"
    )


def top_pages_per_nationality(access_log: DataFrame, profiles: DataFrame, k: int = 3) -> DataFrame:
    """Per visitor nationality, the k pages its members accessed most."""
    pairs = pair_visits(access_log).select("by_who", "what_page", "n_visits")
    visitors = profiles.where(F.col("nationality").isNotNull()).select(
        F.col("id").alias("by_who"), "nationality"
    )
    per_page = (
        pairs.join(visitors, "by_who")
        .groupBy("nationality", "what_page")
        .agg(F.sum("n_visits").alias("n_accesses"))
    )
    ranked = top_k_per_group(per_page, "nationality", "n_accesses", k, "what_page")
    return ranked.select("nationality", F.col("rank").cast("int").alias("rank"), "what_page", "n_accesses")


def pages_by_distinct_visitors(access_log: DataFrame) -> DataFrame:
    """Per page: distinct visitors and distinct accesses."""
    pairs = pair_visits(access_log)
    return pairs.groupBy("what_page").agg(
        F.count(F.lit(1)).alias("n_visitors"), F.sum("n_visits").alias("n_accesses")
    )


def popular_pages_above_mean(access_log: DataFrame) -> DataFrame:
    """Pages with strictly more distinct accesses than the mean over accessed pages."""
    counts = (
        access_log.where(F.col("what_page").isNotNull())
        .groupBy("what_page")
        .agg(F.countDistinct("access_id").alias("n_accesses"))
    )
    return above_mean(counts, "n_accesses")


def nationality_access_matrix(access_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct accesses from each visitor nationality to each page nationality.

    Accesses are reduced to (visitor, page) pairs, then to (visitor
    nationality, page) before the page owner's lookup: by then the hot page
    is at most one row per nationality.
    """
    pairs = pair_visits(access_log).select("by_who", "what_page", "n_visits")
    nat = profiles.select("id", "nationality")
    by_visitor = (
        pairs.join(nat.withColumnRenamed("id", "by_who").withColumnRenamed("nationality", "visitor_nationality"), "by_who", "left")
        .groupBy("visitor_nationality", "what_page")
        .agg(F.sum("n_visits").alias("n_visits"))
    )
    return (
        by_visitor.join(
            nat.withColumnRenamed("id", "what_page").withColumnRenamed("nationality", "page_nationality"),
            "what_page",
            "left",
        )
        .groupBy("visitor_nationality", "page_nationality")
        .agg(F.sum("n_visits").alias("n_accesses"))
    )


def visitor_latest_access(access_log: DataFrame) -> DataFrame:
    """Per visitor with a timed access: smallest age, its moment, timed row count."""
    return (
        access_log.where(F.col("access_time").isNotNull())
        .groupBy("by_who")
        .agg(F.min("access_time").alias("min_access_time"), F.count(F.lit(1)).alias("n_accesses"))
        .select(
            "by_who", "min_access_time",
            event_time(F.col("min_access_time")).alias("latest_access_at"),
            "n_accesses",
        )
    )


def daily_activity(access_log: DataFrame) -> DataFrame:
    """Per event date: distinct accesses, visitors and pages.

    Each is counted by itself: counted together, a task would hold the distinct
    values of all three at once.
    """
    dated = access_log.where(F.col("access_time").isNotNull()).withColumn("event_date", event_date())
    accesses, visitors, pages = (
        dated.groupBy("event_date").agg(F.countDistinct(column).alias(name))
        for column, name in (("access_id", "n_accesses"), ("by_who", "n_visitors"), ("what_page", "n_pages"))
    )
    return accesses.join(visitors, "event_date").join(pages, "event_date")


def _floor_div(c, d: int):
    """Integer division rounding down (``-1 // 1440 == -1``), exact for bigints."""
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("bigint")


def access_age_histogram(access_log: DataFrame, bin_days: int = 30) -> DataFrame:
    """Distinct accesses per ``bin_days``-day bin of access age."""
    days = _floor_div(F.col("access_time"), MINUTES_PER_DAY)
    return (
        access_log.where(F.col("access_time").isNotNull())
        .groupBy((_floor_div(days, bin_days) * bin_days).cast("bigint").alias("bin_start_days"))
        .agg(F.countDistinct("access_id").alias("n_accesses"))
    )


def visitor_sessions(access_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each visitor's accesses into sessions at gaps over ``gap_minutes``.

    Ages are whole minutes, so accesses are first collapsed to one row per
    (visitor, minute). A visitor then has at most one row per minute of the
    log's time span, however many accesses they make, and the ordered window
    that finds the gaps runs over those rows only. Distinct pages are counted
    by attaching each (visitor, minute, page) to its session afterwards.
    """
    timed = access_log.where(F.col("access_time").isNotNull())
    minutes = timed.groupBy("by_who", "access_time").agg(
        F.countDistinct("access_id").alias("n_accesses")
    )
    # Event order is descending age.
    w = Window.partitionBy("by_who").orderBy(F.col("access_time").desc())
    gap = F.lag("access_time").over(w) - F.col("access_time")
    starts = minutes.withColumn(
        "new_session", F.when(gap.isNull() | (gap > gap_minutes), 1).otherwise(0)
    ).withColumn(
        "session_no", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Both the session totals and the page counts read the minute-level
    # assignment; writing it once to the checkpoint folder avoids computing
    # the window twice and cuts the lineage.
    starts = materialize(starts.select("by_who", "access_time", "n_accesses", "session_no"), "sessions")[0]
    sessions = starts.groupBy("by_who", "session_no").agg(
        F.max("access_time").alias("start_age"),
        F.min("access_time").alias("end_age"),
        F.sum("n_accesses").alias("n_accesses"),
    )
    minute_session = starts.select("by_who", "access_time", "session_no")
    pages = (
        timed.where(F.col("what_page").isNotNull())
        .select("by_who", "access_time", "what_page")
        .distinct()
        .join(minute_session, ["by_who", "access_time"])
        .groupBy("by_who", "session_no")
        .agg(F.countDistinct("what_page").alias("n_pages"))
    )
    return sessions.join(pages, ["by_who", "session_no"], "left").select(
        "by_who",
        event_time(F.col("start_age")).alias("session_start"),
        event_time(F.col("end_age")).alias("session_end"),
        "n_accesses",
        F.coalesce("n_pages", F.lit(0)).cast("bigint").alias("n_pages"),
    )


def active_users_by_window(access_log: DataFrame, windows=(1, 7, 30, 90)) -> DataFrame:
    """Distinct members with an access in the last 1, 7, 30 and 90 days.

    Each member's most recent age is found once; one global aggregate then
    counts members under every window, and the single row is unpivoted.
    """
    latest = (
        access_log.where(F.col("access_time").isNotNull())
        .groupBy("by_who")
        .agg(F.min("access_time").alias("age"))
    )
    counts = latest.agg(
        *[
            F.count(F.when(F.col("age") <= w * MINUTES_PER_DAY, 1)).alias(f"d{w}")
            for w in windows
        ]
    )
    stack = ", ".join(f"{w}, d{w}" for w in windows)
    return counts.selectExpr(f"stack({len(windows)}, {stack}) AS (window_days, n_active)").select(
        F.col("window_days").cast("int"), F.col("n_active").cast("bigint")
    )


def monthly_active_users(access_log: DataFrame) -> DataFrame:
    """Per calendar month of event time: distinct members and distinct accesses."""
    return (
        access_log.where(F.col("access_time").isNotNull())
        .groupBy(F.trunc(event_date(), "month").alias("month_start"))
        .agg(
            F.countDistinct("by_who").alias("n_active"),
            F.countDistinct("access_id").alias("n_accesses"),
        )
    )


def session_length_distribution(access_log: DataFrame, gaps=(10, 20, 30, 60, 120)) -> DataFrame:
    """``gap_minutes, length_minutes, n_accesses, n_sessions`` under several gaps.

    As in ``visitor_sessions`` accesses are first counted per visitor and minute. One
    ordered pass over these rows carries the start of the running session of every
    gap along, and gives a session's length and size at its last row. So only the
    lengths and sizes are grouped, never the sessions.
    """
    timed = access_log.where(F.col("access_time").isNotNull())
    minutes = timed.groupBy("by_who", "access_time").agg(F.countDistinct("access_id").alias("n"))
    w = Window.partitionBy("by_who").orderBy(F.col("access_time").desc())
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = minutes.select(
        "by_who", "access_time", "n",
        (F.lag("access_time").over(w) - F.col("access_time")).alias("before"),
        (F.col("access_time") - F.lead("access_time").over(w)).alias("after"),
        F.sum("n").over(running).alias("total"),
    )
    start = F.struct("access_time", (F.col("total") - F.col("n")).alias("earlier"))
    starts = [
        F.last(F.when(F.col("before").isNull() | (F.col("before") > gap), start), ignorenulls=True).over(running).alias(f"start_{gap}")
        for gap in gaps
    ]
    ended = [
        F.when(F.col("after").isNull() | (F.col("after") > gap), F.struct(
            F.lit(gap).alias("gap_minutes"),
            (F.col(f"start_{gap}.access_time") - F.col("access_time")).alias("length_minutes"),
            (F.col("total") - F.col(f"start_{gap}.earlier")).alias("n_accesses"),
        ))
        for gap in gaps
    ]
    sessions = rows.select("access_time", "after", "total", *starts).select(F.inline(F.array_compact(F.array(*ended))))
    return sessions.groupBy("gap_minutes", "length_minutes", "n_accesses").agg(F.count(F.lit(1)).alias("n_sessions"))


# Months held in one word of a member's activity bitmap.
_WORD = 60


def monthly_cohort_retention(access_log: DataFrame) -> DataFrame:
    """``cohort_month, months_later, n_members, n_active, retention``.

    A member's active months are the bits of a few numbers, set in one aggregate
    over the log; everything after it works on one row per member. How many
    numbers are needed follows from the range of ``access_time``.
    """
    timed = access_log.where(F.col("access_time").isNotNull())
    date = event_date()
    month = F.year(date) * 12 + F.month(date) - 1
    first, last = timed.agg(F.min(month), F.max(month)).first()
    first, last = first or 0, last or 0
    at = month - first
    words = [
        F.bit_or(F.when(F.floor(at / _WORD) == i, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(at, F.lit(_WORD))))).alias(f"w{i}")
        for i in range((last - first) // _WORD + 1)
    ]
    members = timed.groupBy("by_who").agg(F.min(at).alias("cohort"), *words)
    active = F.array(*[
        F.when(F.col(f"w{m // _WORD}").bitwiseAND(F.lit(1 << m % _WORD)) != 0, F.lit(m)) for m in range(last - first + 1)
    ])
    counts = members.select("cohort", F.explode(F.array_compact(active)).alias("month"))
    counts = counts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    # One row per cohort and month from here on.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("cohort"))
    start = F.col("cohort") + first
    return counts.withColumn("n_members", size).select(
        F.make_date(F.floor(start / 12).cast("int"), (F.pmod(start, F.lit(12)) + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
        "n_members", "n_active", (F.col("n_active") / F.col("n_members")).alias("retention"),
    )


def friend_activity_feed(friendships: DataFrame, access_log: DataFrame, k: int = 20) -> DataFrame:
    """Every member's ``k`` latest accesses made by friends, ranked from the latest.

    No feed can hold more than a friend's own ``k`` latest accesses, so each
    visitor is cut down to those before they fan out to friends. Redelivered
    copies share a dense rank, which spares a pass that removes them from the
    whole log. Of a member's friends only the ``k`` seen last can be in the feed,
    with accesses no older than the last one of the ``k``-th of them. Both inputs of
    the last join are written out, so that adaptive execution can split the friends
    of a member with very many.
    """
    rows = access_log.where(F.col("what_page").isNotNull() & F.col("access_time").isNotNull())
    latest = Window.partitionBy("by_who").orderBy("access_time", F.desc("access_id"))
    own = rows.select("by_who", "access_id", "what_page", "access_type", "access_time")
    own = own.withColumn("own_rank", F.dense_rank().over(latest)).where(F.col("own_rank") <= k)
    own, _ = materialize(own.dropDuplicates(["access_id"]).drop("own_rank").withColumnRenamed("by_who", "friend_id"), "latest-accesses")
    seen = own.groupBy("friend_id").agg(F.min("access_time").alias("seen"))
    pairs = friend_pairs(friendships).join(seen, "friend_id")
    pairs = pairs.withColumn("place", F.rank().over(Window.partitionBy("id").orderBy("seen"))).where(F.col("place") <= k)
    all_friends = Window.partitionBy("id")
    oldest = F.when(F.count(F.lit(1)).over(all_friends) >= k, F.max("seen").over(all_friends))
    pairs, _ = materialize(pairs.select("id", "friend_id", oldest.alias("oldest")), "friend-pairs")
    feed = Window.partitionBy("id").orderBy("access_time", F.desc("access_id"))
    recent = pairs.join(own, "friend_id").where(F.col("oldest").isNull() | (F.col("access_time") <= F.col("oldest")))
    ranked = recent.withColumn("rank", F.row_number().over(feed)).where(F.col("rank") <= k)
    return ranked.select("id", "rank", "friend_id", "access_id", "what_page", "access_type", event_time().alias("accessed_at"))


def latest_before(left: pa.Table, right: pa.Table, row: np.ndarray, column: np.ndarray, within: int) -> pa.Table:
    """For visits of one block of members, the latest earlier one to the page by friends in another.

    A friend with fewer visits gives all those to the member's pages. One with more
    is only asked for the visit just before each of the member's own.
    """
    (pages, sizes), (others, other_sizes) = overlaps.flat(left, "what_page"), overlaps.flat(right, "what_page")
    times, other_times = overlaps.flat(left, "access_time")[0], overlaps.flat(right, "access_time")[0]
    accesses, ids, friends = overlaps.flat(right, "access_id")[0], left["id"].to_numpy(), right["id"].to_numpy()
    found = {c: [np.zeros(0, np.int64)] for c in ("by_who", "what_page", "access_time", "friend_time", "friend_access", "friend_id")}
    if len(row):
        known = np.unique(np.concatenate([pages, others]))
        # A visit's key: member and page as one number, then its age from the latest on.
        low = min(times.min(), other_times.min())
        span = max(times.max(), other_times.max()) - low + 2
        spots, keys, orders = [], [], []
        for p, t, s in ((pages, times, sizes), (others, other_times, other_sizes)):
            spot, code = np.unique(np.repeat(np.arange(len(s)), s) * len(known) + np.searchsorted(known, p), return_inverse=True)
            spots.append(spot)
            keys.append(code * span + t - low)
            orders.append(np.argsort(keys[-1]))
        starts, other_starts = np.cumsum(sizes) - sizes, np.cumsum(other_sizes) - other_sizes
        page, other_page = np.searchsorted(known, pages), np.searchsorted(known, others)
        friend_keys = keys[1][orders[1]]
        work = np.minimum(sizes[row], other_sizes[column])
        members, first, n = np.unique(row, return_index=True, return_counts=True)
        for part in overlaps.portions(np.add.reduceat(work, first) + sizes[members]):
            here = slice(first[part][0], first[part][-1] + n[part][-1])
            r, c = row[here], column[here]
            few = other_sizes[c] <= sizes[r]
            m = other_sizes[c[few]]
            visit = overlaps.ragged(other_starts[c[few]], m)
            spot, met = overlaps.places(spots[0], np.repeat(r[few], m) * len(known) + other_page[visit])
            spot, visit = spot[met], visit[met]
            m = sizes[r[~few]]
            own = overlaps.ragged(starts[r[~few]], m)
            their, met = overlaps.places(spots[1], np.repeat(c[~few], m) * len(known) + page[own])
            own, their = own[met], their[met]
            at = np.minimum(np.searchsorted(friend_keys, their * span + times[own] + 1 - low), len(friend_keys) - 1)
            before = (friend_keys[at] // span == their) & (friend_keys[at] % span + low > times[own])
            spot = np.concatenate([spot, keys[0][own[before]] // span])
            visit = np.concatenate([visit, orders[1][at[before]]])
            # Oldest first; in one minute a member's own visit comes before those of friends.
            own = overlaps.ragged(starts[members[part]], sizes[members[part]])
            event = np.concatenate([keys[0][own] // span, spot]) * span + span - 1 - np.concatenate([times[own], other_times[visit]]) + low
            source = np.concatenate([np.full(len(own), -1), visit])
            order = np.lexsort((np.concatenate([np.full(len(own), np.iinfo(np.int64).min), accesses[visit]]), event))
            event, source = event[order], source[order]
            last = np.maximum.accumulate(np.where(source >= 0, np.arange(len(source)), -1))
            asks = np.flatnonzero((source < 0) & (last >= 0))
            last = last[asks]
            near = (event[last] // span == event[asks] // span) & (event[asks] - event[last] <= within)
            own, friend = own[order[asks[near]]], source[last[near]]
            who = np.searchsorted(starts, own, "right") - 1
            holder = np.searchsorted(other_starts, friend, "right") - 1
            new = (ids[who], pages[own], times[own], other_times[friend], accesses[friend], friends[holder])
            for c, values in zip(found, new):
                found[c].append(values)
    return pa.table({c: np.concatenate(values) for c, values in found.items()})


def visits_after_friends(access_log: DataFrame, friendships: DataFrame, within_minutes: int = 10_080) -> DataFrame:
    """Accesses that followed a friend's access to the same page, with the latest one before.

    Accesses are folded to one row per visitor, page and minute, which also
    removes redelivered copies. The visits of two friends meet in one task per
    part of the pages (see ``operators.overlaps``), so no friend's visit is
    shuffled once for every friend they have.
    """
    timed = access_log.where(F.col("what_page").isNotNull() & F.col("access_time").isNotNull())
    visits = timed.groupBy("by_who", "what_page", "access_time").agg(F.max("access_id").alias("access_id"))
    visits, _ = materialize(visits, "visits")
    parts = 2 + visits.count() // 10_000_000
    by_member = visits.groupBy(F.col("by_who").alias("id"), F.pmod(F.xxhash64("what_page"), F.lit(parts)).cast("int").alias("part"))
    columns = ["what_page", "access_time", "access_id"]
    lists, _ = materialize(by_member.agg(*[F.collect_list(c).alias(c) for c in columns]), "visit-lists")
    pairs = friend_pairs(friendships).withColumnRenamed("friend_id", "other")
    found = overlaps.meet_pairs(
        lists.drop("access_id"), lists, pairs, partial(latest_before, within=within_minutes),
        "by_who bigint, what_page bigint, access_time bigint, friend_time bigint, friend_access bigint, friend_id bigint", 3, parts,
    )
    latest = F.max(F.struct((-F.col("friend_time")).alias("recent"), F.col("friend_access").alias("access_id"), "friend_id"))
    followed = found.groupBy("by_who", "what_page", "access_time").agg(latest.alias("before"))
    return (
        timed.select("access_id", "by_who", "what_page", "access_time")
        .join(followed, ["by_who", "what_page", "access_time"])
        .dropDuplicates(["access_id"])
        .select(
            "access_id", "by_who", "what_page",
            F.col("before.access_id").alias("friend_access_id"),
            F.col("before.friend_id").alias("friend_id"),
            (-F.col("before.recent") - F.col("access_time")).alias("minutes_after"),
        )
    )


# ------------------------------------------------- entry points over a folder


def _t(spark, folder, name):
    return load_table(spark, folder, name)


def page_access_type_counts_job(spark, folder):
    """Distinct accesses per page and normalised access type."""
    return page_access_type_counts(_t(spark, folder, "access_log"))


def visitor_page_visits_job(spark, folder):
    """Visits per visitor and page with first and last moments."""
    return visitor_page_visits(_t(spark, folder, "access_log"))


def mutual_page_visits_job(spark, folder):
    """Member pairs who visited each other's pages."""
    return mutual_page_visits(_t(spark, folder, "access_log"), _t(spark, folder, "friendships"))


def friend_visit_share_job(spark, folder):
    """Share of each visitor's accesses that reached friends' pages."""
    return friend_visit_share(_t(spark, folder, "access_log"), _t(spark, folder, "friendships"))


def visits_to_non_friends_job(spark, folder):
    """Visits to pages of members who are not recorded friends."""
    return visits_to_non_friends(_t(spark, folder, "access_log"), _t(spark, folder, "friendships"))


def top_visitors_job(spark, folder, k=10):
    """The k busiest visitors."""
    return top_visitors(_t(spark, folder, "access_log"), _t(spark, folder, "profiles"), k)


def top_pages_per_nationality_job(spark, folder, k=3):
    """The k most visited pages per visitor nationality."""
    return top_pages_per_nationality(_t(spark, folder, "access_log"), _t(spark, folder, "profiles"), k)


def pages_by_distinct_visitors_job(spark, folder):
    """Distinct visitors and accesses per page."""
    return pages_by_distinct_visitors(_t(spark, folder, "access_log"))


def popular_pages_above_mean_job(spark, folder):
    """Pages above the mean access count."""
    return popular_pages_above_mean(_t(spark, folder, "access_log"))


def nationality_access_matrix_job(spark, folder):
    """Accesses between visitor and page-owner nationalities."""
    return nationality_access_matrix(_t(spark, folder, "access_log"), _t(spark, folder, "profiles"))


def access_log_dedup_job(spark, folder):
    """The log without redelivered copies."""
    return distinct_accesses(_t(spark, folder, "access_log"))


def page_access_counts_job(spark, folder):
    """Access records per page."""
    return page_counts(_t(spark, folder, "access_log"))


def top_pages_with_counts_job(spark, folder, k=10):
    """The k most accessed pages with counts and ranks."""
    return top_pages_ranked(_t(spark, folder, "access_log"), k)


def visitor_latest_access_job(spark, folder):
    """Most recent access per visitor."""
    return visitor_latest_access(_t(spark, folder, "access_log"))


def daily_activity_job(spark, folder):
    """Daily accesses, visitors and pages."""
    return daily_activity(_t(spark, folder, "access_log"))


def access_age_histogram_job(spark, folder):
    """Access ages in 30-day bins."""
    return access_age_histogram(_t(spark, folder, "access_log"))


def visitor_sessions_job(spark, folder):
    """Visitor sessions split at 30-minute gaps."""
    return visitor_sessions(_t(spark, folder, "access_log"))


def active_users_by_window_job(spark, folder):
    """Members active within the last 1, 7, 30 and 90 days."""
    return active_users_by_window(_t(spark, folder, "access_log"))


def monthly_active_users_job(spark, folder):
    """Members active per calendar month."""
    return monthly_active_users(_t(spark, folder, "access_log"))


def session_length_distribution_job(spark, folder):
    """Session lengths and sizes under gaps of 10 minutes to two hours."""
    return session_length_distribution(_t(spark, folder, "access_log"))


def monthly_cohort_retention_job(spark, folder):
    """Members of each starting month that were active again later."""
    return monthly_cohort_retention(_t(spark, folder, "access_log"))


def friend_activity_feed_job(spark, folder, k=20):
    """The latest accesses of every member's friends, written as a table."""
    feed = friend_activity_feed(_t(spark, folder, "friendships"), _t(spark, folder, "access_log"), k)
    return materialize(feed, "friend-feed")[0]


def visits_after_friends_job(spark, folder, within_minutes=10_080):
    """Accesses that followed a friend's access to the same page within a week."""
    return visits_after_friends(_t(spark, folder, "access_log"), _t(spark, folder, "friendships"), within_minutes)


# ---------------------------------------------- the same results in SQL (DuckDB)

_EVENT = "(TIMESTAMP '2027-01-01 00:00:00' - to_minutes({}))"

PAGE_ACCESS_TYPE_COUNTS_SQL = """
SELECT what_page, lower(trim(access_type)) AS access_type,
       count(DISTINCT access_id) AS n_accesses
FROM access_log WHERE what_page IS NOT NULL GROUP BY 1, 2
"""

VISITOR_PAGE_VISITS_SQL = f"""
SELECT by_who, what_page, count(DISTINCT access_id) AS n_visits,
       {_EVENT.format('max(access_time)')} AS first_visit_at,
       {_EVENT.format('min(access_time)')} AS last_visit_at
FROM access_log WHERE what_page IS NOT NULL GROUP BY 1, 2
"""

_FRIEND_PAIRS_CTE = """
f AS (SELECT person_a AS x, person_b AS y FROM friendships WHERE person_a <> person_b
      UNION SELECT person_b, person_a FROM friendships WHERE person_a <> person_b)
"""

MUTUAL_PAGE_VISITS_SQL = """
WITH v AS (SELECT DISTINCT by_who AS a, what_page AS b FROM access_log
           WHERE what_page IS NOT NULL AND what_page <> by_who),
""" + _FRIEND_PAIRS_CTE + """
SELECT v.a AS user_low, v.b AS user_high,
       EXISTS (SELECT 1 FROM f WHERE f.x = v.a AND f.y = v.b) AS are_friends
FROM v WHERE v.a < v.b AND EXISTS (SELECT 1 FROM v w WHERE w.a = v.b AND w.b = v.a)
"""

FRIEND_VISIT_SHARE_SQL = """
WITH a AS (SELECT DISTINCT access_id, by_who, what_page FROM access_log WHERE what_page IS NOT NULL),
""" + _FRIEND_PAIRS_CTE + """
SELECT by_who, count(*) AS n_accesses, count(f.x) AS n_to_friends,
       count(f.x) / count(*) AS share
FROM a LEFT JOIN f ON f.x = a.by_who AND f.y = a.what_page GROUP BY by_who
"""

VISITS_TO_NON_FRIENDS_SQL = """
WITH a AS (SELECT DISTINCT access_id, by_who, what_page FROM access_log
           WHERE what_page IS NOT NULL AND what_page <> by_who),
""" + _FRIEND_PAIRS_CTE + """
SELECT by_who, what_page, count(*) AS n_visits FROM a
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.x = a.by_who AND f.y = a.what_page)
GROUP BY 1, 2
"""

TOP_VISITORS_SQL = """
WITH c AS (SELECT by_who, count(DISTINCT access_id) AS n FROM access_log GROUP BY by_who),
r AS (SELECT row_number() OVER (ORDER BY n DESC, by_who) AS rank, by_who, n FROM c QUALIFY rank <= 10)
SELECT CAST(rank AS INTEGER) AS rank, by_who, n AS n_accesses, p.name
FROM r LEFT JOIN profiles p ON p.id = r.by_who
"""

TOP_PAGES_PER_NATIONALITY_SQL = """
WITH a AS (SELECT DISTINCT access_id, by_who, what_page FROM access_log WHERE what_page IS NOT NULL),
c AS (SELECT p.nationality, a.what_page, count(*) AS n FROM a JOIN profiles p ON p.id = a.by_who
      WHERE p.nationality IS NOT NULL GROUP BY 1, 2)
SELECT nationality,
       CAST(row_number() OVER (PARTITION BY nationality ORDER BY n DESC, what_page) AS INTEGER) AS rank,
       what_page, n AS n_accesses
FROM c QUALIFY rank <= 3
"""

PAGES_BY_DISTINCT_VISITORS_SQL = """
SELECT what_page, count(DISTINCT by_who) AS n_visitors, count(DISTINCT access_id) AS n_accesses
FROM access_log WHERE what_page IS NOT NULL GROUP BY 1
"""

POPULAR_PAGES_ABOVE_MEAN_SQL = """
WITH c AS (SELECT what_page, count(DISTINCT access_id) AS n_accesses FROM access_log
           WHERE what_page IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE n_accesses > (SELECT avg(n_accesses) FROM c)
"""

NATIONALITY_ACCESS_MATRIX_SQL = """
WITH a AS (SELECT DISTINCT access_id, by_who, what_page FROM access_log WHERE what_page IS NOT NULL)
SELECT v.nationality AS visitor_nationality, p.nationality AS page_nationality, count(*) AS n_accesses
FROM a LEFT JOIN profiles v ON v.id = a.by_who LEFT JOIN profiles p ON p.id = a.what_page
GROUP BY 1, 2
"""

DISTINCT_ACCESSES_SQL = """
SELECT DISTINCT * FROM access_log
"""

PAGE_ACCESS_COUNTS_SQL = """
SELECT what_page, count(*) AS n_accesses FROM access_log WHERE what_page IS NOT NULL GROUP BY 1
"""

TOP_PAGES_WITH_COUNTS_SQL = """
WITH c AS (SELECT what_page, count(*) AS n_accesses FROM access_log WHERE what_page IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_accesses DESC, what_page) AS INTEGER) AS rank,
       what_page, n_accesses
FROM c QUALIFY rank <= 10
"""

VISITOR_LATEST_ACCESS_SQL = f"""
SELECT by_who, min(access_time) AS min_access_time,
       {_EVENT.format('min(access_time)')} AS latest_access_at, count(*) AS n_accesses
FROM access_log WHERE access_time IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVITY_SQL = f"""
SELECT CAST({_EVENT.format('access_time')} AS DATE) AS event_date,
       count(DISTINCT access_id) AS n_accesses, count(DISTINCT by_who) AS n_visitors,
       count(DISTINCT what_page) AS n_pages
FROM access_log WHERE access_time IS NOT NULL GROUP BY 1
"""

ACCESS_AGE_HISTOGRAM_SQL = """
SELECT CAST(30 * floor(floor(access_time / 1440.0) / 30.0) AS BIGINT) AS bin_start_days,
       count(DISTINCT access_id) AS n_accesses
FROM access_log WHERE access_time IS NOT NULL GROUP BY 1
"""

VISITOR_SESSIONS_SQL = f"""
WITH a AS (SELECT DISTINCT access_id, by_who, what_page, access_time FROM access_log
           WHERE access_time IS NOT NULL),
o AS (SELECT *, lag(access_time) OVER (PARTITION BY by_who ORDER BY access_time DESC) AS prev FROM a),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev - access_time > 30 THEN 1 ELSE 0 END)
        OVER (PARTITION BY by_who ORDER BY access_time DESC ROWS UNBOUNDED PRECEDING) AS sno FROM o)
SELECT by_who, {_EVENT.format('max(access_time)')} AS session_start,
       {_EVENT.format('min(access_time)')} AS session_end,
       count(*) AS n_accesses, count(DISTINCT what_page) AS n_pages
FROM s GROUP BY by_who, sno
"""

ACTIVE_USERS_BY_WINDOW_SQL = """
SELECT CAST(w AS INTEGER) AS window_days,
       (SELECT count(DISTINCT by_who) FROM access_log
        WHERE access_time IS NOT NULL AND access_time <= w * 1440) AS n_active
FROM (VALUES (1), (7), (30), (90)) t(w)
"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('month', {_EVENT.format('access_time')}) AS DATE) AS month_start,
       count(DISTINCT by_who) AS n_active, count(DISTINCT access_id) AS n_accesses
FROM access_log WHERE access_time IS NOT NULL GROUP BY 1
"""

SESSION_LENGTHS_SQL = """
WITH a AS (SELECT DISTINCT access_id, by_who, access_time FROM access_log WHERE access_time IS NOT NULL),
g AS (SELECT unnest([10, 20, 30, 60, 120])::INTEGER AS gap_minutes),
s AS (SELECT gap_minutes, by_who, access_id, access_time,
        coalesce((lag(access_time) OVER v - access_time > gap_minutes)::INTEGER, 0) AS starts
      FROM a, g WINDOW v AS (PARTITION BY gap_minutes, by_who ORDER BY access_time DESC, access_id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY gap_minutes, by_who ORDER BY access_time DESC, access_id) AS session_no FROM s),
t AS (SELECT gap_minutes, max(access_time) - min(access_time) AS length_minutes, count(*) AS n_accesses
      FROM n GROUP BY gap_minutes, by_who, session_no)
SELECT gap_minutes, length_minutes, n_accesses, count(*) AS n_sessions FROM t GROUP BY ALL
"""

COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT by_who, date_trunc('month', (TIMESTAMP '2027-01-01 00:00:00' - to_minutes(access_time)))::DATE AS month
           FROM access_log WHERE access_time IS NOT NULL),
c AS (SELECT by_who, min(month) AS cohort_month FROM m GROUP BY by_who),
n AS (SELECT cohort_month, count(*) AS n_members FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later, n_members,
       count(*) AS n_active, count(*) / n_members AS retention
FROM m JOIN c USING (by_who) JOIN n USING (cohort_month) GROUP BY cohort_month, month, n_members
"""

FRIEND_FEED_SQL = """
WITH f AS (SELECT person_a AS id, person_b AS friend_id FROM friendships WHERE person_a != person_b
           UNION SELECT person_b, person_a FROM friendships WHERE person_a != person_b),
a AS (SELECT DISTINCT access_id, by_who, what_page, access_type, access_time FROM access_log
      WHERE what_page IS NOT NULL AND access_time IS NOT NULL)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY access_time, access_id DESC) AS INTEGER) AS rank,
       friend_id, access_id, what_page, access_type, (TIMESTAMP '2027-01-01 00:00:00' - to_minutes(access_time)) AS accessed_at
FROM f JOIN a ON friend_id = by_who QUALIFY rank <= 20
"""

VISITS_AFTER_FRIENDS_SQL = "WITH " + _FRIEND_PAIRS_CTE.strip() + """,
a AS (SELECT DISTINCT access_id, by_who, what_page, access_time FROM access_log
      WHERE what_page IS NOT NULL AND access_time IS NOT NULL)
SELECT a.access_id, a.by_who, a.what_page, b.access_id AS friend_access_id, b.by_who AS friend_id,
       b.access_time - a.access_time AS minutes_after
FROM a JOIN a b ON b.what_page = a.what_page AND b.access_time - a.access_time BETWEEN 1 AND 10080
JOIN f ON f.x = a.by_who AND f.y = b.by_who
QUALIFY row_number() OVER (PARTITION BY a.access_id ORDER BY b.access_time, b.access_id DESC) = 1
"""
