"""Key figures of the network as they stood at the start of every past month.

A report over all months doesn't have to run once a month. Members, profiles
and pages are first folded to one row per month in which something changed for
them. A running sum gives the value that holds from then until the next change.
Only those spans are spread over the months they cover and counted, all in
partial aggregates, so a page or member with very many records is one row per
month like every other.

Months are whole numbers (twelve times the year plus the month from 0); an
access or friendship belongs to the first month start that covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialframe.functions.access import ANCHOR, event_time, minutes_before_anchor
from socialframe.functions.dates import yymmdd_date
from socialframe.session import materialize
from socialframe.tables import load_table

INACTIVE_MINUTES = 90 * 1440


def month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month: Column) -> Column:
    """The first day of a numbered month."""
    return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))


LAST_MONTH = int(ANCHOR[:4]) * 12 + int(ANCHOR[5:7]) - 1


def _spans(changes: DataFrame, key: str) -> DataFrame:
    """``changes`` with ``until``, the month of the key's next change (not included)."""
    following = F.lead("month").over(Window.partitionBy(key).orderBy("month"))
    return changes.withColumn("until", F.coalesce(following, F.lit(LAST_MONTH + 1)))


def _running_totals(changes: DataFrame, key: str) -> DataFrame:
    """``key, total, month`` for every month from the key's first change on.

    ``changes`` has one row per key and month with the number ``n`` added there.
    """
    total = F.sum("n").over(Window.partitionBy(key).orderBy("month"))
    spans = _spans(changes.withColumn("total", total), key)
    return spans.select(key, "total", F.explode(F.sequence("month", F.col("until") - 1)).alias("month"))


def friendship_figures(friendships: DataFrame, first: int) -> DataFrame:
    """``month, n_friendships, mean_friends, n_popular`` from a histogram of degrees."""
    begun = F.coalesce(month_number(yymmdd_date("since")) + 1, F.lit(first))
    changes = (
        friendships.select(F.greatest(begun, F.lit(first)).alias("month"), F.explode(F.array("person_a", "person_b")).alias("id"))
        .where(F.col("month") <= LAST_MONTH)
        .groupBy("id", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per month and degree, however many members there are.
    degrees, _ = materialize(
        _running_totals(changes, "id").groupBy("month", "total").agg(F.count(F.lit(1)).alias("members")), "degrees"
    )
    sums = degrees.groupBy("month").agg(F.sum(F.col("total") * F.col("members")).alias("ends"), F.sum("members").alias("ids"))
    return (
        degrees.join(sums, "month")
        .groupBy("month", "ends", "ids")
        # Whole numbers, so that a degree equal to the mean is never above it.
        .agg(F.sum(F.when(F.col("total") * F.col("ids") > F.col("ends"), F.col("members")).otherwise(0)).alias("n_popular"))
        .select("month", (F.col("ends") / 2).cast("bigint").alias("n_friendships"), (F.col("ends") / F.col("ids")).alias("mean_friends"), "n_popular")
    )


def inactive_figures(profiles: DataFrame, accesses: DataFrame) -> DataFrame:
    """``month, n_inactive``: profiles whose latest access by then was over 90 days old."""
    latest = accesses.groupBy(F.col("by_who").alias("id"), "month").agg(F.min("access_time").alias("access_time"))
    spans = _spans(latest.join(profiles.select("id"), "id", "left_semi"), "id")
    months = spans.select("access_time", F.explode(F.sequence("month", F.col("until") - 1)).alias("month"))
    since = F.col("access_time") - minutes_before_anchor(month_start(F.col("month")).cast("timestamp_ntz"))
    return months.where(since > INACTIVE_MINUTES).groupBy("month").agg(F.count(F.lit(1)).alias("n_inactive"))


def top_page_figures(accesses: DataFrame) -> DataFrame:
    """``month, top_page``: the page with most access records by then, the lowest id of equals."""
    changes = accesses.where(F.col("what_page").isNotNull()).groupBy("what_page", "month").agg(F.count(F.lit(1)).alias("n"))
    best = F.max(F.struct("total", (-F.col("what_page")).alias("page")))
    return _running_totals(changes, "what_page").groupBy("month").agg(best.alias("best")).select("month", (-F.col("best.page")).alias("top_page"))


def monthly_key_figures(profiles: DataFrame, friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """One row per month start ``as_of`` after the earliest access, up to the log's anchor.

    Friendships without a valid date count in every month, accesses without a
    time in none; a clock that ran ahead counts as the anchor moment. A log
    without usable accesses gives no rows.
    """
    timed = access_log.where(F.col("access_time").isNotNull()).select(
        "by_who", "what_page", F.greatest("access_time", F.lit(0)).alias("access_time")
    )
    at = event_time("access_time")
    earliest = timed.agg(F.max("access_time").alias("access_time")).select(month_number(at)).first()[0]
    first = LAST_MONTH + 1 if earliest is None else earliest + 1
    covered = month_number(at) + (at > F.date_trunc("month", at).cast("timestamp_ntz")).cast("int")
    accesses = timed.withColumn("month", F.greatest(covered, F.lit(first)))
    months = profiles.sparkSession.range(first, LAST_MONTH + 1).select(F.col("id").cast("int").alias("month"))
    figures = (
        months.join(friendship_figures(friendships, first), "month", "left")
        .join(inactive_figures(profiles, accesses), "month", "left")
        .join(top_page_figures(accesses), "month", "left")
    )
    return figures.fillna(0, ["n_friendships", "n_popular", "n_inactive"]).select(
        month_start(F.col("month")).alias("as_of"), "n_friendships", "mean_friends", "n_popular", "n_inactive", "top_page"
    )


def monthly_key_figures_job(spark, folder):
    """Popularity, inactivity and top-page figures at the start of every past month."""
    return monthly_key_figures(*[load_table(spark, folder, t) for t in ("profiles", "friendships", "access_log")])


# The same result in SQL (DuckDB), month by month.
MONTHLY_KEY_FIGURES_SQL = """
WITH a AS (SELECT by_who, what_page, TIMESTAMP '2027-01-01 00:00:00' - to_minutes(greatest(access_time, 0)) AS moment
           FROM access_log WHERE access_time IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', min(moment)) + INTERVAL 1 MONTH, TIMESTAMP '2027-01-01 00:00:00',
                                    INTERVAL 1 MONTH)) AS as_of FROM a),
s AS (SELECT person_a, person_b, CASE WHEN regexp_full_match(since, '[0-9]{6}') THEN
        TRY_CAST((CASE WHEN since < '5' THEN '20' ELSE '19' END) || since[1:2] || '-' || since[3:4] || '-' || since[5:6] AS DATE)
        END AS begun FROM friendships),
e AS (SELECT person_a AS id, begun FROM s UNION ALL SELECT person_b, begun FROM s),
d AS (SELECT as_of, id, count(*) AS n FROM m JOIN e ON begun IS NULL OR begun < as_of GROUP BY ALL),
g AS (SELECT as_of, sum(n) AS ends, avg(n) AS mean FROM d GROUP BY as_of),
p AS (SELECT as_of, count(*) AS n FROM d JOIN g USING (as_of) WHERE n > mean GROUP BY as_of),
l AS (SELECT as_of, by_who, max(moment) AS latest FROM m JOIN a ON moment <= as_of GROUP BY ALL),
i AS (SELECT as_of, count(*) AS n FROM l JOIN profiles ON id = by_who
      WHERE latest < as_of - to_minutes(129600) GROUP BY as_of),
t AS (SELECT as_of, what_page FROM m JOIN a ON moment <= as_of WHERE what_page IS NOT NULL GROUP BY as_of, what_page
      QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, what_page) = 1)
SELECT CAST(as_of AS DATE) AS as_of, CAST(coalesce(ends, 0) / 2 AS BIGINT) AS n_friendships, mean AS mean_friends,
       coalesce(p.n, 0) AS n_popular, coalesce(i.n, 0) AS n_inactive, what_page AS top_page
FROM m LEFT JOIN g USING (as_of) LEFT JOIN p USING (as_of) LEFT JOIN i USING (as_of) LEFT JOIN t USING (as_of)
"""
