"""The eight social-network reports.

Each report is a function from DataFrames to a lazy DataFrame; ``*_job``
variants also write the report folder as headerless tab-separated text in the
report's published field layout. Aggregation always happens before a join
with profiles, so a join sees at most one row per member or page and the
skewed keys of the log (one page takes about a tenth of all accesses) are
absorbed by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.functions import access_summary_line
from socialframe.operators.relational import (
    above_mean,
    attach_counts,
    count_by,
    count_distinct_by,
    degree,
    filter_equals,
    min_above,
    semi_join,
    top_k,
)
from socialframe.session import materialize
from socialframe.sources.delimited import read_table_csv, write_report_tsv
from socialframe.tables import BASE_TABLES

# 90 days in minutes: a member is inactive when their latest access is older.
IDLE_MINUTES = 129_600


def profiles_by_nationality(profiles: DataFrame, nationality: str = "American") -> DataFrame:
    """Name and hobby of every profile whose nationality equals the value exactly."""
    return filter_equals(profiles, "nationality", nationality, ["name", "hobby"])


def page_counts(access_log: DataFrame) -> DataFrame:
    """Access records per non-null page; repeats and redelivered copies count."""
    pages = access_log.where(F.col("what_page").isNotNull())
    return count_by(pages, "what_page", "n_accesses")


def top_pages_ranked(access_log: DataFrame, k: int = 10) -> DataFrame:
    """The k most accessed pages with counts and 1-based ranks (ties: lower id)."""
    return top_k(page_counts(access_log), "n_accesses", k, "what_page", rank_col="rank").select(
        F.col("rank").cast("int").alias("rank"), "what_page", "n_accesses"
    )


def top_pages(profiles: DataFrame, access_log: DataFrame, k: int = 10) -> DataFrame:
    """Owners of the k most accessed pages: ``id, name, nationality``.

    Ranking happens before the profile lookup, so a page without a profile
    (page 0, a dangling id) uses up a place and fewer than k rows are
    possible. The k page ids are broadcast into a semi-join.
    """
    best = top_k(page_counts(access_log), "n_accesses", k, "what_page").select(
        F.col("what_page").alias("id")
    )
    return semi_join(profiles, best, "id", broadcast=True).select("id", "name", "nationality")


def nationality_counts(profiles: DataFrame) -> DataFrame:
    """Profiles per nationality as written (no trimming or case folding)."""
    return count_by(profiles, "nationality", "n_profiles")


def friend_counts(profiles: DataFrame, friendships: DataFrame, strategy: str | None = None) -> DataFrame:
    """Every profile's number of friendship record endpoints, 0 when none.

    Degrees are aggregated first (one row per member), then attached to the
    profiles with a left join; ids without a profile drop out.
    """
    counts = degree(friendships)
    return attach_counts(profiles.select("id", "name"), counts, on="id", strategy=strategy)


def access_summary(profiles: DataFrame, access_log: DataFrame) -> DataFrame:
    """Per profile: accesses made, distinct pages visited and the summary line.

    One scan of the log feeds one aggregate holding both the total and the
    exact distinct count, planned as an exchange on (visitor, page) and then
    on visitor, so a busy visitor is spread before counting.
    """
    per_visitor = access_log.groupBy(F.col("by_who").alias("id")).agg(
        F.count(F.lit(1)).alias("total_accesses"),
        F.countDistinct("what_page").alias("distinct_pages"),
    )
    joined = attach_counts(profiles.select("id", "name"), per_visitor, on="id")
    return joined.withColumn("summary", access_summary_line())


def access_summary_three_way(profiles: DataFrame, access_log: DataFrame, strategy: str | None = None) -> DataFrame:
    """The access summary as a three-way join of profiles, totals and distinct counts.

    Same rows as :func:`access_summary`; the two counts are separate
    aggregates attached by chained left joins on the visitor id, which the
    planner runs over one shared partitioning.
    """
    totals = access_log.groupBy(F.col("by_who").alias("id")).agg(F.count(F.lit(1)).alias("total_accesses"))
    distinct = count_distinct_by(
        access_log.withColumnRenamed("by_who", "id"), "id", "what_page", "distinct_pages"
    )
    joined = attach_counts(profiles.select("id", "name"), totals, distinct, on="id", strategy=strategy)
    return joined.withColumn("summary", access_summary_line())


def unvisited_friends(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Distinct ordered friend pairs ``(id, friend_id)`` where id never visited friend_id.

    Works on unordered pairs: friendships are reduced to distinct (low, high)
    pairs, and visits are folded onto the same unordered pairs with one flag
    per direction. A left join on the pair then tells, for each friendship,
    which of its two directions was never visited, and each such direction
    is emitted. Both sides are half the size of their ordered forms, both
    are aggregated before the shuffle, the join is keyed on the whole pair
    (so the celebrity spreads over all partitions), and no distinct is
    needed after the join. A self-loop (x, x) is one pair with one direction.
    """
    low, high = F.least("person_a", "person_b"), F.greatest("person_a", "person_b")
    pairs = friendships.select(low.alias("low"), high.alias("high")).distinct()
    visits = (
        access_log.where(F.col("what_page").isNotNull())
        .select(
            F.least("by_who", "what_page").alias("low"),
            F.greatest("by_who", "what_page").alias("high"),
            (F.col("by_who") <= F.col("what_page")).alias("up"),
            (F.col("by_who") >= F.col("what_page")).alias("down"),
        )
        .groupBy("low", "high")
        .agg(F.max("up").alias("up"), F.max("down").alias("down"))
    )
    joined = pairs.join(visits, ["low", "high"], "left")
    up_missing = F.coalesce(F.col("up"), F.lit(False)) == F.lit(False)
    down_missing = F.coalesce(F.col("down"), F.lit(False)) == F.lit(False)
    out = F.array_compact(
        F.array(
            F.when(up_missing, F.struct(F.col("low").alias("id"), F.col("high").alias("friend_id"))),
            F.when(
                down_missing & (F.col("low") != F.col("high")),
                F.struct(F.col("high").alias("id"), F.col("low").alias("friend_id")),
            ),
        )
    )
    return joined.select(F.inline(out))


def inactive_profiles(
    profiles: DataFrame, access_log: DataFrame, idle_minutes: int = IDLE_MINUTES,
    include_never_active: bool = False,
) -> DataFrame:
    """Profiles whose most recent access is more than ``idle_minutes`` old.

    ``access_time`` is an age, so the most recent access is the minimum; a
    value equal to ``idle_minutes`` is still active. By default only members
    with at least one timed access are considered; ``include_never_active``
    also returns members with no access in the period at all.
    """
    timed = access_log.where(F.col("access_time").isNotNull())
    if include_never_active:
        recent = (
            timed.where(F.col("access_time") <= F.lit(idle_minutes))
            .select(F.col("by_who").alias("id"))
            .distinct()
        )
        return profiles.join(recent, "id", "left_anti").select("id", "name")
    stale = min_above(timed, "by_who", "access_time", idle_minutes).select(
        F.col("by_who").alias("id")
    )
    return semi_join(profiles, stale, "id").select("id", "name")


def popular_users(friendships: DataFrame) -> DataFrame:
    """Members with strictly more record endpoints than the mean over members."""
    return above_mean(degree(friendships), "n_friends").select("id")


# ------------------------------------------------------------- report jobs


def _write(df: DataFrame, layout: list[str], path: str | None) -> DataFrame:
    """Compute a report once; the text files and the result come from the stored rows."""
    if path is None:
        return df
    stored, _ = materialize(df, "report")
    write_report_tsv(stored.select(*layout), path)
    return stored


def nationality_profiles_job(profiles, path, nationality="American"):
    """Write the nationality report: ``name<TAB>hobby``."""
    return _write(profiles_by_nationality(profiles, nationality), ["name", "hobby"], path)


def top_pages_job(profiles, access_log, path, k=10):
    """Write the top-pages report: ``id<TAB>name<TAB>nationality``."""
    return _write(top_pages(profiles, access_log, k), ["id", "name", "nationality"], path)


def nationality_counts_job(profiles, path):
    """Write the nationality counts: ``nationality<TAB>count``."""
    return _write(nationality_counts(profiles), ["nationality", "n_profiles"], path)


def friend_counts_job(profiles, friendships, path, strategy=None):
    """Write the friend counts: ``name<TAB>count``."""
    return _write(friend_counts(profiles, friendships, strategy), ["name", "n_friends"], path)


def access_summary_job(profiles, access_log, path):
    """Write the access summary: ``name<TAB>Total: t , Distinct: d``."""
    return _write(access_summary(profiles, access_log), ["name", "summary"], path)


def unvisited_friends_job(friendships, access_log, path):
    """Write the unvisited friends: ``id<TAB>friend_id``."""
    return _write(unvisited_friends(friendships, access_log), ["id", "friend_id"], path)


def inactive_profiles_job(profiles, access_log, path, idle_minutes=IDLE_MINUTES):
    """Write the inactive members: ``id<TAB>name``."""
    return _write(inactive_profiles(profiles, access_log, idle_minutes), ["id", "name"], path)


def popular_users_job(friendships, path):
    """Write the popular members: one id per line."""
    return _write(popular_users(friendships), ["id"], path)


REPORT_NAMES = (
    "nationality_profiles",
    "top_pages",
    "nationality_counts",
    "friend_counts",
    "access_summary",
    "unvisited_friends",
    "inactive_profiles",
    "popular_users",
)


def run_all_reports(
    profiles: DataFrame, friendships: DataFrame, access_log: DataFrame, out_dir: str,
    nationality: str = "American", k: int = 10, idle_minutes: int = IDLE_MINUTES,
) -> DataFrame:
    """Run and write all eight reports in one session; returns a run summary.

    The tables are not cached: each report reads only the one to three
    columns it needs, and a pruned Parquet scan is cheaper than keeping every
    column of the log in executor memory. Returns one row per report with
    its folder and row count, counted from the written folders (eight
    numbers reach the driver).
    """
    spark = profiles.sparkSession
    out = out_dir.rstrip("/")
    nationality_profiles_job(profiles, f"{out}/nationality_profiles", nationality)
    top_pages_job(profiles, access_log, f"{out}/top_pages", k)
    nationality_counts_job(profiles, f"{out}/nationality_counts")
    friend_counts_job(profiles, friendships, f"{out}/friend_counts")
    access_summary_job(profiles, access_log, f"{out}/access_summary")
    unvisited_friends_job(friendships, access_log, f"{out}/unvisited_friends")
    inactive_profiles_job(profiles, access_log, f"{out}/inactive_profiles", idle_minutes)
    popular_users_job(friendships, f"{out}/popular_users")
    summary = [(name, f"{out}/{name}", spark.read.text(f"{out}/{name}").count()) for name in REPORT_NAMES]
    return spark.createDataFrame(summary, "report string, path string, n_rows bigint")


def report_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """``report, line``: every line of the eight written reports."""
    paths = [f"{out_dir.rstrip('/')}/{name}" for name in REPORT_NAMES]
    folder = F.element_at(F.split(F.input_file_name(), "/"), -2)
    return spark.read.text(paths).select(folder.alias("report"), F.col("value").alias("line"))


# ------------------------------------------------- entry points over a folder
#
# Each takes a SparkSession and a folder of Parquet tables, runs the whole
# job, writes its report under a new folder below the checkpoint root and
# returns the report rows.


def _tables(spark, folder, *names):
    from socialframe.tables import load_table

    return [load_table(spark, folder, n) for n in names]


def _out(spark, name):
    from socialframe.session import scratch_dir

    return scratch_dir(spark, name)


def nationality_profiles_report(spark, folder, nationality="American"):
    """Profiles of one nationality, written as ``name<TAB>hobby``."""
    (profiles,) = _tables(spark, folder, "profiles")
    return nationality_profiles_job(profiles, _out(spark, "nationality_profiles"), nationality)


def top_pages_report(spark, folder, k=10):
    """Owners of the k most accessed pages, written as ``id<TAB>name<TAB>nationality``."""
    profiles, access_log = _tables(spark, folder, "profiles", "access_log")
    return top_pages_job(profiles, access_log, _out(spark, "top_pages"), k)


def nationality_counts_report(spark, folder):
    """Profiles per nationality, written as ``nationality<TAB>count``."""
    (profiles,) = _tables(spark, folder, "profiles")
    return nationality_counts_job(profiles, _out(spark, "nationality_counts"))


def friend_counts_report(spark, folder):
    """Friendship endpoint count per profile, written as ``name<TAB>count``."""
    profiles, friendships = _tables(spark, folder, "profiles", "friendships")
    return friend_counts_job(profiles, friendships, _out(spark, "friend_counts"))


def access_summary_report(spark, folder):
    """Per-profile access totals with the summary line, written as ``name<TAB>summary``."""
    profiles, access_log = _tables(spark, folder, "profiles", "access_log")
    return access_summary_job(profiles, access_log, _out(spark, "access_summary"))


def unvisited_friends_report(spark, folder):
    """Friend pairs without a visit, written as ``id<TAB>friend_id``."""
    friendships, access_log = _tables(spark, folder, "friendships", "access_log")
    return unvisited_friends_job(friendships, access_log, _out(spark, "unvisited_friends"))


def inactive_profiles_report(spark, folder, idle_minutes=IDLE_MINUTES):
    """Members idle for more than 90 days, written as ``id<TAB>name``."""
    profiles, access_log = _tables(spark, folder, "profiles", "access_log")
    return inactive_profiles_job(profiles, access_log, _out(spark, "inactive_profiles"), idle_minutes)


def inactive_profiles_with_never_active(spark, folder, idle_minutes=IDLE_MINUTES):
    """Members with no access within the period, never-active members included."""
    profiles, access_log = _tables(spark, folder, "profiles", "access_log")
    return inactive_profiles(profiles, access_log, idle_minutes, include_never_active=True)


def popular_users_report(spark, folder):
    """Members above the mean degree, written one id per line."""
    (friendships,) = _tables(spark, folder, "friendships")
    return popular_users_job(friendships, _out(spark, "popular_users"))


def friend_counts_merge_join(spark, folder):
    """Friend counts with a shuffled sort-merge join of counts and profiles."""
    profiles, friendships = _tables(spark, folder, "profiles", "friendships")
    return friend_counts(profiles, friendships, strategy="merge")


def friend_counts_broadcast_join(spark, folder):
    """Friend counts with the count table broadcast to every task.

    Only for count tables known to fit in executor memory; the planner's
    size check is bypassed by the hint.
    """
    profiles, friendships = _tables(spark, folder, "profiles", "friendships")
    return friend_counts(profiles, friendships, strategy="broadcast")


def access_summary_three_way_join(spark, folder):
    """Access summary from separate total and distinct aggregates joined to profiles."""
    profiles, access_log = _tables(spark, folder, "profiles", "access_log")
    return access_summary_three_way(profiles, access_log)


def all_reports_run(spark, folder):
    """Load the three tables once and write all eight reports."""
    profiles, friendships, access_log = _tables(spark, folder, "profiles", "friendships", "access_log")
    return run_all_reports(profiles, friendships, access_log, _out(spark, "all_reports"))


def all_reports_from_csv(spark, folder, out):
    """Write all eight reports to ``out`` from ``profiles.csv``, ``friendships.csv`` and ``access_log.csv``.

    Each is a headerless CSV file, or a folder of such files, in ``folder``.
    """
    tables = [read_table_csv(spark, f"{folder.rstrip('/')}/{name}.csv", name) for name in BASE_TABLES]
    return run_all_reports(*tables, out)


# ---------------------------------------------- the same results in SQL (DuckDB)
#
# The same results stated in SQL over views named after the tables; the test
# suite runs them in DuckDB and compares the rows with the Spark jobs.

NATIONALITY_PROFILES_SQL = """
SELECT name, hobby FROM profiles WHERE nationality = 'American'
"""

TOP_PAGES_OWNERS_SQL = """
SELECT id, name, nationality FROM profiles
WHERE id IN (
  SELECT what_page FROM access_log WHERE what_page IS NOT NULL
  GROUP BY what_page ORDER BY count(*) DESC, what_page LIMIT 10)
"""

NATIONALITY_COUNTS_SQL = """
SELECT nationality, count(*) AS n_profiles FROM profiles GROUP BY nationality
"""

FRIEND_COUNTS_SQL = """
WITH d AS (
  SELECT id, count(*) AS n FROM (
    SELECT person_a AS id FROM friendships UNION ALL SELECT person_b FROM friendships)
  GROUP BY id)
SELECT p.id, p.name, coalesce(d.n, 0) AS n_friends
FROM profiles p LEFT JOIN d ON p.id = d.id
"""

ACCESS_SUMMARY_SQL = """
WITH t AS (
  SELECT by_who, count(*) AS total, count(DISTINCT what_page) AS pages
  FROM access_log GROUP BY by_who)
SELECT p.id, p.name, coalesce(t.total, 0) AS total_accesses,
       coalesce(t.pages, 0) AS distinct_pages,
       'Total: ' || coalesce(t.total, 0) || ' , Distinct: ' || coalesce(t.pages, 0) AS summary
FROM profiles p LEFT JOIN t ON p.id = t.by_who
"""

UNVISITED_FRIENDS_SQL = """
(SELECT person_a AS id, person_b AS friend_id FROM friendships
 UNION SELECT person_b, person_a FROM friendships)
EXCEPT
SELECT by_who, what_page FROM access_log WHERE what_page IS NOT NULL
"""

INACTIVE_PROFILES_SQL = """
SELECT id, name FROM profiles WHERE id IN (
  SELECT by_who FROM access_log WHERE access_time IS NOT NULL
  GROUP BY by_who HAVING min(access_time) > 129600)
"""

INACTIVE_WITH_NEVER_ACTIVE_SQL = """
SELECT id, name FROM profiles p WHERE NOT EXISTS (
  SELECT 1 FROM access_log a WHERE a.by_who = p.id AND a.access_time <= 129600)
"""

POPULAR_USERS_SQL = """
WITH d AS (
  SELECT id, count(*) AS n FROM (
    SELECT person_a AS id FROM friendships UNION ALL SELECT person_b FROM friendships)
  GROUP BY id)
SELECT id FROM d WHERE n > (SELECT avg(n) FROM d)
"""
