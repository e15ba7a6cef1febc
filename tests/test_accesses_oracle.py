"""Access-log analytics against their SQL statements, on sample and odd data."""

import os

import pytest

from socialframe.plans import accesses as A
from tests.conftest import assert_same_rows, data_root, duckdb_rows

CASES = [
    (A.page_access_type_counts_job, A.PAGE_ACCESS_TYPE_COUNTS_SQL),
    (A.visitor_page_visits_job, A.VISITOR_PAGE_VISITS_SQL),
    (A.mutual_page_visits_job, A.MUTUAL_PAGE_VISITS_SQL),
    (A.friend_visit_share_job, A.FRIEND_VISIT_SHARE_SQL),
    (A.visits_to_non_friends_job, A.VISITS_TO_NON_FRIENDS_SQL),
    (A.top_visitors_job, A.TOP_VISITORS_SQL),
    (A.top_pages_per_nationality_job, A.TOP_PAGES_PER_NATIONALITY_SQL),
    (A.pages_by_distinct_visitors_job, A.PAGES_BY_DISTINCT_VISITORS_SQL),
    (A.popular_pages_above_mean_job, A.POPULAR_PAGES_ABOVE_MEAN_SQL),
    (A.nationality_access_matrix_job, A.NATIONALITY_ACCESS_MATRIX_SQL),
    (A.access_log_dedup_job, A.DISTINCT_ACCESSES_SQL),
    (A.page_access_counts_job, A.PAGE_ACCESS_COUNTS_SQL),
    (A.top_pages_with_counts_job, A.TOP_PAGES_WITH_COUNTS_SQL),
    (A.visitor_latest_access_job, A.VISITOR_LATEST_ACCESS_SQL),
    (A.daily_activity_job, A.DAILY_ACTIVITY_SQL),
    (A.access_age_histogram_job, A.ACCESS_AGE_HISTOGRAM_SQL),
    (A.visitor_sessions_job, A.VISITOR_SESSIONS_SQL),
    (A.active_users_by_window_job, A.ACTIVE_USERS_BY_WINDOW_SQL),
    (A.monthly_active_users_job, A.MONTHLY_ACTIVE_USERS_SQL),
    (A.monthly_cohort_retention_job, A.COHORT_RETENTION_SQL),
    (A.session_length_distribution_job, A.SESSION_LENGTHS_SQL),
    (A.friend_activity_feed_job, A.FRIEND_FEED_SQL),
    (A.visits_after_friends_job, A.VISITS_AFTER_FRIENDS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_access_job_matches_sql(spark, folder_name, job, sql):
    folder = os.path.join(data_root(), folder_name)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql))


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    """The sf0.01 tables with a log made hotter for the test: page 17 takes a
    third of all accesses and member 42 makes another third."""
    from pyspark.sql import functions as F

    from socialframe.tables import load_table

    src = os.path.join(data_root(), "sf0.01")
    out = str(tmp_path_factory.mktemp("hot"))
    for t in ("profiles", "friendships"):
        load_table(spark, src, t).write.parquet(f"{out}/{t}.parquet")
    log = load_table(spark, src, "access_log")
    bucket = F.pmod(F.col("access_id"), F.lit(3))
    hot = log.select(
        "access_id",
        F.when(bucket == 1, F.lit(42).cast("bigint")).otherwise(F.col("by_who")).alias("by_who"),
        F.when(bucket == 0, F.lit(17).cast("bigint")).otherwise(F.col("what_page")).alias("what_page"),
        "access_type", "access_time", "received_at",
    )
    hot.write.parquet(f"{out}/access_log.parquet")
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_access_job_on_hot_keys(spark, hot_folder, job, sql):
    assert_same_rows(job(spark, hot_folder), duckdb_rows(hot_folder, sql))


def test_feed_of_a_celebritys_friends(spark):
    """A made-up graph: member 1 is everyone's friend and visits most, copies included."""
    friendships = spark.createDataFrame([(i, 1, i) for i in range(2, 400)] + [(i, i, 1) for i in range(2, 50)], "rel_id bigint, person_a bigint, person_b bigint")
    rows = [(i, 1 if i % 3 else i % 40, i % 7 or None, "like", i % 50) for i in range(1, 2000)]
    log = spark.createDataFrame(rows + rows[::5], "access_id bigint, by_who bigint, what_page bigint, access_type string, access_time bigint")
    got = {}
    for r in A.friend_activity_feed(friendships, log, k=7).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["access_id"]))
    visits = {r[0]: r for r in rows if r[2] is not None}.values()
    for member in (1, 2, 60, 399):
        friends = set(range(2, 400)) if member == 1 else {1}
        feed = sorted((r[4], -r[0]) for r in visits if r[1] in friends)[:7]
        assert sorted(got[member]) == [(i + 1, -a) for i, (_, a) in enumerate(feed)]


def test_retention_over_more_months_than_a_word_holds(spark):
    """Made-up accesses over twenty years."""
    month = 60 * 24 * 31
    log = spark.createDataFrame([(1, 0), (1, 240 * month), (1, 100 * month), (2, 240 * month), (3, None)], "by_who bigint, access_time bigint")
    rows = {(r["months_later"], r["n_members"], r["n_active"]) for r in A.monthly_cohort_retention(log).collect()}
    assert len(rows) == 3 and (0, 2, 2) in rows and all(m == 2 for _, m, _ in rows)
    assert A.monthly_cohort_retention(log.where("by_who > 3")).count() == 0
