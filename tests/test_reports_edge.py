"""The reports on small hand-made tables whose answers are worked out by hand.

All rows are made up for the test. Columns no report reads are filled with
any valid value.
"""

import pytest

from socialframe.plans import reports as R
from socialframe.schemas import ACCESS_LOG_SCHEMA, FRIENDSHIPS_SCHEMA, PROFILES_SCHEMA


@pytest.fixture(scope="module")
def tables(spark):
    profiles = spark.createDataFrame(
        [
            (1, "Ann Lee", "American", 1, "Chess"),
            (2, "Bo Kim", "American", 2, "Judo"),
            (3, "Ann Lee", "American", 3, "Chess"),
            (4, "Cy Fox", "Welsh ", 1, "Golf"),
            (5, "Di Roy", "american", 1, "Polo"),
            (10, "Ed Poe", "Welsh", 4, "Golf"),
        ],
        PROFILES_SCHEMA,
    )
    friendships = spark.createDataFrame(
        [(1, 1, 2, "030915", "Family"), (2, 2, 1, "030915", "Family"), (3, 1, 3, "030915", "Family"),
         (4, 4, 4, "030915", "Family"), (5, 1, 99, "030915", "Family"), (6, 2, 10, "030915", "Family")],
        FRIENDSHIPS_SCHEMA,
    )
    log = spark.createDataFrame(
        [(1, 1, 2, "just viewed", 10, None), (2, 1, 2, "just viewed", 500000, None),
         (3, 1, 0, "just viewed", 20, None), (4, 2, 0, "just viewed", 129600, None),
         (5, 3, 0, "just viewed", 129601, None), (6, 3, 4, "just viewed", 900000, None),
         (7, 4, 4, "just viewed", 200000, None), (8, 99, 2, "just viewed", 300000, None),
         (9, 10, 3, "just viewed", 5, None), (10, 10, 3, "just viewed", 7, None)],
        ACCESS_LOG_SCHEMA,
    )
    return profiles, friendships, log


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nationality_profiles_keeps_duplicates(tables):
    p, _, _ = tables
    assert rows(R.profiles_by_nationality(p)) == [("Ann Lee", "Chess"), ("Ann Lee", "Chess"), ("Bo Kim", "Judo")]


def test_top_pages_ranks_before_lookup(tables):
    p, _, a = tables
    # Page 0 has no profile but takes a place; page 3 beats page 4 on a tie.
    assert [r[0] for r in rows(R.top_pages(p, a, k=3))] == [2, 3]
    ranked = R.top_pages_ranked(a, 3).collect()
    assert [(r["rank"], r["what_page"], r["n_accesses"]) for r in ranked] == [(1, 0, 3), (2, 2, 3), (3, 3, 2)]


def test_nationality_counts_exact_values(tables):
    p, _, _ = tables
    assert rows(R.nationality_counts(p)) == [("American", 3), ("Welsh", 1), ("Welsh ", 1), ("american", 1)]


@pytest.mark.parametrize("strategy", [None, "merge", "broadcast"])
def test_friend_counts_all_strategies(tables, strategy):
    p, f, _ = tables
    got = {r["id"]: r["n_friends"] for r in R.friend_counts(p, f, strategy).collect()}
    assert got == {1: 4, 2: 3, 3: 1, 4: 2, 5: 0, 10: 1}


def test_access_summary_zero_fill_and_line(tables):
    p, _, a = tables
    got = {r["id"]: (r["total_accesses"], r["distinct_pages"], r["summary"]) for r in R.access_summary(p, a).collect()}
    assert {k: v[:2] for k, v in got.items()} == {1: (3, 2), 2: (1, 1), 3: (2, 2), 4: (1, 1), 5: (0, 0), 10: (2, 1)}
    assert got[1][2] == "Total: 3 , Distinct: 2"
    assert got[5][2] == "Total: 0 , Distinct: 0"


def test_access_summary_same_for_any_partitioning(tables):
    p, _, a = tables
    assert rows(R.access_summary(p, a)) == rows(R.access_summary(p.repartition(3), a.repartition(5, "access_time")))


def test_unvisited_friends_direction_and_sets(tables):
    _, f, a = tables
    assert rows(R.unvisited_friends(f, a)) == [(1, 3), (1, 99), (2, 1), (2, 10), (3, 1), (10, 2), (99, 1)]


def test_inactive_profiles_boundary(tables):
    p, _, a = tables
    assert [r[0] for r in rows(R.inactive_profiles(p, a))] == [3, 4]
    assert [r[0] for r in rows(R.inactive_profiles(p, a, include_never_active=True))] == [3, 4, 5]


def test_popular_users_strictly_above_mean(tables):
    _, f, _ = tables
    assert [r[0] for r in rows(R.popular_users(f))] == [1, 2]


def test_popular_users_empty(spark):
    empty = spark.createDataFrame([], FRIENDSHIPS_SCHEMA)
    assert R.popular_users(empty).count() == 0


def test_report_layout(spark, tables, tmp_path):
    p, f, _ = tables
    path = str(tmp_path / "friend_counts")
    R.friend_counts_job(p.union(spark.createDataFrame([(11, None, None, None, None)], PROFILES_SCHEMA)), f, path)
    lines = sorted(r[0] for r in spark.read.text(path).collect())
    assert "\t0" in lines  # a null name is an empty field
    assert "Ann Lee\t4" in lines
    one = str(tmp_path / "popular")
    R.popular_users_job(f, one)
    assert sorted(r[0] for r in spark.read.text(one).collect()) == ["1", "2"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(tables):
    p, f, a = tables
    for df in (R.top_pages(p, a), R.access_summary(p, a), R.unvisited_friends(f, a), R.popular_users(f)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_pages_has_no_global_sort(tables):
    p, _, a = tables
    plan = _plan(R.top_pages(p, a))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


def test_access_summary_scans_the_log_once(tables):
    p, _, a = tables
    plan = R.access_summary(p, a)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") <= 2


def test_filters_reach_the_scan(spark, sf01):
    from socialframe.tables import load_table

    p = load_table(spark, sf01, "profiles")
    plan = _plan(R.profiles_by_nationality(p))
    assert "PushedFilters: [IsNotNull(nationality), EqualTo(nationality,American)]" in plan
    assert "ReadSchema: struct<name:string,nationality:string,hobby:string>" in plan


def test_all_reports_run_writes_every_report(spark, tables, tmp_path):
    p, f, a = tables
    out = str(tmp_path / "all")
    summary = {r["report"]: r["n_rows"] for r in R.run_all_reports(p, f, a, out, k=3).collect()}
    assert set(summary) == set(R.REPORT_NAMES)
    assert summary["nationality_profiles"] == 3
    assert summary["top_pages"] == 2
    assert summary["friend_counts"] == 6
    assert summary["unvisited_friends"] == 7
    assert summary["inactive_profiles"] == 2
    assert summary["popular_users"] == 2
    lines = sorted(r[0] for r in spark.read.text(f"{out}/access_summary").collect())
    assert "Ann Lee\tTotal: 3 , Distinct: 2" in lines
