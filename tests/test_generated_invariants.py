"""Report invariants on generated tables at the small workload size
(200 members, 2,000 friendships, 1,000 accesses)."""

import os

import pytest
from pyspark.sql import functions as F

from socialframe.plans import generate as G
from socialframe.plans import reports as R
from socialframe.tables import load_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def generated(spark):
    folder = os.path.join(data_root(), "sf0.001")
    p = G.generate_profiles(
        spark, 200, 11, load_table(spark, folder, "nationality_list"), load_table(spark, folder, "hobby_list")
    )
    f = G.generate_friendships(spark, 200, 2000, 11)
    a = G.generate_access_log(spark, 200, 1000, 11)
    return p, f, a


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_counts_sum_to_table_sizes(generated):
    p, f, a = generated
    assert total(R.nationality_counts(p), "n_profiles") == 200
    assert total(R.friend_counts(p, f), "n_friends") == 4000
    s = R.access_summary(p, a)
    assert total(s, "total_accesses") == 1000
    assert s.where("distinct_pages > total_accesses").count() == 0
    assert s.count() == 200


def test_nationality_report_matches_counts(generated):
    p, _, _ = generated
    counts = {r[0]: r[1] for r in R.nationality_counts(p).collect()}
    for nat, n in list(counts.items())[:5]:
        assert R.profiles_by_nationality(p, nat).count() == n


def test_join_strategies_agree(generated):
    p, f, _ = generated
    merge = sorted(tuple(r) for r in R.friend_counts(p, f, "merge").collect())
    assert merge == sorted(tuple(r) for r in R.friend_counts(p, f, "broadcast").collect())


def test_access_summary_independent_of_partitioning(generated):
    p, _, a = generated
    one = sorted(tuple(r) for r in R.access_summary(p, a).collect())
    other = sorted(tuple(r) for r in R.access_summary(p.repartition(7), a.repartition(3, "what_page")).collect())
    assert one == other


def test_unvisited_friends_bounded_by_pairs(generated):
    _, f, a = generated
    n = R.unvisited_friends(f, a).count()
    assert 0 < n <= 4000
    # Generated friendships have no repeats or self-loops, so pairs are distinct.
    assert R.unvisited_friends(f, a.where("false")).count() == 4000


def test_popular_users_above_mean(generated):
    _, f, _ = generated
    deg = {r["id"]: r["n_friends"] for r in R.friend_counts(generated[0], f).collect()}
    mean = sum(deg.values()) / sum(1 for v in deg.values() if v > 0)
    assert {r[0] for r in R.popular_users(f).collect()} == {k for k, v in deg.items() if v > mean}
