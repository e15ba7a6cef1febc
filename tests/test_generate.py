"""Generators: exact sizes, constraints, determinism and distributions."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from socialframe.plans import generate as G
from socialframe.tables import load_table
from tests.conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def lookups(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return load_table(spark, folder, "nationality_list"), load_table(spark, folder, "hobby_list")


def test_profiles_deterministic_and_valid(spark, lookups):
    nat, hob = lookups
    a = G.generate_profiles(spark, 3000, 7, nat, hob, num_partitions=2)
    b = G.generate_profiles(spark, 3000, 7, nat, hob, num_partitions=5)
    ra = _rows(a)
    assert ra == _rows(b)
    assert [r[0] for r in ra] == list(range(1, 3001))
    nats = {r[0] for r in nat.collect()}
    hobbies = {r[0] for r in hob.collect()}
    for r in ra:
        assert r[1] and r[2] in nats and r[4] in hobbies and 1 <= r[3] <= 50
    assert _rows(G.generate_profiles(spark, 3000, 8, nat, hob)) != ra


def test_profiles_distribution(spark, lookups):
    nat, hob = lookups
    n = 100_000
    df = G.generate_profiles(spark, n, 3, nat, hob)
    hob_rows = [r[0] for r in hob.collect()]
    p_hobby = {k: v / len(hob_rows) for k, v in Counter(hob_rows).items()}
    nat_rows = [r[0] for r in nat.collect()]
    p_nat = {k: v / len(nat_rows) for k, v in Counter(nat_rows).items()}
    for col, probs in (("hobby", p_hobby), ("nationality", p_nat), ("country_code", {c: 1 / 50 for c in range(1, 51)})):
        counts = {r[0]: r[1] for r in df.groupBy(col).count().collect()}
        for value, p in probs.items():
            sd = math.sqrt(n * p * (1 - p))
            assert abs(counts.get(value, 0) - n * p) <= 5 * sd, (col, value)


@pytest.mark.parametrize("n_users,n_edges", [(11, 55), (10, 40), (500, 20_000), (2, 0)])
def test_friendships_distinct_pairs(spark, n_users, n_edges):
    df = G.generate_friendships(spark, n_users, n_edges, seed=5, num_partitions=3)
    rows = df.collect()
    assert len(rows) == n_edges
    assert sorted(r["rel_id"] for r in rows) == list(range(1, n_edges + 1))
    pairs = set()
    for r in rows:
        a, b = r["person_a"], r["person_b"]
        assert a != b and 1 <= a <= n_users and 1 <= b <= n_users
        pairs.add((min(a, b), max(a, b)))
        assert len(r["since"]) == 6 and r["description"] in G.DESCRIPTIONS
    assert len(pairs) == n_edges
    assert _rows(df) == _rows(G.generate_friendships(spark, n_users, n_edges, seed=5, num_partitions=1))


def test_friendships_too_many(spark):
    with pytest.raises(ValueError):
        G.generate_friendships(spark, 10, 41, seed=1)


def test_access_log_valid(spark):
    df = G.generate_access_log(spark, 50, 20_000, seed=9, num_partitions=4)
    rows = df.collect()
    assert sorted(r["access_id"] for r in rows) == list(range(1, 20_001))
    for r in rows:
        assert 1 <= r["by_who"] <= 50 and 1 <= r["what_page"] <= 50 and r["by_who"] != r["what_page"]
        assert r["access_type"] in G.ACCESS_TYPES and 1 <= r["access_time"] <= 1_000_000
        assert r["received_at"] is None
    assert _rows(df) == _rows(G.generate_access_log(spark, 50, 20_000, seed=9, num_partitions=1))
    n = len(rows)
    visitors = Counter(r["by_who"] for r in rows)
    for v in range(1, 51):
        sd = math.sqrt(n * (1 / 50) * (49 / 50))
        assert abs(visitors[v] - n / 50) <= 5 * sd


def test_generators_have_no_shuffle(spark, lookups):
    df = G.generate_friendships(spark, 100, 1000, seed=1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_lookup_values_are_numbered_in_several_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        values = spark.range(10_000).select(F.format_string("hobby %05d", F.col("id") % 9_000).alias("hobby"))
        indexed, size = G._indexed_lookup(values, "hobby", "at")
        rows = indexed.withColumn("task", F.spark_partition_id()).orderBy("at").collect()
    finally:
        spark.conf.set(setting, before)
    assert size == 10_000 and [r["at"] for r in rows] == list(range(size))
    assert [r.hobby for r in rows] == sorted(r.hobby for r in rows)
    assert max(Counter(r.task for r in rows).values()) < size / 2
