"""Unit tests of the relational operators and readers on made-up rows."""

import pytest
from pyspark.sql import functions as F

from socialframe.operators import relational as O
from socialframe.plans import reports as R
from socialframe.tables import load_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(
        [(1, 1, 2), (2, 2, 1), (3, 3, 3), (4, 1, 4)], "rel_id long, person_a long, person_b long"
    )


def test_filter_equals_is_exact(spark):
    df = spark.createDataFrame([("a", 1), ("A", 2), ("a ", 3), (None, 4)], "k string, v int")
    assert rows(O.filter_equals(df, "k", "a", ["v"])) == [(1,)]


def test_symmetric_edges_doubles_rows(edges):
    out = O.symmetric_edges(edges)
    assert out.count() == 8
    assert rows(out) == rows(out.select(F.col("friend_id").alias("id"), F.col("id").alias("friend_id")))


def test_degree_counts_endpoints(edges):
    assert rows(O.degree(edges)) == [(1, 3), (2, 2), (3, 2), (4, 1)]


def test_above_mean_and_empty(spark, edges):
    d = O.degree(edges)
    assert rows(O.above_mean(d, "n_friends")) == [(1, 3)]
    assert O.above_mean(d.where("false"), "n_friends").count() == 0


def test_global_mean_truncates(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "x long")
    assert O.global_mean(df, "x").first()[0] == 1
    assert abs(O.global_mean(df, "x", truncate=False).first()[0] - 5 / 3) < 1e-12
    assert O.global_mean(df.where("false"), "x").first()[0] is None


def test_min_above_is_strict(spark):
    df = spark.createDataFrame([(1, 10), (1, 200), (2, 100), (3, 101)], "k long, t long")
    assert rows(O.min_above(df, "k", "t", 100)) == [(3, 101)]


def test_count_by_and_distinct(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, None), (2, 6)], "k long, v long")
    assert rows(O.count_by(df, "k", "n")) == [(1, 3), (2, 1)]
    assert rows(O.count_distinct_by(df, "k", "v", "d")) == [(1, 1), (2, 1)]


def test_top_k_ties_and_rank(spark):
    df = spark.createDataFrame([(5, 3), (4, 3), (9, 1), (1, 2)], "page long, n long")
    assert [tuple(r) for r in O.top_k(df, "n", 3, "page", rank_col="rank").collect()] == [
        (4, 3, 1), (5, 3, 2), (1, 2, 3)
    ]


def test_sort_by_key_text_order(spark):
    df = spark.createDataFrame([(9,), (10,), (100,), (11,), (1,)], "id long")
    assert [r[0] for r in O.sort_by_key(df, "id", as_text=True).collect()] == [1, 10, 100, 11, 9]
    assert [r[0] for r in O.sort_by_key(df, "id").collect()] == [1, 9, 10, 11, 100]


def test_global_position_matches_text_order(spark):
    df = spark.range(1, 2001).repartition(7)
    out = O.global_position(df, [F.col("id").cast("string")], "pos")
    got = sorted((r["pos"], r["id"]) for r in out.collect())
    want = list(enumerate(sorted(range(1, 2001), key=str), 1))
    assert got == want


def test_pair_difference_is_set_difference(spark):
    left = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (3, 3)], "id long, friend_id long")
    right = spark.createDataFrame([(1, 2), (5, 5)], "id long, friend_id long")
    assert rows(O.pair_difference(left, right, ["id", "friend_id"])) == [(2, 1), (3, 3)]


@pytest.mark.parametrize("strategy", [None, "merge", "broadcast"])
def test_attach_counts_zero_fill_many_counts(spark, strategy):
    base = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2")], "id long, name string")
    c1 = spark.createDataFrame([(1, 5), (9, 1)], "id long, n long")
    c2 = spark.createDataFrame([(2, 7)], "id long, m long")
    assert rows(O.attach_counts(base, c1, c2, on="id", strategy=strategy)) == [
        (1, "a", 5, 0), (2, "b", 0, 7), (2, "b2", 0, 7)
    ]
    with pytest.raises(ValueError):
        O.attach_counts(base, c1, on="id", strategy="nested")


def test_semi_join(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    keys = spark.createDataFrame([(2,), (2,), (7,)], "id long")
    assert rows(O.semi_join(df, keys, "id", broadcast=True)) == [(2,)]


def test_access_summary_three_way_equals_fused(spark, sf01):
    p, a = load_table(spark, sf01, "profiles"), load_table(spark, sf01, "access_log")
    assert rows(R.access_summary_three_way(p, a)) == rows(R.access_summary(p, a))


def test_only_small_count_tables_are_broadcast(spark):
    counts = spark.range(50).withColumn("n", F.lit(1))
    small, large = (spark.range(60).join(O.broadcast_if_small(counts, most), "id") for most in (50, 49))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (small, large)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans[0] and "BroadcastHashJoin" not in plans[1]
