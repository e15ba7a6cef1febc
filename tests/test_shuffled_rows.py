"""Jobs over friends and visits join and group few rows, not one per friend and visit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from socialframe.plans import accesses


def plan_rows(df, metric: str, node_name: str = "") -> int:
    """Sum of a row metric over the nodes of ``df``'s own plan after it ran."""
    df.collect()

    def walk(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return walk(node.plan())
        found, children = node.metrics().get(metric), node.children()
        own = found.get().value() if found.isDefined() and node_name in name else 0
        return own + sum(walk(children.apply(i)) for i in range(children.size()))

    return walk(df._jdf.queryExecution().executedPlan())


def draw(i: int, n: int):
    return F.pmod(F.xxhash64("id", F.lit(i)), F.lit(n))


@pytest.fixture(scope="module")
def friendships(spark):
    # 200 members with some 60 friends each
    return spark.range(8000).select(draw(1, 200).alias("person_a"), draw(2, 200).alias("person_b"), F.col("id").alias("rel_id"), F.lit("200101").alias("since"))


@pytest.fixture(scope="module")
def log(spark):
    # 6,000 visits to pages of 3,000 members
    return spark.range(6000).select(
        F.col("id").alias("access_id"), draw(3, 200).alias("by_who"), draw(4, 3000).alias("what_page"), F.lit("view").alias("access_type"), draw(5, 100_000).alias("access_time")
    )


def test_visits_after_friends_joins(friendships, log):
    assert plan_rows(accesses.visits_after_friends(log, friendships), "numOutputRows", "Join") < 100_000


def test_friend_activity_feed_joins(friendships, log):
    assert plan_rows(accesses.friend_activity_feed(friendships, log), "numOutputRows", "Join") < 100_000


def test_session_lengths_group_sessions_only(spark):
    # one visitor, an access every minute: one session under each of five gaps
    log = spark.range(5000).select(F.col("id").alias("access_id"), F.lit(1).alias("by_who"), F.col("id").alias("access_time"))
    assert plan_rows(accesses.session_length_distribution(log), "numOutputRows", "GenerateExec") == 5


def test_daily_activity_counts_one_column_at_a_time(log):
    assert plan_rows(accesses.daily_activity(log), "numOutputRows", "ExpandExec") == 0
