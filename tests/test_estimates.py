"""Approximate jobs checked against exact Spark results within their error bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from socialframe.plans import estimates as E
from socialframe.tables import load_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd", "hot"])
def log(request, spark):
    if request.param != "hot":
        return load_table(spark, os.path.join(data_root(), request.param), "access_log")
    # The sf0.01 log made hotter for the test: page 17 takes a third of all
    # accesses and member 42 makes another third.
    base = load_table(spark, os.path.join(data_root(), "sf0.01"), "access_log")
    bucket = F.pmod(F.col("access_id"), F.lit(3))
    return base.select(
        "access_id",
        F.when(bucket == 1, F.lit(42).cast("bigint")).otherwise(F.col("by_who")).alias("by_who"),
        F.when(bucket == 0, F.lit(17).cast("bigint")).otherwise(F.col("what_page")).alias("what_page"),
        "access_type", "access_time", "received_at",
    )


def _check_relative(rows, exact_col, approx_col):
    errs = []
    for r in rows:
        exact, approx = r[exact_col], r[approx_col]
        if exact <= 10:
            assert approx == exact, r
        errs.append(abs(approx - exact) / exact if exact else float(approx != 0))
    assert max(errs, default=0) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_distinct_pages_per_visitor(log):
    exact = log.groupBy("by_who").agg(F.countDistinct("what_page").alias("exact"))
    got = E.approx_distinct_pages_per_visitor(log)
    rows = exact.join(got, "by_who", "full").collect()
    assert all(r["exact"] is not None and r["approx_distinct_pages"] is not None for r in rows)
    _check_relative(rows, "exact", "approx_distinct_pages")


def test_distinct_visitors_per_page(log):
    exact = log.where("what_page is not null").groupBy("what_page").agg(F.countDistinct("by_who").alias("exact"))
    got = E.approx_distinct_visitors_per_page(log)
    rows = exact.join(got, "what_page", "full").collect()
    assert all(r["exact"] is not None and r["approx_visitors"] is not None for r in rows)
    _check_relative(rows, "exact", "approx_visitors")


def test_total_distinct(log):
    got = E.approx_total_distinct(log).collect()[0]
    pages = log.where("what_page is not null")
    exact = {
        "approx_visitors": log.select("by_who").distinct().count(),
        "approx_pages": pages.select("what_page").distinct().count(),
        "approx_pairs": pages.select("by_who", "what_page").distinct().count(),
    }
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.03 * v, (k, got[k], v)


def test_age_quantiles(log):
    got = {r["what_page"]: r for r in E.approx_access_age_quantiles(log).collect()}
    rows = (
        log.where("what_page is not null and access_time is not null")
        .dropDuplicates(["access_id"])
        .groupBy("what_page")
        .agg(F.sort_array(F.collect_list("access_time")).alias("ages"))
        .collect()
    )
    assert set(got) == {r["what_page"] for r in rows}
    for r in rows:
        ages, g = r["ages"], got[r["what_page"]]
        n = len(ages)
        assert g["n_accesses"] == n
        for p, v in ((0.5, g["p50_minutes"]), (0.9, g["p90_minutes"])):
            assert v in ages
            lo = ages.index(v) + 1
            hi = n - ages[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r["what_page"], p, v)


def test_heavy_hitters(log):
    pages = log.where("what_page is not null")
    n = pages.count()
    exact = {r["what_page"]: r["count"] for r in pages.groupBy("what_page").count().collect()}
    got = {r["what_page"]: r["approx_accesses"] for r in E.approx_heavy_hitter_pages(log).collect()}
    for page, c in exact.items():
        if c >= 0.001 * n:
            assert page in got
        if c < 0.0005 * n:
            assert page not in got
    for page, a in got.items():
        assert abs(a - exact[page]) <= 0.0005 * n


def test_sample_by_type(log):
    s1 = E.sample_accesses_by_type(log, 0.05, seed=7)
    s2 = E.sample_accesses_by_type(log.repartition(3), 0.05, seed=7)
    a = sorted(tuple(r) for r in s1.collect())
    assert a == sorted(tuple(r) for r in s2.collect())
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids))
    strata = log.dropDuplicates(["access_id"]).groupBy(F.lower(F.trim("access_type")).alias("t")).count().collect()
    kept = {r["t"]: r["count"] for r in s1.groupBy(F.lower(F.trim("access_type")).alias("t")).count().collect()}
    for r in strata:
        n = r["count"]
        assert abs(kept.get(r["t"], 0) - n * 0.05) <= 4 * math.sqrt(n * 0.05) + 1
    # Rows are unchanged input rows.
    assert s1.subtract(log).count() == 0
