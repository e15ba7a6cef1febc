"""Merged tables equal their one-shot SQL results for any batch split and replay."""

import os

import pytest
from pyspark.sql import functions as F

from socialframe.plans import maintenance as M
from socialframe.tables import load_table
from tests.conftest import assert_same_rows, data_root, duckdb_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("n_batches", [1, 3])
def test_friend_count_upsert(spark, folder, n_batches, tmp_path):
    root = str(tmp_path / "counts")
    fr = load_table(spark, folder, "friendships")
    batches = M.rel_id_batches(fr, n_batches)
    for bid, b in batches:
        assert M.merge_friend_counts(spark, root, b, bid)
    assert not M.merge_friend_counts(spark, root, batches[-1][1], batches[-1][0])
    assert_same_rows(M.read_friend_counts(spark, root), duckdb_rows(folder, M.FRIEND_COUNT_TABLE_SQL))


def test_access_summary_upsert(spark, folder, tmp_path):
    root = str(tmp_path / "summary")
    log = load_table(spark, folder, "access_log")
    odd_days = F.dayofmonth("received_at") % 2 == 1
    first = M.merge_access_dates(spark, root, log.where(odd_days))
    second = M.merge_access_dates(spark, root, log)
    assert first and second and not set(first) & set(second)
    assert M.merge_access_dates(spark, root, log) == []
    assert_same_rows(M.read_access_summary(spark, root), duckdb_rows(folder, M.ACCESS_SUMMARY_TABLE_SQL))


def test_access_summary_copy_in_later_batch(spark, tmp_path):
    # Made-up log: access 1 is redelivered in a second batch.
    rows = [(1, 5, 7, "x", 10, None), (2, 5, 7, "x", 11, None), (3, 5, None, "x", 12, None)]
    df = spark.createDataFrame(rows, "access_id long, by_who long, what_page long, access_type string, access_time long, received_at timestamp_ntz")
    root = str(tmp_path / "s")
    M.merge_access_summary(spark, root, df.where("access_id = 1"), "a")
    M.merge_access_summary(spark, root, df, "b")
    assert [tuple(r) for r in M.read_access_summary(spark, root).collect()] == [(5, 3, 1)]


def test_access_summary_of_ids_in_far_buckets(spark, tmp_path):
    # Made-up log: ids at the edges of bitmaps, below zero and far apart, in three overlapping batches.
    ids = [-40000, -1, 0, 1, 32767, 32768, 32769, 65536, 65537, 10**9, 10**12]
    rows = [(a, a % 3, p) for a in ids for p in (ids[a % 7],)] + [(7, 1, None)]
    df = spark.createDataFrame(rows, "access_id long, by_who long, what_page long")
    root = str(tmp_path / "far")
    for name, part in (("low", "access_id < 32768"), ("odd", "access_id % 2 = 1"), ("all", "true")):
        assert M.merge_access_summary(spark, root, df.where(part), name)
    want = [(v, sum(r[1] == v for r in rows), len({r[2] for r in rows if r[1] == v} - {None})) for v in (0, 1, 2)]
    assert_same_rows(M.read_access_summary(spark, root), want)
    # All bits are set, so nothing was left to store by a fourth batch.
    M.merge_access_summary(spark, root, df, "again")
    table = M.VersionedTable(spark, root)
    assert table.read("counted_ids", M.COUNTED_IDS_SCHEMA).count() == 0
    assert table.read("counted_pages", M.COUNTED_PAGES_SCHEMA).count() == 0


def test_counted_pages_take_a_row_each(spark, tmp_path):
    # Made-up log: pages so far apart that each would take a bitmap of its own.
    rows = [(i, i % 50, (i % 7) * 10**9, "x", 10, None) for i in range(700)]
    root = str(tmp_path / "pages")
    M.merge_access_summary(spark, root, spark.createDataFrame(rows, M.ACCESS_LOG_SCHEMA), "a")
    stored = spark.read.parquet(M.VersionedTable(spark, root).path(1, "counted_pages"))
    assert_same_rows(stored.select("by_who", "what_page"), {(r[1], r[2]) for r in rows})
    assert all(kind == "bigint" for _, kind in stored.dtypes)


def test_compaction_reads_only_the_dates_of_its_input(spark, tmp_path):
    # Made-up log over three event dates and one access without a time.
    rows = [(1, 5, 7, "x", 10, None), (2, 5, 7, "x", 3000, None), (3, 5, 7, "x", None, None), (4, 6, 7, "x", 6000, None)]
    log = spark.createDataFrame(rows, M.ACCESS_LOG_SCHEMA)
    target = str(tmp_path / "dates")
    M.compact_access_log(spark, log.where("access_id < 3"), target)
    out = M.compact_access_log(spark, log.where("access_id > 1").union(log.where("access_id = 3")), target)
    assert sorted(r["access_id"] for r in out.collect()) == [1, 2, 3, 4]


def test_compaction_rerun(spark, folder, tmp_path):
    target = str(tmp_path / "compacted")
    log = load_table(spark, folder, "access_log")
    M.compact_access_log(spark, log.where(F.col("access_id") % 2 == 0), target)
    out = M.compact_access_log(spark, log, target)
    out = M.compact_access_log(spark, log, target)
    assert_same_rows(out, duckdb_rows(folder, M.COMPACTED_ACCESS_LOG_SQL))


def test_uncommitted_version_is_ignored(spark, tmp_path):
    from socialframe.sources.versioned import VersionedTable

    root = str(tmp_path / "t")
    t = VersionedTable(spark, root)
    t.commit({"counts": spark.createDataFrame([(1, 2)], M.COUNTS_SCHEMA)}, "a")
    # A merge that died before its commit marker.
    spark.createDataFrame([(1, 99)], M.COUNTS_SCHEMA).write.parquet(t.path(2, "counts"))
    assert [tuple(r) for r in M.read_friend_counts(spark, root).collect()] == [(1, 2)]
    t.commit({"counts": spark.createDataFrame([(1, 5)], M.COUNTS_SCHEMA)}, "b")
    assert t.latest() == 3
    assert [tuple(r) for r in M.read_friend_counts(spark, root).collect()] == [(1, 5)]
