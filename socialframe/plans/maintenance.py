"""Maintained tables: merged counts, merged summaries and log compaction.

* ``merge_friend_counts`` adds one batch of friendship records to a table
  of degrees keyed by member id.
* ``merge_access_summary`` adds one batch of the log to per-visitor totals
  and distinct pages. Distinct counts are not additive, so the table keeps
  what was counted: access ids, which are dense, as bitmaps, and a visitor's
  pages, which are few among many, as rows. A batch counts only what is new.
* ``compact_access_log`` rewrites the log without redelivered copies into a
  table partitioned by event date, adding only access ids it lacks.

Merges go through ``sources.versioned``: each is committed atomically and
records its batch id, so replaying a merged batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.functions import event_date
from socialframe.operators.accesses import distinct_accesses
from socialframe.operators.relational import degree
from socialframe.schemas import ACCESS_LOG_SCHEMA
from socialframe.session import RunState, materialize, remove_own_folder, scratch_dir
from socialframe.sources.versioned import VersionedTable, sum_merge
from socialframe.tables import load_table

COUNTS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("n_friends", T.LongType())])
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("by_who", T.LongType()),
        T.StructField("total_accesses", T.LongType()),
        T.StructField("distinct_pages", T.LongType()),
    ]
)
COUNTED_IDS_SCHEMA = T.StructType(
    [
        T.StructField("id_range", T.LongType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("bits", T.BinaryType()),
    ]
)
COUNTED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("by_who", T.LongType()),
        T.StructField("what_page", T.LongType()),
    ]
)
# A bitmap holds 32,768 ids; 1,024 bitmaps in a row make one id range, the unit
# by which a merge chooses what it reads.
BITMAPS_PER_RANGE = 1024
IDS_PER_TASK = 500_000
COMPACTED_SCHEMA = T.StructType(ACCESS_LOG_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


# ------------------------------------------------------- friend-count table


def merge_friend_counts(spark: SparkSession, root: str, batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch of friendship records into the degree table at ``root``.

    Returns False (and changes nothing) when ``batch_id`` was merged before.
    """
    table = VersionedTable(spark, root)
    if batch_id in table.merged_batches():
        return False
    current = table.read("counts", COUNTS_SCHEMA)
    merged = sum_merge(current, degree(batch), "id", ["n_friends"])
    table.commit({"counts": merged}, batch_id)
    return True


def read_friend_counts(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, root).read("counts", COUNTS_SCHEMA)


def rel_id_batches(friendships: DataFrame, n_batches: int) -> list[tuple[str, DataFrame]]:
    """Split friendships into consecutive ``rel_id`` ranges of about equal size.

    The boundaries come from an approximate quantile sketch of ``rel_id``
    (a handful of numbers), so the split needs no sort of the table.
    """
    probs = [i / n_batches for i in range(1, n_batches)]
    cuts = sorted(set(friendships.approxQuantile("rel_id", probs, 0.001))) if probs else []
    bounds = [None] + cuts + [None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("rel_id") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("rel_id") <= F.lit(hi))
        out.append((f"rel_id:{lo}:{hi}", friendships.where(cond)))
    return out


# ---------------------------------------------------- access summary table


def _bit_is_set(bits: Column, position: Column) -> Column:
    """Whether the bit at ``position`` is set in a bitmap; false for a null bitmap."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def _new_ids(ids: DataFrame, table: VersionedTable) -> DataFrame:
    """Distinct rows of ``ids`` whose access id has no bit in the table yet.

    The ids of a bitmap are brought together first, so each bitmap is built in
    one piece and not once in every task; a task gets about ``IDS_PER_TASK``.
    Access ids rise with time, so a batch falls into few id ranges. Only their
    numbers reach the driver, one for 33 million ids, and as a pushed filter
    they spare the scan all other bitmaps.
    """
    ids = ids.withColumn("bucket", F.bitmap_bucket_number("access_id")).withColumn(
        "id_range", F.floor(F.col("bucket") / BITMAPS_PER_RANGE)
    )
    ranges = ids.groupBy("id_range").agg(F.count(F.lit(1))).collect()
    touched = [r[0] for r in ranges]
    ids = ids.repartition(1 + sum(r[1] for r in ranges) // IDS_PER_TASK, "bucket").distinct()
    counted = (
        table.read_all("counted_ids", COUNTED_IDS_SCHEMA)
        .where(F.col("id_range").isin(touched))
        .groupBy("bucket")
        .agg(F.bitmap_or_agg("bits").alias("bits"))
    )
    position = F.bitmap_bit_position("access_id")
    return ids.join(counted, "bucket", "left").where(~_bit_is_set(F.col("bits"), position)).drop("bits")


def _new_pages(rows: DataFrame, table: VersionedTable) -> DataFrame:
    """Distinct visitors and pages of a batch that the table doesn't have yet."""
    counted = table.read_all("counted_pages", COUNTED_PAGES_SCHEMA)
    pairs = rows.where(F.col("what_page").isNotNull()).select("by_who", "what_page").distinct()
    same = F.col("p.by_who").eqNullSafe(F.col("c.by_who")) & (F.col("p.what_page") == F.col("c.what_page"))
    return pairs.alias("p").join(counted.alias("c"), same, "left_anti")


def merge_access_summary(spark: SparkSession, root: str, batch: DataFrame, batch_id: str | list[str]) -> bool:
    """Merge one batch of the access log into the per-visitor summary at ``root``.

    Only ids and pages that weren't counted before are stored. Returns False
    (and changes nothing) when ``batch_id`` was merged before.
    """
    table = VersionedTable(spark, root)
    if isinstance(batch_id, str) and batch_id in table.merged_batches():
        return False
    run = RunState(spark, "access_summary_merge")
    new_ids = run.keep(_new_ids(batch.select("access_id", "by_who"), table))
    new_pages = run.keep(_new_pages(batch, table))
    delta = (
        new_ids.groupBy("by_who").agg(F.count(F.lit(1)).alias("total_accesses"))
        .join(new_pages.groupBy("by_who").agg(F.count(F.lit(1)).alias("distinct_pages")), "by_who", "full")
    )
    current = table.read("summary", SUMMARY_SCHEMA)
    id_bits = new_ids.groupBy("id_range", "bucket").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("access_id")).alias("bits")
    )
    table.commit(
        {
            "summary": sum_merge(current, delta, "by_who", ["total_accesses", "distinct_pages"]),
            "counted_ids": id_bits.sortWithinPartitions("id_range"),
            "counted_pages": new_pages,
        },
        batch_id,
    )
    run.release_all_but(0)
    return True


def read_access_summary(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, root).read("summary", SUMMARY_SCHEMA)


def merge_access_dates(spark: SparkSession, root: str, access_log: DataFrame) -> list[str]:
    """Merge every calendar date of ``received_at`` that isn't merged yet, in one pass.

    Each date is recorded as a batch of its own, so replaying any of them adds
    nothing. Returns the dates merged now; only dates reach the driver.
    """
    date = F.coalesce(F.to_date("received_at").cast("string"), F.lit("none"))
    merged = VersionedTable(spark, root).merged_batches()
    dates = sorted({r[0] for r in access_log.select(date).distinct().collect()} - merged)
    if dates:
        merge_access_summary(spark, root, access_log.where(date.isin(dates)), dates)
    return dates


# ------------------------------------------------------------- compaction


def compact_access_log(spark: SparkSession, access_log: DataFrame, target: str) -> DataFrame:
    """Add the log's access ids missing from ``target``, partitioned by event date.

    Copies collapse to one row per ``access_id``; rows already in the target
    are skipped, so reruns and overlapping inputs add nothing. Copies share
    their event date, so only the target's partitions of the log's own dates
    are read; just these dates reach the driver. The new rows are stored once
    and then range-partitioned on (event date, access id), which gives every
    date several files of similar size however uneven the dates are.
    Appends go through Spark's output committer, so a failed run leaves no
    visible rows. Returns the target's contents.
    """
    dated = access_log.withColumn("event_date", event_date())
    dates = [r[0] for r in dated.select("event_date").distinct().collect()]
    in_dates = F.col("event_date").isin([d for d in dates if d is not None])
    if None in dates:
        in_dates = in_dates | F.col("event_date").isNull()
    existing = read_compacted(spark, target).where(in_dates)
    fresh, path = materialize(
        distinct_accesses(dated)
        .join(existing.select("access_id"), "access_id", "left_anti")
        .select(*COMPACTED_SCHEMA.fieldNames()),
        "new_accesses",
    )
    (
        fresh.repartitionByRange("event_date", "access_id")
        .write.mode("append")
        .partitionBy("event_date")
        .parquet(target)
    )
    remove_own_folder(spark, path)
    return read_compacted(spark, target)


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], COMPACTED_SCHEMA)
    return spark.read.schema(COMPACTED_SCHEMA).option("basePath", target).parquet(target)


# ------------------------------------------------- entry points over a folder


def friend_count_upsert(spark, folder, n_batches=4):
    """Degrees merged batch by batch (one batch replayed), then read back."""
    root = scratch_dir(spark, "friend_counts_table")
    batches = rel_id_batches(load_table(spark, folder, "friendships"), n_batches)
    for batch_id, batch in batches:
        merge_friend_counts(spark, root, batch, batch_id)
    merge_friend_counts(spark, root, batches[0][1], batches[0][0])
    return read_friend_counts(spark, root)


def access_summary_upsert(spark, folder):
    """Per-visitor totals by received date, merged twice to show replays add nothing."""
    root = scratch_dir(spark, "access_summary_table")
    log = load_table(spark, folder, "access_log")
    merge_access_dates(spark, root, log)
    merge_access_dates(spark, root, log)
    return read_access_summary(spark, root)


def access_log_compaction(spark, folder):
    """The log compacted by event date, run twice to show reruns add nothing."""
    target = scratch_dir(spark, "access_log_compacted")
    log = load_table(spark, folder, "access_log")
    compact_access_log(spark, log, target)
    return compact_access_log(spark, log, target)


# ---------------------------------------------- the same results in SQL (DuckDB)

FRIEND_COUNT_TABLE_SQL = """
SELECT id, count(*) AS n_friends FROM (
  SELECT person_a AS id FROM friendships UNION ALL SELECT person_b FROM friendships)
GROUP BY id
"""

ACCESS_SUMMARY_TABLE_SQL = """
SELECT by_who, count(DISTINCT access_id) AS total_accesses, count(DISTINCT what_page) AS distinct_pages
FROM access_log GROUP BY by_who
"""

COMPACTED_ACCESS_LOG_SQL = """
SELECT DISTINCT *, CAST(TIMESTAMP '2027-01-01 00:00:00' - to_minutes(access_time) AS DATE) AS event_date
FROM access_log
"""
