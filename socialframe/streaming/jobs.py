"""Streaming jobs over the access log.

Each ``start_*`` function takes a streaming DataFrame of the log, wires the
computation and returns the started ``StreamingQuery``; ``read_*`` returns a
job's current result as a batch DataFrame. ``trigger`` is passed to
``writeStream.trigger`` (for example ``{"availableNow": True}`` to process
what has arrived and stop, or ``{"processingTime": "1 minute"}``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.functions import event_time, normalise_label
from socialframe.operators.relational import top_k_per_group
from socialframe.schemas import ACCESS_LOG_SCHEMA
from socialframe.streaming.sinks import KeyedUpsertSink

# Rows arriving later than this after their event time may be dropped by
# event-time windows.
LATENESS_LIMIT = "10 days"


def access_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The access log arriving as Parquet files in ``landing``."""
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _with_event_time(df: DataFrame) -> DataFrame:
    """Adds ``event_at`` (no time zone) and ``__event_ts`` for watermarks.

    ``__event_ts`` is the event time capped at arrival, as a time-zone-aware
    timestamp. One record with a clock far ahead would otherwise push the
    watermark past records still to come and make them look late.
    """
    capped = F.least(F.col("event_at"), F.col("received_at"))
    return (
        df.where(F.col("access_time").isNotNull())
        .withColumn("event_at", event_time())
        .withColumn("__event_ts", F.coalesce(capped, F.col("event_at")).cast("timestamp"))
    )


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**trigger) if trigger else w


# ------------------------------------------------------------ ingestion


INGESTED_SCHEMA = T.StructType([*ACCESS_LOG_SCHEMA.fields, T.StructField("received_month", T.StringType())])


def start_ingest(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Append each access once to the Parquet table at ``table``.

    The table is partitioned by the month of arrival. Copies of an access share
    ``received_at``, so each micro-batch is compared with the ids of its own
    months only. This holds however late or out of order copies come, and makes
    a repeated micro-batch add nothing.
    """

    def append(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        dated = F.coalesce(F.date_format("received_at", "yyyy-MM"), F.lit("none"))
        rows = batch.dropDuplicates(["access_id"]).withColumn("received_month", dated)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            months = [r[0] for r in batch.select(dated).distinct().collect()]
            known = spark.read.schema(INGESTED_SCHEMA).parquet(table).where(F.col("received_month").isin(months))
            rows = rows.join(known.select("access_id"), "access_id", "left_anti")
        rows.select(INGESTED_SCHEMA.fieldNames()).repartition("received_month").write.mode("append").partitionBy(
            "received_month"
        ).parquet(table)

    return _writer(stream, checkpoint, trigger, "append").foreachBatch(append).start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(table).select(ACCESS_LOG_SCHEMA.fieldNames())


def ingested_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table that ``start_ingest`` maintains as a stream, each access once."""
    reader = spark.readStream.schema(INGESTED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table).select(ACCESS_LOG_SCHEMA.fieldNames())


# ---------------------------------------------------- keyed aggregates


def _start_upsert(agg: DataFrame, sink_root: str, keys: list[str], checkpoint: str, trigger):
    sink = KeyedUpsertSink(sink_root, keys)
    return _writer(agg, checkpoint, trigger, "update").foreachBatch(sink).start()


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("what_page", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("n_accesses", T.LongType()),
    ]
)


def start_page_counts_hourly(stream: DataFrame, sink_root: str, checkpoint: str, trigger=None,
                             lateness: str = LATENESS_LIMIT):
    """Distinct accesses per page and event hour; window state is kept ``lateness`` long."""
    # One watermark, on event time: copies share their event time, so the
    # dedup state and the window state are both dropped ``lateness`` after
    # the event.
    rows = _with_event_time(stream.where(F.col("what_page").isNotNull()))
    # State is grouped by the hour of the capped time, which evicts it; the
    # true event hour is a key of its own and is what the result reports.
    agg = (
        rows.withWatermark("__event_ts", lateness)
        .dropDuplicates(["access_id", "__event_ts"])
        .groupBy(
            "what_page",
            F.window("__event_ts", "1 hour").alias("w"),
            F.date_trunc("hour", F.col("event_at")).alias("window_start"),
        )
        .agg(F.count(F.lit(1)).alias("n_accesses"))
        .select("what_page", "window_start", F.col("w.start").alias("state_hour"), "n_accesses")
    )
    return _start_upsert(agg, sink_root, ["what_page", "window_start", "state_hour"], checkpoint, trigger)


def read_page_counts_hourly(spark: SparkSession, sink_root: str) -> DataFrame:
    """Hourly page counts: the state hours of an event hour are added up."""
    schema = T.StructType(
        HOURLY_SCHEMA.fields[:2] + [T.StructField("state_hour", T.TimestampType()), HOURLY_SCHEMA.fields[2]]
    )
    parts = KeyedUpsertSink(sink_root, ["what_page", "window_start", "state_hour"]).read(spark, schema)
    return parts.groupBy("what_page", "window_start").agg(F.sum("n_accesses").cast("bigint").alias("n_accesses"))


LAST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("by_who", T.LongType()),
        T.StructField("last_seen_at", T.TimestampNTZType()),
        T.StructField("n_accesses", T.LongType()),
    ]
)


def start_visitor_last_seen(stream: DataFrame, sink_root: str, checkpoint: str, trigger=None):
    """Latest event time and access count per visitor; ``stream`` has each access once."""
    rows = _with_event_time(stream)
    agg = rows.groupBy("by_who").agg(F.max("event_at").alias("last_seen_at"), F.count(F.lit(1)).alias("n_accesses"))
    return _start_upsert(agg, sink_root, ["by_who"], checkpoint, trigger)


LATE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("max_delay_seconds", T.LongType()),
    ]
)


def start_late_arrivals(stream: DataFrame, sink_root: str, checkpoint: str, trigger=None,
                        late_seconds: int = 3600):
    """Per event date, accesses delivered more than ``late_seconds`` late and the worst delay.

    ``stream`` has each access once. Delays are compared in microseconds and
    cut to whole seconds only in the result.
    """
    rows = _with_event_time(stream)
    delay = F.timestamp_diff("MICROSECOND", F.col("event_at"), F.col("received_at"))
    agg = (
        rows.withColumn("delay", delay)
        .where(F.col("delay") > late_seconds * 1_000_000)
        .groupBy(F.to_date("event_at").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_late"), F.floor(F.max("delay") / 1_000_000).cast("bigint").alias("max_delay_seconds"))
    )
    return _start_upsert(agg, sink_root, ["event_date"], checkpoint, trigger)


TYPE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("access_type", T.StringType()), T.StructField("n_accesses", T.LongType())]
)


def start_access_type_counts(stream: DataFrame, sink_root: str, checkpoint: str, trigger=None):
    """Running counts per normalised access type; ``stream`` has each access once."""
    agg = stream.groupBy(normalise_label("access_type").alias("access_type")).agg(
        F.count(F.lit(1)).alias("n_accesses")
    )
    return _start_upsert(agg, sink_root, ["access_type"], checkpoint, trigger)


DAILY_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("what_page", T.LongType()),
        T.StructField("n_accesses", T.LongType()),
    ]
)


def start_daily_page_counts(stream: DataFrame, sink_root: str, checkpoint: str, trigger=None):
    """Accesses per (event date, page) for the daily top pages; ``stream`` has each access once."""
    rows = _with_event_time(stream.where(F.col("what_page").isNotNull()))
    agg = rows.groupBy(F.to_date("event_at").alias("event_date"), "what_page").agg(
        F.count(F.lit(1)).alias("n_accesses")
    )
    return _start_upsert(agg, sink_root, ["event_date", "what_page"], checkpoint, trigger)


def read_daily_top_pages(spark: SparkSession, sink_root: str, k: int = 3) -> DataFrame:
    """The k most accessed pages per event date from the daily page counts."""
    counts = KeyedUpsertSink(sink_root, ["event_date", "what_page"]).read(spark, DAILY_PAGE_SCHEMA)
    ranked = top_k_per_group(counts, "event_date", "n_accesses", k, "what_page")
    return ranked.select("event_date", F.col("rank").cast("int").alias("rank"), "what_page", "n_accesses")


def read_upserts(spark: SparkSession, sink_root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    return KeyedUpsertSink(sink_root, keys).read(spark, schema)


# ------------------------------------------ closed windows with a watermark


WINDOWED_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("what_page", T.LongType()),
        T.StructField("n_accesses", T.LongType()),
    ]
)


def start_windowed_counts(stream: DataFrame, table: str, checkpoint: str, trigger=None,
                          seconds: int = 300, watermark: str = "1 hour"):
    """Page counts per event-time window, appended once each window has closed.

    Rows more than ``watermark`` behind the latest event time are dropped;
    a window is written when the watermark passes its end, so the newest
    windows stay open until later events arrive. Windows are those of the true
    event time; a record whose clock runs ahead is written when its arrival
    time is passed. ``read_windowed_counts`` adds such parts up.
    """
    rows = _with_event_time(stream.where(F.col("what_page").isNotNull()))
    agg = (
        rows.withWatermark("__event_ts", watermark)
        .dropDuplicates(["access_id", "__event_ts"])
        .withColumn("__seconds", F.unix_seconds(F.col("event_at").cast("timestamp")))
        .withColumn("__start", F.col("__seconds") - F.pmod("__seconds", F.lit(seconds)))
        .groupBy(F.window("__event_ts", f"{seconds} seconds").alias("w"), "__start", "what_page")
        .agg(F.count(F.lit(1)).alias("n_accesses"))
        .select(
            F.timestamp_seconds("__start").cast("timestamp_ntz").alias("window_start"),
            F.timestamp_seconds(F.col("__start") + seconds).cast("timestamp_ntz").alias("window_end"),
            "what_page",
            "n_accesses",
        )
    )
    return _writer(agg, checkpoint, trigger, "append").format("parquet").start(table)


def read_windowed_counts(spark: SparkSession, table: str) -> DataFrame:
    """One row per closed window and page."""
    parts = spark.read.schema(WINDOWED_SCHEMA).parquet(table)
    total = F.sum("n_accesses").cast("bigint").alias("n_accesses")
    return parts.groupBy("window_start", "window_end", "what_page").agg(total)


# --------------------------------------------------- inactivity alerts


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("by_who", T.LongType()),
        T.StructField("last_seen_at", T.TimestampNTZType()),
        T.StructField("alert_at", T.TimestampNTZType()),
    ]
)
IDLE = "2160 hours"


def start_inactivity_alerts(stream: DataFrame, profiles: DataFrame, table: str, checkpoint: str,
                            trigger=None, lateness: str = LATENESS_LIMIT, idle: str = IDLE):
    """Alert when a member has no access for 90 days of event time.

    A member's accesses form a session that an ``idle`` gap ends. It is written
    once the watermark has passed the gap, so accesses up to ``lateness`` late still
    fill it, and the answer does not depend on how the log is cut into
    micro-batches. The state holds one row per open session. An access counts
    at its arrival if its clock runs ahead of that.
    """
    rows = _with_event_time(stream).select("by_who", "__event_ts").withWatermark("__event_ts", lateness)
    silent = rows.groupBy("by_who", F.session_window("__event_ts", idle).alias("active")).agg(F.max("__event_ts").alias("last_seen_at"))
    alerts = silent.select(
        "by_who", F.col("last_seen_at").cast("timestamp_ntz").alias("last_seen_at"), F.col("active.end").cast("timestamp_ntz").alias("alert_at")
    )
    named = alerts.join(profiles.select(F.col("id").alias("by_who"), "name"), "by_who", "left")
    return _writer(named, checkpoint, trigger, "append").format("parquet").start(table)


# ----------------------------------------------- friendship count table


FRIEND_COUNTS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("n_friends", T.LongType())])


def start_friend_counts(stream: DataFrame, sink_root: str, checkpoint: str, trigger=None):
    """Friendship ends per member, each ``rel_id`` once however often it is delivered.

    Known record ids and counts are state of the query, saved with its
    progress: a batch that runs again after a stop starts from the same state and
    commits the same version of the count table. A copy may come at any time,
    so ids are never dropped; on a large table set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB store, which
    keeps them on disk. A member with very many records is counted in parts
    before the shuffle.
    """
    once = stream.select("rel_id", "person_a", "person_b").dropDuplicates(["rel_id"])
    counts = once.select(F.explode(F.array("person_a", "person_b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_friends"))
    return _start_upsert(counts, sink_root, ["id"], checkpoint, trigger)
