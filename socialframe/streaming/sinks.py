"""An exactly-once keyed sink for streaming aggregates in update mode.

Each micro-batch's updated rows are committed as a new version of a
``VersionedTable`` that records the batch id. Spark replays only the last
micro-batch that may not have finished, so the newest committed id is all
the sink keeps: a batch at or below it is skipped. The table is
append-only: reading it takes, for every key, the row of the newest batch
that updated it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from socialframe.sources.versioned import VersionedTable


class KeyedUpsertSink:
    """``foreachBatch`` target keeping the latest row per key."""

    def __init__(self, root: str, keys: list[str]):
        self.root = root
        self.keys = keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = VersionedTable(spark, self.root)
        done = [int(t.split(":")[1]) for t in table.merged_batches() if t.startswith("micro-batch:")]
        if done and batch_id <= max(done):
            return
        table.commit(
            {"updates": batch.withColumn("__batch", F.lit(batch_id).cast("bigint"))},
            f"micro-batch:{batch_id}",
            keep_history=False,
        )

    def _rows(self, spark: SparkSession, full: T.StructType) -> DataFrame:
        """The newest snapshot (if any) plus the updates committed after it."""
        table = VersionedTable(spark, self.root)
        snaps = [v for v in table.committed() if table.has_part(v, "snapshot")]
        base = snaps[-1] if snaps else 0
        rows = table.read_all("updates", full, after=base)
        if snaps:
            rows = table.read("snapshot", full, version=base).unionByName(rows)
        return rows

    def _latest(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        """One row per key: the values of its highest batch (one hash aggregate)."""
        values = [c for c in columns if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("__batch")).alias("__row"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"__row.{c}").alias(c) for c in columns])

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The current rows: the newest update of every key."""
        full = T.StructType(schema.fields + [T.StructField("__batch", T.LongType())])
        return self._latest(self._rows(spark, full), schema.fieldNames())

    def compact(self, spark: SparkSession, schema: T.StructType) -> None:
        """Fold all updates into one snapshot version that later reads start from."""
        full = T.StructType(schema.fields + [T.StructField("__batch", T.LongType())])
        table = VersionedTable(spark, self.root)
        folded = self._latest(self._rows(spark, full), full.fieldNames())
        tags = sorted(table.merged_batches())
        table.commit({"snapshot": folded}, tags[-1] if tags else "snapshot", keep_history=False)
