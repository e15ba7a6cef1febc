"""Versioned table folders with a commit marker, for merge-style maintenance.

Plain Parquet has no MERGE, so a maintained table is a root folder of
numbered versions ``v=000001, v=000002, ...``. A merge writes its outputs
into the next unused version folder and commits by creating a ``_COMMITTED``
marker last; readers only see the newest committed version. A job that dies
mid-merge leaves an uncommitted folder that is never read (the next merge
takes a higher number), so a merge is all-or-nothing without deleting
anything. Each version also records which batches have been merged, so a
replayed batch is recognised and skipped.

Folder listing goes through Hadoop's FileSystem API, so roots may be on any
file system the cluster mounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_MARKER = "_COMMITTED"
_BATCHES = "batches"
_BATCHES_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType())])


class VersionedTable:
    """A root folder of committed versions, each holding named Parquet parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version_numbers(self, committed_only: bool) -> list[int]:
        root = self._Path(self.root)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("v="):
                continue
            n = int(name[2:])
            if committed_only and not self._fs.exists(self._Path(f"{self.root}/{name}/{COMMIT_MARKER}")):
                continue
            out.append(n)
        return sorted(out)

    def committed(self) -> list[int]:
        """Numbers of all committed versions, oldest first."""
        return self._version_numbers(committed_only=True)

    def latest(self) -> int | None:
        """The newest committed version, or None for an empty table."""
        done = self.committed()
        return done[-1] if done else None

    def path(self, version: int, part: str) -> str:
        return f"{self.root}/v={version:06d}/{part}"

    def read(self, part: str, schema: T.StructType, version: int | None = None) -> DataFrame:
        """One part of the newest (or a given) committed version; empty if none."""
        v = self.latest() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(v, part))

    def has_part(self, version: int, part: str) -> bool:
        return self._fs.exists(self._Path(self.path(version, part)))

    def read_all(self, part: str, schema: T.StructType, after: int = 0) -> DataFrame:
        """The union of one part over committed versions newer than ``after``."""
        paths = [self.path(v, part) for v in self.committed() if v > after and self.has_part(v, part)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def merged_batches(self) -> set[str]:
        """Ids of the batches merged so far (one small row per batch)."""
        return {r[0] for r in self.read(_BATCHES, _BATCHES_SCHEMA).collect()}

    def commit(self, parts: dict[str, DataFrame], batch_id: str | list[str], keep_history: bool = True) -> int:
        """Write ``parts`` as a new version that also records ``batch_id`` (or several).

        With ``keep_history`` off only this batch id is recorded, for callers
        whose batches arrive in order and need only the newest one.
        """
        taken = self._version_numbers(committed_only=False)
        v = (taken[-1] if taken else 0) + 1
        ids = [batch_id] if isinstance(batch_id, str) else list(batch_id)
        merged = sorted(self.merged_batches().union(ids)) if keep_history else ids
        for name, df in parts.items():
            df.write.mode("errorifexists").parquet(self.path(v, name))
        self.spark.createDataFrame([(b,) for b in merged], _BATCHES_SCHEMA).coalesce(1).write.mode(
            "errorifexists"
        ).parquet(self.path(v, _BATCHES))
        self._fs.create(self._Path(f"{self.root}/v={v:06d}/{COMMIT_MARKER}")).close()
        return v


def sum_merge(current: DataFrame, delta: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Full outer merge adding ``delta``'s columns to ``current``'s by ``key``."""
    joined = current.alias("c").join(delta.alias("d"), key, "full")
    return joined.select(
        key,
        *[
            (F.coalesce(F.col(f"c.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).cast("bigint").alias(c)
            for c in columns
        ],
    )
