"""Session settings and shared-folder helpers.

Jobs that cut lineage or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``. A local session without that
setting gets a fresh private folder; a cluster session without it is an error,
because a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings every job relies on: adaptive execution re-plans joins and
# splits skewed partitions (one page takes about a tenth of all accesses).
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # After a shuffle, a sort-merge join whose build-side partitions are all
    # below this size runs as a hash join instead (no sort of either side);
    # the size is checked at runtime, so large partitions keep the spilling
    # sort-merge join.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the library's plans assume."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on local sessions when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="socialframe-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str = "state"):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage like a checkpoint, but computes the input once (an
    eager ``checkpoint()`` of an uncached frame computes it twice) and keeps
    it columnar and compressed. Returns the re-read frame and its path.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run (intermediate state)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class RunState:
    """Intermediate tables of one run; ``release`` deletes those no longer needed."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.purpose = purpose
        self.paths: list[str] = []

    def keep(self, df):
        out, path = materialize(df, self.purpose)
        self.paths.append(path)
        return out

    def release_all_but(self, last: int) -> None:
        """Delete all but the ``last`` newest tables written by this run."""
        while len(self.paths) > last:
            remove_own_folder(self.spark, self.paths.pop(0))
