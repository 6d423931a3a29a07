"""Session settings the jobs rely on, and the shared scratch area.

Jobs that write intermediate results (stream checkpoints, landed folders,
cut lineage) put them under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``.  That folder must be visible to every executor and
survive executor loss, so nothing here falls back to a machine-local
temporary folder: a session without the setting is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session: ``spark.checkpoint.dir``, or
    the folder given to ``SparkContext.setCheckpointDir``."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by "
            "all executors before running jobs that write intermediate data"
        )
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    Nothing is created here; writers create the folder.  Each call names a new
    folder, so concurrent and repeated runs never share or clobber output.
    """
    return f"{checkpoint_root(spark)}/roadpulse/{purpose}-{uuid.uuid4().hex}"


# Settings recommended for the jobs; callers apply them when building a session.
RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Days and hours are wall-clock; a fixed zone keeps arrival dates in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Results must not depend on ANSI-off silent overflow.
    "spark.sql.ansi.enabled": "true",
    # Continuously updated means keep one state row per key for good; RocksDB
    # holds that state off the JVM heap, and changelog checkpointing uploads
    # only what a micro-batch changed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
