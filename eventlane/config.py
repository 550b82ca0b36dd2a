"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry; all are standard Spark options that
# can be changed on a running session.  Adaptive execution sizes shuffle
# partitions from runtime statistics (about 256 MB each), splits skewed join
# partitions and turns joins with a small measured side into broadcasts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set each recommended option the session has not set explicitly."""
    explicit = dict(spark.sparkContext.getConf().getAll())
    for key, value in RECOMMENDED_CONF.items():
        if key not in explicit:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints and job-owned tables live below it, so they survive
    the loss of any executor.  Only a session that runs on a single machine
    may leave it out; it then gets a temporary folder for its lifetime.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running stateful or sink jobs")
        root = tempfile.mkdtemp(prefix="eventlane-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/eventlane/{job}/{uuid.uuid4().hex}"

