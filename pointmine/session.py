"""Session helpers: where durable intermediate data goes.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that keep
stored tables write under a folder of the session's checkpoint directory.  On a
cluster that directory must be shared storage named by spark.checkpoint.dir;
only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pointmine-ckpt-"))
    return sc.getCheckpointDir()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage its path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint directory for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
