"""Where jobs put the folders they create: under the cluster's shared checkpoint folder.

Exports, staged files, streaming checkpoints and intermediate tables must live on a
file system every executor and the driver can reach. The shared folder is the one
the cluster names in ``spark.checkpoint.dir``; it is read from the session, never
invented. Only when it is unset and Spark runs in local mode (tests, a laptop) is
a private temporary folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's work, from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_DIR, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR} is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="loadkit-")
    sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the shared root, named for its purpose."""
    return f"{shared_root(spark)}/loadkit/{purpose}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, checked through Hadoop's file system for its scheme."""
    fs, hadoop_path = _fs(spark, path)
    return bool(fs.exists(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (replacing one that is there)."""
    fs, hadoop_path = _fs(spark, path)
    fs.create(hadoop_path, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, hadoop_path = _fs(spark, path)
    fs.delete(hadoop_path, True)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path`` (0 if it does not exist)."""
    fs, hadoop_path = _fs(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, hadoop_path = _fs(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
