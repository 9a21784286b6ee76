"""Session helpers: building a session and finding the shared work folder.

Jobs write intermediate and side-output tables below the folder named by the
session's ``spark.checkpoint.dir`` setting, which a cluster points at shared
storage. A local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "vantage", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build or reuse a session with the settings these jobs rely on.

    UTC session time keeps epoch conversions exact, and adaptive execution lets
    Spark coalesce small shuffles, broadcast sides that prove small at run time
    and split skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a private temporary folder; on a cluster
    a missing setting is an error, because a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir() or ""
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running these jobs")
        root = tempfile.mkdtemp(prefix="vantage-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def delete_unused_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that nothing refers to any more.

    It does so only after the driver's JVM has collected its garbage, which on a driver with little to do can take
    half an hour.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/vantage/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; empty when it is missing."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def files_signature(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files below ``path``."""
    p, fs = _fs(spark, path)
    parts = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))
