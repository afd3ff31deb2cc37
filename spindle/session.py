"""Session helpers: a local session for tests and tools, and the shared
storage folder that jobs write their tables and checkpoints into."""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

STORAGE_KEY = "spindle.storage.dir"
_lock = threading.Lock()


def local_session(cores: int = 8, app: str = "spindle") -> SparkSession:
    """A local session configured like the cluster defaults we rely on."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs, model files and stream checkpoints.

    Order of precedence: the session setting ``spindle.storage.dir``, then the
    cluster's ``spark.checkpoint.dir``. Only when neither is set (local runs and
    tests) a fresh folder is created and registered as the checkpoint folder.
    """
    with _lock:
        explicit = spark.conf.get(STORAGE_KEY, None)
        if explicit:
            return explicit
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if configured:
            spark.conf.set(STORAGE_KEY, configured)
            return configured
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"Set {STORAGE_KEY} or spark.checkpoint.dir to a folder that all executors share")
        local = tempfile.mkdtemp(prefix="spindle-")
        spark.sparkContext.setCheckpointDir(os.path.join(local, "_checkpoints"))
        spark.conf.set(STORAGE_KEY, local)
        return local


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage in the shared checkpoint folder, so that lost executors cost no recomputation."""
    storage_dir(df.sparkSession)  # sets a folder for local sessions without one
    return df.checkpoint()


def job_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named table or folder inside the shared storage folder."""
    return os.path.join(storage_dir(spark), *parts)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the cluster file system (local, HDFS or object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def dataset_tag(base_dir: str) -> str:
    """Short stable name for an input folder, so stored tables of different inputs never mix."""
    import hashlib

    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
