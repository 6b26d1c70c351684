"""Session construction and shared-folder helpers.

Jobs that must persist intermediate output (landing folders, stream checkpoints, staged
JSON for schema inference) write below the session's ``spark.checkpoint.dir``, the shared
folder a cluster names for lineage cuts. A fresh sub-folder is taken per run, so a job
never overwrites or removes anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pulse", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the library expects: UTC, AQE on, no web UI. In local
    mode all tasks run in the driver's JVM, so ``driver_memory`` is their memory."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only when the
    session runs in local mode and names none (tests, laptops). On a cluster an unset
    folder is an error, because machine-local folders are not shared between executors."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="pulse-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that Spark uses for ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/pulse-runs/{job}-{uuid.uuid4().hex[:12]}"
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)
    return path


def table_path(root: str, name: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can reach (metadata only)."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
