"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "chatpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Times are handled as UTC instants, AQE re-plans joins and shuffles at run
    time, and the web UI stays off.  On a cluster, leave ``master`` and
    ``shuffle_partitions`` unset so the cluster configuration applies.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               # Directory bodies run to tens of kilobytes: keep Arrow batches
               # for the Python slot walk to a few megabytes.
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that write intermediate tables, stream checkpoints or reports without
    an explicit location put them under this folder, so that they survive the
    loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not root and configured:
        spark.sparkContext.setCheckpointDir(configured)
        root = spark.sparkContext.getCheckpointDir() or configured
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: a local folder is shared by every task.
        root = tempfile.mkdtemp(prefix="chatpulse-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach.")
    return root.rstrip("/")


def materialized(df):
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    For small aggregates that several branches of a plan read: Spark does not
    share a computed subplan between branches, so without this each branch
    would scan and aggregate the source again.  The reliable checkpoint also
    cuts the lineage, so a lost executor does not send the plan back to the
    source scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/chatpulse/{name}-{uuid.uuid4().hex[:12]}"


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` unless it exists, in the file system that its address names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def read_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet files in the folders under ``path``, which at most as many tasks list as a shuffle has.

    Spark would start a task for each folder.  Where every topic has its own,
    starting the tasks costs far more than what they do.
    """
    tasks = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    most = spark.conf.get(tasks)
    spark.conf.set(tasks, str(min(int(most), int(spark.conf.get("spark.sql.shuffle.partitions")))))
    try:
        return spark.read.schema(schema).parquet(path)
    finally:
        spark.conf.set(tasks, most)


def table_path(data_dir: str, table: str) -> str:
    """Path of a stored table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
