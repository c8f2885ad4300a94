"""Spark session helpers shared by batch and streaming jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Only a single-machine session sizes its own driver; on a cluster the
# launcher does.
LOCAL_CONF = {"spark.driver.memory": "8g"}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones. ``shuffle_partitions`` sets the starting count; on a cluster size it
    so one partition of the largest exchange holds roughly 128-256 MB, or
    leave it unset to keep the cluster's setting.
    """
    builder = SparkSession.builder.master(master).appName("citeweave")
    conf = dict(DEFAULT_CONF)
    if master.startswith("local"):
        conf.update(LOCAL_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every job that writes intermediate or versioned tables writes below it, so
    a lost executor or a restarted driver finds the data on shared storage.
    A single-machine session (``local`` master) without the setting gets a
    fresh folder of its own; a cluster session without it is an error, since
    a machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="citeweave-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set ``fallback`` where none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root.

    Runs never overwrite each other, so a retried or repeated job cannot clobber
    a table that another reader is still using.
    """
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and continue from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_rows(df: DataFrame, job: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as a compressed table of its own in the shared checkpoint folder and continue from there.

    Takes a fraction of the room of :func:`cut_lineage`, but keeps neither partitions nor their order.
    Files have at most ``file_rows`` rows (0: any number).
    """
    path = f"{new_output_dir(df.sparkSession, job)}/rows"
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly remote) file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def move_file(spark: SparkSession, folder: str, target: str) -> None:
    """Move the only data file in ``folder``, which this run has written, to ``target``."""
    fs, p = _fs(spark, folder)
    files = [s.getPath() for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    if len(files) != 1:
        raise ValueError(f"{folder} has {len(files)} files, not one")
    _, to = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(files[0], to):
        raise OSError(f"cannot move {files[0]} to {target}")
