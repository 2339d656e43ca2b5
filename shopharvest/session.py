"""Session settings the jobs rely on."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC wall clock, adaptive execution with skew handling.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Deletes the shuffle files of a query when it ends.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the job settings; used by tests and local runs."""
    builder = SparkSession.builder.master(master).appName("shopharvest")
    conf = dict(JOB_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the session-level SQL settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, read from ``spark.checkpoint.dir``.

    A session in local mode may lack the setting; it then gets a fresh local folder. On a
    cluster a machine-local folder would be unreadable for other machines, so the setting is
    required there.
    """
    context = spark.sparkContext
    current = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if current:
        if not context.getCheckpointDir():
            context.setCheckpointDir(current)
        return current
    master = context.master
    if not (master == "local" or master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shopharvest-ckpt-"))
    return context.getCheckpointDir()


# Scratch folders made by this process, removed when it ends.
_made: list[tuple[SparkSession, str]] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared checkpoint folder for intermediate tables.

    The folder is removed when the process ends, so tables read from it stay valid until then.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/shopharvest-{name}-{uuid.uuid4().hex}"
    if not _made:
        atexit.register(_remove_scratch)
    _made.append((spark, path))
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Remove one folder that ``scratch_path`` gave out in this process, once nothing reads it."""
    if (spark, path) not in _made:
        raise ValueError("not a scratch folder of this process")
    _made.remove((spark, path))
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def _remove_scratch() -> None:
    for spark, path in list(_made):
        if spark.sparkContext._jsc is not None:
            remove_scratch(spark, path)


def write_once(df: DataFrame, name: str, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, in the session ``reader`` if given.

    Unlike ``checkpoint()`` this runs the plan once, keeps column pruning for later readers
    and leaves Parquet files that survive the loss of any executor. Shuffle files of the plan are
    deleted as soon as the table is written, so long jobs need disk for one step at a time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES)
        else:
            spark.conf.set(CLEAN_SHUFFLES, before)
    return (reader or spark).read.schema(df.schema).parquet(path)
