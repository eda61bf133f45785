"""Session settings the jobs are written for, and the shared folder for intermediate tables."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC day boundaries, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


# Additional settings for large clusters: many initial shuffle partitions that adaptive
# execution merges to ~256 MB each, ~512 MB scan splits, skew splitting of oversized join
# partitions, and the RocksDB state store for the streaming jobs' per-key state.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "storelens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; the web UI stays off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    # With the web UI off, per-job history only costs driver memory in long-lived sessions.
    conf["spark.sql.ui.retainedExecutions"] = "20"
    conf["spark.ui.retainedJobs"] = "50"
    conf["spark.ui.retainedStages"] = "50"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, for written intermediate tables and job outputs.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``); without one, the
    warehouse folder. Never a machine-local temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/storelens/{purpose}/{uuid.uuid4().hex}"


# Intermediate tables this process has written and not yet removed: path -> session.
_stored: dict[str, SparkSession] = {}


def materialize(df, purpose: str):
    """Compute ``df`` once, store it, and return a frame reading the stored rows.

    Used where later steps read the same rows twice and must see identical values
    (sampled range bounds, generated ids), and to cut long lineages in iterative jobs.
    The rows go to a new Parquet folder below the cluster's checkpoint folder (or the
    warehouse when none is configured), never to executor-local storage, so a lost
    executor does not lose them. One write, one computation of ``df``. :func:`discard`
    removes the folder when no later step reads it; the rest go when the process ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    _stored[path] = spark
    out = spark.read.schema(df.schema).parquet(path)
    out._stored_at = path
    return out


def _remove(path: str) -> None:
    spark = _stored.pop(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def discard(*frames) -> None:
    """Remove the stored rows of frames that :func:`materialize` returned in this process."""
    for frame in frames:
        path = getattr(frame, "_stored_at", None)
        if path in _stored:
            _remove(path)


@atexit.register
def _remove_all() -> None:
    for path in list(_stored):
        try:
            _remove(path)
        except Exception:  # the session is gone; its folder stays for the cluster's clean-up
            return


OUTPUT_CONF = "storelens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables: ``storelens.output.dir`` when set, else a
    ``storelens-tables`` folder below :func:`shared_dir`."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    return (configured or f"{shared_dir(spark)}/storelens-tables").rstrip("/")


def write_table(df, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite the table at ``path``; a rerun after a stop rewrites the same content."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)
