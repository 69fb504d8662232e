"""Session settings and the shared work folder.

Jobs that write (landing, upserts, compaction, streaming checkpoints) put
their output under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared by all executors (HDFS, S3A, a network mount);
the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

UTC = "UTC"

#: Rows and bytes that Spark hands to Python at once. Texts can be very long, so batches stay short.
BATCH_ROWS = 500
BATCH_BYTES = 8 << 20


def build_session(app_name: str = "inkstream", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings this library assumes.

    Times in the data are UTC, so the session zone is pinned to UTC. Adaptive
    execution re-plans joins and coalesces shuffle partitions at run time and
    splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Read timestamps without an offset as UTC, as the publishers write them."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def at_once(job: Callable, items: Iterable) -> list:
    """``job`` of each item, as concurrent Spark jobs.

    Small jobs mostly wait for planning, file listings and commits, not for cores.
    The first failure is raised after all have ended.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        return list(pool.map(job, items))


def small_batches(spark: SparkSession | None = None) -> None:
    """Makes the session (the active one if not given) hand rows to Python in batches that hold long texts in little memory."""
    conf = (spark or SparkSession.active()).conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def list_in_few_tasks(spark: SparkSession) -> None:
    """List the folders of a table in a task for each core, not one for each folder, unless the session says otherwise."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(spark.sparkContext.defaultParallelism))


def on_one_machine(spark: SparkSession) -> bool:
    """Whether driver and executors are one process, so that any local folder is shared."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    ``spark.checkpoint.dir``, or the context's checkpoint folder. A session on
    one machine can do without: it then uses its table warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse and on_one_machine(spark):
        return warehouse.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder shared by all executors")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/inkstream/{label}-{uuid.uuid4().hex[:12]}"
