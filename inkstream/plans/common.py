"""Shared plumbing for jobs: table locations, run date and work folders."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from inkstream.session import ensure_utc, new_work_dir
from inkstream.sources.bronze import read_bronze_table

log = logging.getLogger("inkstream")

# Run date stamped into processed_at when a job is not given one: the current UTC date.
DEFAULT_RUN_DATE: dt.date | None = None

# A scan of fewer splits than this is spread over the cores before its pages are parsed.
FEW_SPLITS = 16


def table_path(root: str, name: str) -> str:
    """Location of a named table under a root folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of few splits over all cores before CPU-heavy parsing.

    A table stored as a handful of large row groups scans in a handful of
    tasks. Only then are the rows redistributed round-robin, which moves a few
    splits at most; a larger table is left as it is on a cluster of any size.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(target, FEW_SPLITS):
        return df.repartition(target)
    return df


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(root, name))


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """The landed pages table, spread over all cores when it scans in few splits."""
    ensure_utc(spark)
    return spread(read_bronze_table(spark, table_path(root, "bronze_pages")))


def work_dir(spark: SparkSession, label: str) -> str:
    return new_work_dir(spark, label)


def materialize(df: DataFrame, label: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as a table under the shared work folder and return it read back.

    Used where one expensive input (parsed page payloads) feeds several
    branches of a lazily returned result: the payloads are parsed once, and
    the lineage is cut at the written table. ``options`` are those of the
    Parquet writer.
    """
    path = work_dir(df.sparkSession, label)
    df.write.mode("overwrite").options(**(options or {})).parquet(path)
    return df.sparkSession.read.parquet(path)
