"""The bronze store: landed API pages with their lineage envelope.

A bronze row is one landed page: where it came from (``source``, ``section``,
``page``), when it landed (``ingested_at``, and the ``ingestion_date`` folder),
the request that fetched it (secret parameters removed) and the response text
exactly as received. Payload shapes differ per publisher, so the payload is
kept as JSON text and parsed by each adapter with its own schema.

On disk the store is UTF-8 JSON partitioned by ``source``, ``ingestion_date``,
``section`` and ``page``; landing a page again on the same day replaces that
page only (dynamic partition overwrite). Bulk copies can be kept as Parquet
(see ``compact_bronze``) with ``page`` as an ordinary column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.functions.times import instant
from inkstream.session import list_in_few_tasks
from inkstream.sources.storage import Merge, new_staging, path_exists, put_in_place, recover

REQUEST_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))

PARTITION_COLUMNS = ["source", "ingestion_date", "section", "page"]

# The stored envelope, partition columns first, as the bronze table exposes it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("section", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("ingested_at", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("request", REQUEST_TYPE),
    T.StructField("response_payload", T.StringType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Request parameters that carry credentials and must never be stored.
SECRET_PARAMS = ("api-key",)


def read_bronze_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a bronze table kept as Parquet (columns as in ENVELOPE_SCHEMA)."""
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def read_bronze_store(spark: SparkSession, root: str) -> DataFrame:
    """Read the partitioned JSON store with the declared envelope schema.

    Partition values are typed by the schema, not inferred, and filters on
    ``source``, ``ingestion_date`` and ``section`` prune folders. A malformed
    file stops the job rather than being skipped.
    """
    list_in_few_tasks(spark)
    return (spark.read.schema(ENVELOPE_SCHEMA).option("mode", "FAILFAST")
            .option("encoding", "UTF-8").json(root).select(*ENVELOPE_COLUMNS))


def write_bronze_store(pages: DataFrame, root: str) -> None:
    """Land envelopes as UTF-8 JSON; a page landed again replaces that page only.

    Replacing pages moves their folders into place one by one, after all tasks have ended.
    A new store has nothing to replace, so there each task puts its own folders in place.
    """
    writer = pages.select(*ENVELOPE_COLUMNS).repartition(*[F.col(c) for c in PARTITION_COLUMNS]).write
    if path_exists(pages.sparkSession, root):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.option("encoding", "UTF-8").partitionBy(*PARTITION_COLUMNS).json(root)


def redact_request(request: Column, secret_keys=SECRET_PARAMS) -> Column:
    """Drop request entries whose key equals a secret key exactly (case- and space-sensitive)."""
    keys = [F.lit(k) for k in secret_keys]
    # An entry with a null key is not a secret key, so it stays.
    return F.filter(request, lambda e: ~F.coalesce(e["key"].isin(*keys), F.lit(False)))


def redact_params(bronze: DataFrame, secret_keys=SECRET_PARAMS) -> DataFrame:
    """Every bronze row with secret request entries removed; other columns unchanged."""
    return bronze.withColumn("request", redact_request(F.col("request"), secret_keys))


def _swap_pages(spark: SparkSession, root: str, staged: str, *_: object) -> None:
    write_bronze_store(spark.read.schema(ENVELOPE_SCHEMA).parquet(staged), root)


def redact_store(spark: SparkSession, root: str, secret_keys=SECRET_PARAMS) -> None:
    """Remove secret request entries from a landed store; pages without any keep their files.

    The cleaned pages are staged first, so a run that breaks off is finished by the next.
    """
    recover(spark, root, _swap_pages)
    pages = read_bronze_store(spark, root)
    leaking = (pages.where(F.size(redact_request(F.col("request"), secret_keys)) < F.size("request"))
               .select(F.struct(*PARTITION_COLUMNS).alias("_page")).distinct())
    staging = new_staging(root)
    whole_pages = pages.join(leaking, F.struct(*PARTITION_COLUMNS).eqNullSafe(F.col("_page")), "left_semi")
    redact_params(whole_pages, secret_keys).write.parquet(f"{staging}/merged")
    put_in_place(spark, Merge(root, staging, f"{staging}/merged", None, (), 0, 0), _swap_pages)


def secret_leaks(bronze: DataFrame, secret_name: str = "api-key") -> DataFrame:
    """One row per bronze row and request entry whose key is the secret under any spelling.

    The value is never selected.
    """
    entries = bronze.select("source", "ingestion_date", "section", "page", "ingested_at",
                            F.explode("request").alias("e"))
    return (entries.where(F.lower(F.trim(F.col("e.key"), F.lit("\t\n\r\f\u000b "))) == secret_name)
            .select("source", "ingestion_date", "section", "page", "ingested_at",
                    F.col("e.key").alias("key")))


def _latest_landing_order() -> list[Column]:
    # Latest landing first; between distinct rows landed at the same instant
    # the larger payload wins, nulls lowest; then every other column, so the
    # choice never depends on input order.
    return [instant("ingested_at").desc_nulls_last(), F.col("response_payload").desc_nulls_last(),
            F.col("ingested_at").asc_nulls_last(), F.col("url").asc_nulls_last(),
            F.col("source_system").asc_nulls_last(), F.to_json("request").asc_nulls_last()]


def latest_landing(bronze: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the latest landing of that page.

    Exact repeats are identical candidates, so they need no separate pass.
    The ``row_number() == 1`` filter lets Spark keep one row per key inside
    each map task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_latest_landing_order())
    return (bronze.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank").select(*ENVELOPE_COLUMNS))


def bronze_slice(bronze: DataFrame, source: str, date: dt.date | str,
                 section: str | None = None) -> DataFrame:
    """Pages of one source and landing date (and section), latest landing of each page."""
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    cond = (F.col("source") == source) & (F.col("ingestion_date") == F.lit(date))
    if section is not None:
        cond = cond & (F.col("section") == section)
    return latest_landing(bronze.where(cond), ["section", "page"])


def compact_bronze(bronze: DataFrame) -> DataFrame:
    """The latest landing of every page, as written by ``write_compacted``."""
    return latest_landing(bronze, PARTITION_COLUMNS)


def write_compacted(compacted: DataFrame, root: str, target_file_rows: int = 200_000) -> None:
    """Write compacted pages as Parquet by source and landing date, page as a column.

    Rows are clustered by partition folder so each task writes few, large
    files; adaptive execution splits a very large day over several tasks.
    """
    (compacted.hint("rebalance", "source", "ingestion_date")
     .sortWithinPartitions("source", "ingestion_date", "section", "page")
     .write.mode("overwrite").option("maxRecordsPerFile", target_file_rows)
     .partitionBy("source", "ingestion_date").parquet(root))
