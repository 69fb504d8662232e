"""Stored tables: Parquet datasets under a shared root, and upserts into them.

Parquet has no MERGE, and a path cannot be overwritten while the same plan
reads it, so an upsert has two steps, each made of ordinary Spark writes.

``prepare_upsert`` finds the partitions to rewrite (those of incoming rows plus
those now holding their keys, as a key moves when an article lands on a new
day) and writes their merged content to a staging folder. The table isn't
touched, so a failure here changes nothing.

``apply_upsert`` notes the staged content in a small file beside the stored
one, swaps it in with dynamic partition overwrite, and clears the note. If the
swap breaks off, note and staged content stay, and the next upsert or
``recover`` finishes it before anything else, so no stored row is lost.

Untouched partitions are never rewritten, and most aren't read either: beside a
partitioned table lies an index that marks which keys each partition may hold
(``partitions_holding``). ``replace_table`` swaps in a whole table the same way.
The swap assumes a single writer per table.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


# --- file system ---------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created in the same run (never a caller's path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table, told by readable data files rather than by a marker file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        file = files.next().getPath()
        inside = file.toString().removeprefix(fs.makeQualified(p).toString())
        if file.getName().endswith(".parquet") and not any(name.startswith(("_", ".")) for name in inside.split("/")):
            return True
    return False


# --- plain writes ----------------------------------------------------------------

def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                mode: str = "overwrite") -> None:
    """Write a whole table (create, or replace when ``mode='overwrite'``).

    Rows of partitioned tables are brought together by partition first, so that
    few files are written for each; adaptive execution splits large partitions
    over several tasks.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_once(df: DataFrame, path: str, partition_by=()) -> bool:
    """Write only if the table is absent; returns whether it wrote."""
    if table_exists(df.sparkSession, path):
        log.info("table %s exists and has no key; nothing written", path)
        return False
    write_table(df, path, partition_by, mode="errorifexists")
    return True


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# --- which partitions may hold a key --------------------------------------------------

# A partition's keys are hashed to at least this many marks for each, in bitmaps of a fixed size. So it is
# seldom read for a key that it doesn't hold; none that it holds is missed.
MARKS_PER_KEY = 16
BITMAP = 1 << 15
# Files of an index that are added before they are written anew as few.
INDEX_FILES = 50


def partition_files(stored: DataFrame, partition: str) -> dict[str, str]:
    """Each partition's value as text, with a digest of the names of its data files."""
    files: dict[str, list[str]] = {}
    for file in stored.inputFiles():
        folder, name = file.rsplit("/", 2)[-2:]
        files.setdefault(unquote(unquote(folder.removeprefix(f"{partition}="))), []).append(name)
    return {value: hashlib.md5("/".join(sorted(names)).encode()).hexdigest() for value, names in files.items()}


def _marked(rows: DataFrame, key: list[str]) -> DataFrame:
    """Adds ``bucket`` and ``bit``, the place of each row's key among ``marks`` many."""
    mark = F.pmod(F.xxhash64(*key), F.col("marks")) + 1
    return rows.withColumn("bucket", F.bitmap_bucket_number(mark)).withColumn("bit", F.bitmap_bit_position(mark))


def _index_partitions(rows: DataFrame, key: list[str]) -> DataFrame:
    """(part, marks, bucket, held): bitmaps of the keys of ``rows`` (part, and the key), by partition."""
    # In powers of two, so that partitions of like size share their number of marks and a key has few places to look at.
    doublings = F.greatest(F.ceil(F.log2(F.count(F.lit(1)) * MARKS_PER_KEY / BITMAP)), F.lit(0))
    sizes = rows.groupBy("part").agg((BITMAP * F.pow(F.lit(2.0), doublings)).cast("long").alias("marks"))
    return (_marked(rows.join(F.broadcast(sizes), "part"), key)
            .groupBy("part", "marks", "bucket").agg(F.bitmap_construct_agg("bit").alias("held")))


def partitions_holding(keys: DataFrame, stored: DataFrame, path: str, key: list[str], partition: str) -> list[str]:
    """The partitions of ``stored``, the table at ``path``, that may hold any of ``keys``, by their values as text.

    The index lies at ``<path>_keys``, with bitmaps of hashed keys for each
    partition. An entry counts only for the data files it was made from. So
    partitions that anyone has written since are indexed anew here, and the index
    can't be out of date, whatever broke off before.
    """
    spark, index = stored.sparkSession, f"{path.rstrip('/')}_keys"
    files = partition_files(stored, partition)
    if not files:
        return []
    recover(spark, index)
    schema, known, place = "part string, files string, marks long, bucket long, held binary", {}, _partition(partition)
    entries = spark.createDataFrame([], schema)
    if table_exists(spark, index):
        entries = spark.read.schema(schema).parquet(index)
        known = {(r.part, r.files): r.marks for r in entries.select("part", "files", "marks").distinct().collect()}
    now = spark.createDataFrame(list(files.items()), "part string, files string")
    changed = sorted(value for value, digest in files.items() if (value, digest) not in known)
    if changed:
        fresh = _index_partitions(stored.where(place.isin(changed)).select(*key, place.alias("part")), key).join(F.broadcast(now), "part")
        fresh.select("part", "files", "marks", "bucket", "held").coalesce(1 + len(changed) // 500).write.mode("append").parquet(index)
        entries = spark.read.schema(schema).parquet(index)
        if len(entries.inputFiles()) > INDEX_FILES:
            replace_table(entries.join(F.broadcast(now), ["part", "files"], "left_semi").coalesce(1 + len(files) // 500), index)
            entries = spark.read.schema(schema).parquet(index)
    entries = entries.join(F.broadcast(now), ["part", "files"], "left_semi")
    sizes = {r[0] for r in entries.select("marks").distinct().collect()} if changed else set(known.values())
    asked = _marked(keys.select(*key, F.explode(F.lit(sorted(sizes)).cast("array<bigint>")).alias("marks")), key).select(
        "marks", "bucket", "bit").distinct()
    byte = F.conv(F.hex(F.substring("held", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = entries.join(asked, ["marks", "bucket"]).where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1)
    return sorted(r.part for r in found.select("part").distinct().collect())


def rows_with_keys(keys: DataFrame, path: str, key: list[str] | tuple[str, ...], partition: str) -> DataFrame:
    """The rows of a partitioned table whose key is among ``keys``; partitions that can't hold any aren't read."""
    stored, key = keys.sparkSession.read.parquet(path), list(key)
    places = partitions_holding(keys, stored, path, key, partition)
    return stored.where(_partition(partition).isin(places)).join(keys.select(*key).distinct(), key, "left_semi")


# --- upsert ------------------------------------------------------------------------

@dataclass(frozen=True)
class UpsertReport:
    incoming: int      # distinct incoming keys
    matched: int       # incoming keys already stored
    stored_after: int  # rows in the table afterwards


# Name of the folder that holds rows whose partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Merge:
    """An upsert that is worked out and staged, ready to be applied."""

    path: str
    staging: str                 # folder made for this upsert
    merged: str | None           # staged content of the partitions to replace; None if nothing changes
    partition: str | None
    emptied: tuple[str, ...]     # partitions that no longer hold rows
    incoming: int
    matched: int


def _partition(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))


def _swap(spark: SparkSession, path: str, merged: str, partition: str | None, emptied: list[str]) -> None:
    """Put staged content in place; doing it again gives the same table."""
    rows = spark.read.parquet(merged)
    if partition is None:
        rows.write.mode("overwrite").parquet(path)
        return
    (rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    # Overwritten with no rows by Spark's writer, so readers see it empty; the folder itself stays.
    for value in emptied:
        rows.drop(partition).limit(0).write.mode("overwrite").parquet(f"{path}/{partition}={value}")


def _note(spark: SparkSession, path: str, swaps: list[dict[str, object]]) -> None:
    """Write down which swaps have begun, or none; a note that breaks off counts as none."""
    fs, p = _fs(spark, f"{path.rstrip('/')}_pending/swaps.json")
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(swaps).encode()))
    finally:
        out.close()


def _noted(spark: SparkSession, path: str) -> list[dict[str, object]]:
    fs, p = _fs(spark, f"{path.rstrip('/')}_pending/swaps.json")
    if not fs.exists(p):
        return []
    text = fs.open(p)
    try:
        return json.loads(bytes(text.readAllBytes()))
    except ValueError:
        return []
    finally:
        text.close()


def recover(spark: SparkSession, path: str, swap: Callable[..., None] | None = None) -> None:
    """Finish a swap that an earlier run began and could not complete.

    ``swap`` writes the staged content where the table isn't kept as Parquet.
    """
    for begun in _noted(spark, path):
        log.warning("finishing an interrupted upsert of %s", path)
        (swap or _swap)(spark, path, begun["merged"], begun["partition"], begun["emptied"])
        _note(spark, path, [])


def prepare_upsert(incoming: DataFrame, path: str, key: list[str] | tuple[str, ...],
                   partition_by: list[str] | tuple[str, ...] = (), keep_later: str | None = None,
                   written: bool = False) -> Merge:
    """Work out and stage an upsert (see ``upsert``) without touching the table.

    ``written``: ``incoming`` only reads a table that stays as it is, so it isn't staged again.
    """
    spark = incoming.sparkSession
    if len(partition_by) > 1:
        raise ValueError("upsert supports at most one partition column")
    key, partition = list(key), partition_by[0] if partition_by else None
    recover(spark, path)
    columns, place = incoming.columns, _partition(partition) if partition else F.lit("")
    exists = table_exists(spark, path)
    stored = spark.createDataFrame([], incoming.schema)
    if exists:
        # A partition column that holds only nulls has no type of its own.
        stored = spark.read.parquet(path)
        stored = stored.select(*[F.col(c).cast(incoming.schema[c].dataType).alias(c) if c in columns else F.col(c)
                                 for c in stored.columns])

    staging = new_staging(path)
    try:
        if not written:
            incoming.write.mode("overwrite").parquet(f"{staging}/incoming")
            incoming = spark.read.schema(incoming.schema).parquet(f"{staging}/incoming")
        inc = incoming.select(*stored.columns)
        # No other partition can hold a row that an incoming one replaces, so no other is read.
        holding = stored.where(place.isin(partitions_holding(inc, stored, path, key, partition))) if partition and exists else stored
        if keep_later:
            marks = holding.groupBy(*key).agg(F.max(keep_later).alias("_stored_mark"))
            inc = (inc.join(marks, key, "left")
                   .where(F.col("_stored_mark").isNull() | (F.col("_stored_mark") <= F.col(keep_later)))
                   .select(*stored.columns))
        probe = (inc.select(*key, place.alias("_new")).dropDuplicates(key)
                 .join(holding.select(*key, place.alias("_old")), key, "left"))
        found = probe.agg(
            F.count_distinct(*[F.col(k) for k in key]).alias("incoming"),
            F.count_distinct(*[F.when(F.col("_old").isNotNull(), F.col(k)) for k in key]).alias("matched"),
            F.collect_set("_new").alias("new"), F.collect_set("_old").alias("old")).first()
        if not found.incoming:
            return Merge(path, staging, None, partition, (), 0, 0)
        affected = stored.where(place.isin({*found.new, *found.old})) if partition else stored
        merged = affected.join(inc.select(*key), key, "left_anti").unionByName(inc)
        merged.write.mode("overwrite").parquet(f"{staging}/merged")
        # Only a partition that rows moved away from can be left without any.
        emptied = set(found.old) - set(found.new) if partition else set()
        if emptied:
            held = spark.read.schema(merged.schema).parquet(f"{staging}/merged").select(place).distinct().collect()
            emptied -= {r[0] for r in held}
        return Merge(path, staging, f"{staging}/merged", partition, tuple(sorted(emptied)), found.incoming, found.matched)
    except BaseException:
        remove_path(spark, staging)
        raise


def put_in_place(spark: SparkSession, merge: Merge, swap: Callable[..., None] | None = None) -> None:
    """Swap staged content in; if this breaks off, ``recover`` finishes it."""
    if merge.merged:
        _note(spark, merge.path, [{"merged": merge.merged, "partition": merge.partition, "emptied": list(merge.emptied)}])
        (swap or _swap)(spark, merge.path, merge.merged, merge.partition, list(merge.emptied))
        _note(spark, merge.path, [])
    remove_path(spark, merge.staging)


def new_staging(path: str) -> str:
    """A staging folder of its own beside the table at ``path``."""
    return f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"


def replace_table(rows: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` by ``rows``, which may be worked out from that table.

    Call ``recover`` before reading the table, so that an unfinished swap isn't overlooked.
    """
    spark = rows.sparkSession
    if not table_exists(spark, path):
        write_table(rows, path, partition_by)
        return
    partition = partition_by[0] if partition_by else None
    staging = new_staging(path)
    rows.write.parquet(f"{staging}/merged")
    emptied: set[str] = set()
    if partition:
        before, after = ({r[0] for r in spark.read.schema(rows.schema).parquet(p).select(_partition(partition)).distinct()
                          .collect()} for p in (path, f"{staging}/merged"))
        emptied = before - after
    put_in_place(spark, Merge(path, staging, f"{staging}/merged", partition, tuple(sorted(emptied)), 0, 0))


def apply_upsert(spark: SparkSession, merge: Merge) -> UpsertReport:
    """Put a prepared upsert in place; if this breaks off, the next upsert finishes it."""
    put_in_place(spark, merge)
    after = spark.read.parquet(merge.path).count() if table_exists(spark, merge.path) else 0
    return UpsertReport(merge.incoming, merge.matched, after)


def upsert(incoming: DataFrame, path: str, key: list[str] | tuple[str, ...],
           partition_by: list[str] | tuple[str, ...] = (), keep_later: str | None = None) -> UpsertReport:
    """Merge ``incoming`` into the table at ``path`` on ``key``.

    An incoming row replaces every stored row with its key, nulls included;
    new keys are added; nothing is deleted; an empty ``incoming`` changes
    nothing. With ``keep_later`` (a column such as ``ingestion_date``) a
    stored row whose value is later than the incoming one is kept instead.
    ``incoming`` must hold one row per key. Partitioned tables take at most
    one partition column; null is a partition like any other.
    """
    return apply_upsert(incoming.sparkSession, prepare_upsert(incoming, path, key, partition_by, keep_later))
