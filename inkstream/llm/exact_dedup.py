"""Exact deduplication: a Bloom filter finds what may be repeated, only that shuffles.

Texts are equal when they are identical after lower-casing A to Z. The first
pass marks two filter slots per text and keeps the slots marked more than
once, as a bitmap. The second pass looks every text up: if one of its slots
was marked only once, no other text is equal, and the row passes straight
through. The rest, true repeats and a few false alarms, is grouped by the
SHA-256 of the text.

The filter has ``BITS_PER_ROW`` bits for each row but never more than
``max_bits``; that bounds what is broadcast (2**31 bits are 256 MB). A corpus
too large for the bound fills the filter, so more rows are grouped, up to all
of them; as the grouping moves 60 bytes a row and no text, results and
stability are the same, only the saving is lost.

Defined results: a null text counts as empty, and all empty texts are equal.
Of equal texts the row with the largest ``doc_id`` stays (null is smallest).
Where that row itself is repeated, exactly one of the repeats stays. An empty
table gives an empty result. Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.llm.texts import lower_ascii, whole_text, wrap_rows
from inkstream.plans.common import materialize, read

BITS_PER_ROW = 16
MAX_BITS = 2**31


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with A to Z lower-cased, as 32 bytes."""
    return F.unhex(F.sha2(lower_ascii(text), 256))


def _slots(bits: int) -> list[Column]:
    """The two filter slots of a digest."""
    return [F.pmod(F.xxhash64("digest", F.lit(i)), F.lit(bits)) for i in (1, 2)]


def repeat_filter(hashes: DataFrame, bits: int) -> DataFrame:
    """The slots that are marked more than once, as bitmaps (part, bitmap)."""
    repeated = (hashes.select(F.explode(F.array(*_slots(bits))).alias("slot"))
                .groupBy("slot").count().where("count > 1"))
    return (repeated.groupBy(F.bitmap_bucket_number("slot").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))


def mark_possible_repeats(rows: DataFrame, bitmaps: DataFrame, bits: int) -> DataFrame:
    """Adds ``possible``: whether both slots of the row's ``digest`` are in the filter."""
    names = rows.columns
    found = F.lit(True)
    for i, slot in enumerate(_slots(bits)):
        rows = rows.join(
            F.broadcast(bitmaps.select(F.col("part").alias(f"_part{i}"), F.col("bitmap").alias(f"_bitmap{i}"))),
            F.bitmap_bucket_number(slot) == F.col(f"_part{i}"), "left")
        place = F.bitmap_bit_position(slot)
        byte = F.conv(F.hex(F.substring(F.col(f"_bitmap{i}"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10)
        found &= F.coalesce(F.getbit(byte.cast("long"), (place % 8).cast("int")) == 1, F.lit(False))
    return rows.select(*names, found.alias("possible"))


def _filtered(docs: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame, int]:
    """The rows' digests with ``possible``, the filter's bitmaps and its size."""
    hashes = materialize(docs.select("doc_id", text_digest(whole_text()).alias("digest"),
                                     F.monotonically_increasing_id().alias("place")), "digests")
    bits = min(max_bits, 2 ** max(15, (BITS_PER_ROW * hashes.count() - 1).bit_length()))
    bitmaps = materialize(repeat_filter(hashes, bits), "repeat-filter")
    return mark_possible_repeats(hashes, bitmaps, bits), bitmaps, bits


def copy_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256."""
    marked, _, _ = _filtered(docs, max_bits)
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    single = marked.where("NOT possible").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), sha)
    possible = marked.where("possible")
    # Written, so that the join below is free to split a text that very many rows share.
    groups = materialize(possible.groupBy("digest").agg(F.max(F.struct("doc_id", "place")).alias("keep"),
                                                        F.count(F.lit(1)).alias("group_size")), "copy-groups")
    grouped = possible.join(groups, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"), sha)
    return single.unionByName(grouped)


def drop_copies(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without copies: of equal texts, the row with the largest doc_id stays.

    Rows that can't be repeated are returned from the scan that reads them.
    Of the others only those that stay are shuffled with their text.
    """
    marked, bitmaps, bits = _filtered(docs, max_bits)
    keep = (marked.where("possible").groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
            .withColumnRenamed("digest", "keep_digest"))
    rows = wrap_rows(docs).select("doc_id", text_digest(F.col("text")).alias("digest"), "row")
    rows = mark_possible_repeats(rows, bitmaps, bits)
    stay = (rows.where("possible")
            .join(keep, (F.col("digest") == F.col("keep_digest")) & F.col("doc_id").eqNullSafe(F.col("keep_id")),
                  "left_semi")
            .dropDuplicates(["digest"]))
    return rows.where("NOT possible").unionByName(stay).select("row.*")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies among all ``documents``: which row stands for each text, and how many share it."""
    return copy_groups(read(spark, root, "documents"))
