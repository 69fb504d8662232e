"""From landed pages to article versions.

A *version* is one element of a page's result array in one landing: the same
article landed on three days gives three versions. Versions carry the
envelope's lineage (source, landing time, endpoint, section, page, position)
and the common article struct of ``inkstream.sources.adapters``.

Exact repeated bronze rows give identical versions. Jobs that keep the latest
version per key need not remove them; jobs that count versions drop them on
narrow columns only (``dedupe_versions``), using a fingerprint of the whole
bronze row, so page payloads are never shuffled for deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.sources.adapters import ADAPTERS, ARTICLE, dispatch
from inkstream.sources.bronze import ENVELOPE_COLUMNS
from inkstream.functions.times import instant, utc_date

# Columns that, with the fingerprint, identify a distinct bronze row.
ROW_IDENTITY = ["source", "ingestion_date", "section", "page", "ingested_at", "source_system",
                "url", "_fp"]

ARTICLE_FIELDS = [f.name for f in ARTICLE.fields]


def row_fingerprint(*cols: str) -> Column:
    """A 96-bit fingerprint of whole rows (two independent hashes).

    Rows are only compared when they already agree on the page identity and
    landing time, so a collision needs two distinct payloads of one page and
    instant hashing alike under both functions.
    """
    cols = cols or tuple(ENVELOPE_COLUMNS)
    return F.concat_ws(":", F.xxhash64(*cols).cast("string"), F.hash(*cols).cast("string"))


def with_fingerprint(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("_fp", row_fingerprint())


def article_arrays(adapters=ADAPTERS) -> Column:
    """Per bronze row, the array of common article structs (null if unparseable)."""
    return dispatch(F.col("source_system"), {
        a.source_system: a.articles(F.col("response_payload"), F.col("section")) for a in adapters
    })


def explode_versions(bronze: DataFrame, adapters=ADAPTERS) -> DataFrame:
    """One row per result element of every landing; null or empty arrays give no rows."""
    env = [c for c in ENVELOPE_COLUMNS if c not in ("response_payload", "request")]
    exploded = with_fingerprint(bronze).select(
        *env, "_fp", F.posexplode(article_arrays(adapters)).alias("_pos", "_a"))
    ts = instant("ingested_at")
    return exploded.select(
        *env, "_fp",
        ts.alias("ingested_ts"),
        utc_date(ts).alias("landed_date"),
        (F.col("_pos") + 1).alias("position"),
        *[F.col("_a")[name].alias(name) for name in ARTICLE_FIELDS],
    )


def dedupe_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Drop versions that come from exact repeated bronze rows.

    Call it after selecting the narrow columns a job needs: the shuffle then
    moves only those columns.
    """
    return versions.dropDuplicates(ROW_IDENTITY + ["position", *extra_keys])


def explode_results(bronze: DataFrame, adapters=ADAPTERS) -> DataFrame:
    """Landed pages as one row per article element with the envelope's lineage."""
    v = explode_versions(bronze, adapters).select(
        *ROW_IDENTITY, "ingested_ts", "landed_date", "position", "source_article_id")
    return dedupe_versions(v).select(
        "source_system", F.col("ingested_ts").alias("ingested_at"),
        F.col("landed_date").alias("ingestion_date"), "section", "page", "url", "position",
        "source_article_id")


# Version columns that the articles and sections tables are built from.
HEADER_COLUMNS = ["source", "ingestion_date", "section", "page", "ingested_at", "source_system", "url",
                  "_fp", "ingested_ts", "landed_date", "position", "source_article_id", "article_url",
                  "headline", "published", "section_key", "section_name", "subsection_name",
                  "wordcount", "last_modified", "has_content"]


def version_headers(versions: DataFrame) -> DataFrame:
    """Versions without text bodies or child arrays: enough for articles and sections."""
    return versions.select(*HEADER_COLUMNS)
