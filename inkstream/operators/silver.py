"""The nine typed (silver) tables built from article versions.

Each table has a contract: its columns in order, its key, the business key
its surrogate key hashes, and its partition columns. Builders take versions
(see ``inkstream.operators.versions``) and return one current row per key:

* the version with the latest landing time wins; ties go to the smallest row
  in column order, nulls last, so the result never depends on input order;
* ``ingestion_date`` is the UTC date of the winner's landing time and
  ``processed_at`` the run date supplied by the caller;
* rows with a null key part are set aside (``null_key_mentions`` lists them);
* each row also carries ``_ts``, the winner's landing time, for incremental
  loads; ``TableContract.align`` drops it before anything is stored.

Foreign keys are hashed from the parent's business key, never looked up, so
child and parent tables build independently and in parallel.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.functions.html import html_to_text
from inkstream.functions.json_text import is_json_object
from inkstream.functions.keys import surrogate_key
from inkstream.functions.text import whole_number
from inkstream.functions.times import instant, utc_date
from inkstream.sources.adapters import ADAPTERS

S, D, TS, I, B = T.StringType(), T.DateType(), T.TimestampType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


@dataclass(frozen=True)
class TableContract:
    """Schema, key and layout of a stored table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    business_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def align(self, df: DataFrame) -> DataFrame:
        """Missing columns become null, extras are dropped, values that don't fit the type become null."""
        present = set(df.columns)
        return df.select(*[
            (F.col(f.name) if f.name in present else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in self.schema.fields])


_META = (("ingestion_date", D), ("processed_at", D))

SOURCES = TableContract("sources", _schema(
    ("source_system", S), ("source_name", S), ("api_url", S), *_META), ("source_system",))
SECTIONS = TableContract("sections", _schema(
    ("section_id", S), ("source_system", S), ("source_section_id", S), ("section_name", S),
    ("subsection_name", S), *_META), ("section_id",), ("source_system", "source_section_id"))
ARTICLES = TableContract("articles", _schema(
    ("article_id", S), ("source_system", S), ("source_article_id", S), ("url", S),
    ("headline", S), ("publication_date", TS), ("section_id", S), ("is_live", B),
    ("wordcount", I), *_META), ("article_id",), ("source_system", "source_article_id"),
    ("ingestion_date",), {"section_id": "sections"})
ARTICLE_CONTENT = TableContract("article_content", _schema(
    ("article_id", S), ("source_system", S), ("body_text", S), ("summary_text", S),
    ("trail_text", S), ("last_modified", TS), *_META), ("article_id",),
    ("source_system", "source_article_id"), ("ingestion_date",), {"article_id": "articles"})
AUTHORS = TableContract("authors", _schema(
    ("author_id", S), ("source_system", S), ("source_author_id", S), ("first_name", S),
    ("last_name", S), ("bio", S), ("twitter_handle", S), *_META), ("author_id",),
    ("source_system", "source_author_id"))
ARTICLE_MEDIA = TableContract("article_media", _schema(
    ("media_id", S), ("article_id", S), ("source_system", S), ("media_type", S),
    ("media_url", S), ("mime_type", S), ("caption", S), ("credit", S), ("position", I),
    ("is_primary", B), ("width", I), ("height", I), ("relation", S), ("duration_seconds", I),
    ("thumbnail_url", S), *_META), ("media_id",),
    ("source_system", "source_article_id", "media_url"), ("ingestion_date",), {"article_id": "articles"})
TAGS = TableContract("tags", _schema(
    ("tag_id", S), ("source_system", S), ("tag_type", S), ("tag_value", S), *_META),
    ("tag_id",), ("source_system", "tag_type", "tag_value"))
ARTICLE_AUTHORS = TableContract("article_authors", _schema(
    ("article_id", S), ("author_id", S), ("source_system", S), *_META),
    ("article_id", "author_id"), (), ("ingestion_date",),
    {"article_id": "articles", "author_id": "authors"})
ARTICLE_TAGS = TableContract("article_tags", _schema(
    ("article_id", S), ("tag_id", S), ("source_system", S), *_META),
    ("article_id", "tag_id"), (), ("ingestion_date",), {"article_id": "articles", "tag_id": "tags"})

CONTRACTS: dict[str, TableContract] = {c.name: c for c in (
    ARTICLES, ARTICLE_CONTENT, SECTIONS, AUTHORS, TAGS, ARTICLE_AUTHORS, ARTICLE_TAGS,
    ARTICLE_MEDIA, SOURCES)}


def contract(name: str) -> TableContract:
    try:
        return CONTRACTS[name]
    except KeyError:
        raise ValueError(f"no silver table named {name!r}") from None


# --- keys -------------------------------------------------------------------

def article_key() -> Column:
    return surrogate_key("source_system", "source_article_id")


def section_key() -> Column:
    return surrogate_key("source_system", "section_key")


# --- latest version per key -------------------------------------------------

def _column_order(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def latest_per_key(rows: DataFrame, key: list[str], columns: list[str],
                   ts: str = "_ts") -> DataFrame:
    """One row per key: latest ``ts``, ties by the row's columns ascending, nulls last.

    Spark plans ``row_number() == 1`` with a per-task group limit before the
    shuffle, so a key repeated many times (a hot article) shrinks to one row
    per task before it moves.
    """
    w = Window.partitionBy(*key).orderBy(F.col(ts).desc_nulls_last(), *_column_order(columns))
    return (rows.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).select(*columns, F.col(ts).alias("_ts")))


def latest_then_convert(rows: DataFrame, key: list[str], columns: list[str],
                        html_columns: dict[str, str], ts: str = "_ts") -> DataFrame:
    """Like ``latest_per_key`` for rows whose text is converted from HTML.

    Only the versions landed at the latest instant are converted (one per key
    unless a key landed twice at the same instant); the tie-break then runs
    on the converted text. The second window reuses the first one's
    partitioning, so there is no second shuffle.
    """
    w1 = Window.partitionBy(*key).orderBy(F.col(ts).desc_nulls_last())
    newest = rows.withColumn("_rank", F.rank().over(w1)).where(F.col("_rank") == 1).drop("_rank")
    converted = newest.withColumns({out: html_to_text(src, rows.sparkSession) for out, src in html_columns.items()})
    w2 = Window.partitionBy(*key).orderBy(*_column_order(columns))
    return (converted.withColumn("_rank", F.row_number().over(w2))
            .where(F.col("_rank") == 1).select(*columns, F.col(ts).alias("_ts")))


def _run_day(run_date: dt.date | str | None) -> Column:
    """The given run date, or the current one (UTC, as the session's zone is)."""
    return F.lit(str(run_date)).cast("date") if run_date else F.current_date()


def _meta(run_date: dt.date | str | None) -> dict[str, Column]:
    return {"ingestion_date": F.col("landed_date"),
            "processed_at": _run_day(run_date)}


# --- builders ----------------------------------------------------------------

def build_articles(versions: DataFrame, run_date) -> DataFrame:
    rows = versions.where(F.col("source_article_id").isNotNull()).select(
        article_key().alias("article_id"), "source_system", "source_article_id",
        F.col("article_url").alias("url"), "headline",
        instant("published").alias("publication_date"), section_key().alias("section_id"),
        F.lit(True).alias("is_live"), whole_number("wordcount").alias("wordcount"),
        *[v.alias(k) for k, v in _meta(run_date).items()], F.col("ingested_ts").alias("_ts"))
    return latest_per_key(rows, ["article_id"], ARTICLES.columns)


def build_sections(versions: DataFrame, run_date) -> DataFrame:
    rows = versions.where(F.col("section_key").isNotNull()).select(
        section_key().alias("section_id"), "source_system",
        F.col("section_key").alias("source_section_id"), "section_name", "subsection_name",
        *[v.alias(k) for k, v in _meta(run_date).items()], F.col("ingested_ts").alias("_ts"))
    return latest_per_key(rows, ["section_id"], SECTIONS.columns)


def build_article_content(versions: DataFrame, run_date) -> DataFrame:
    rows = versions.where(F.col("has_content") & F.col("source_article_id").isNotNull()).select(
        article_key().alias("article_id"), "source_system",
        F.col("body").alias("_body"), F.col("summary").alias("_summary"),
        F.col("trail").alias("_trail"), instant("last_modified").alias("last_modified"),
        *[v.alias(k) for k, v in _meta(run_date).items()], F.col("ingested_ts").alias("_ts"))
    return latest_then_convert(rows, ["article_id"], ARTICLE_CONTENT.columns, {
        "body_text": "_body", "summary_text": "_summary", "trail_text": "_trail"})


def author_mentions(versions: DataFrame) -> DataFrame:
    return versions.select(
        "source_system", "source_article_id", "landed_date", "ingested_ts",
        *[c for c in ROW_LINEAGE if c in versions.columns],
        F.explode("authors").alias("m")).select("*", "m.*").drop("m")


def tag_mentions(versions: DataFrame) -> DataFrame:
    return versions.select(
        "source_system", "source_article_id", "landed_date", "ingested_ts",
        *[c for c in ROW_LINEAGE if c in versions.columns],
        F.explode("tags").alias("m")).select("*", "m.*").drop("m")


def media_mentions(versions: DataFrame) -> DataFrame:
    return versions.select(
        "source_system", "source_article_id", "landed_date", "ingested_ts",
        *[c for c in ROW_LINEAGE if c in versions.columns],
        F.explode("media").alias("m")).select("*", "m.*").drop("m")


# Lineage columns carried into mentions so repeats can be told apart.
ROW_LINEAGE = ["source", "ingestion_date", "section", "page", "ingested_at", "url", "_fp",
               "position"]


def build_authors(versions: DataFrame, run_date) -> DataFrame:
    rows = author_mentions(versions).where(F.col("source_author_id").isNotNull()).select(
        surrogate_key("source_system", "source_author_id").alias("author_id"), "source_system",
        "source_author_id", "first_name", "last_name", F.col("bio").alias("_bio"),
        "twitter_handle", *[v.alias(k) for k, v in _meta(run_date).items()],
        F.col("ingested_ts").alias("_ts"))
    return latest_then_convert(rows, ["author_id"], AUTHORS.columns, {"bio": "_bio"})


def build_tags(versions: DataFrame, run_date) -> DataFrame:
    rows = tag_mentions(versions).where(
        F.col("tag_type").isNotNull() & F.col("tag_value").isNotNull()).select(
        surrogate_key("source_system", "tag_type", "tag_value").alias("tag_id"), "source_system",
        "tag_type", "tag_value", *[v.alias(k) for k, v in _meta(run_date).items()],
        F.col("ingested_ts").alias("_ts"))
    return latest_per_key(rows, ["tag_id"], TAGS.columns)


def _pairs(rows: DataFrame, other: str, run_date) -> DataFrame:
    """One row per (article, other) pair; the date of the latest version carrying it.

    A hash aggregate with map-side partial aggregation: a pair repeated on
    many pages shrinks to one row per task before the shuffle.
    """
    return (rows.groupBy("article_id", other, "source_system")
            .agg(F.max("ingested_ts").alias("_ts"))
            .select("article_id", other, "source_system", utc_date("_ts").alias("ingestion_date"),
                    _run_day(run_date).alias("processed_at"), "_ts"))


def build_article_authors(versions: DataFrame, run_date) -> DataFrame:
    rows = author_mentions(versions).where(
        F.col("source_article_id").isNotNull() & F.col("source_author_id").isNotNull()).select(
        article_key().alias("article_id"),
        surrogate_key("source_system", "source_author_id").alias("author_id"),
        "source_system", "ingested_ts")
    return _pairs(rows, "author_id", run_date)


def build_article_tags(versions: DataFrame, run_date) -> DataFrame:
    rows = tag_mentions(versions).where(
        F.col("source_article_id").isNotNull() & F.col("linked")
        & F.col("tag_type").isNotNull() & F.col("tag_value").isNotNull()).select(
        article_key().alias("article_id"),
        surrogate_key("source_system", "tag_type", "tag_value").alias("tag_id"),
        "source_system", "ingested_ts")
    return _pairs(rows, "tag_id", run_date)


def build_article_media(versions: DataFrame, run_date) -> DataFrame:
    rows = media_mentions(versions).where(
        F.col("source_article_id").isNotNull() & F.col("media_url").isNotNull()).select(
        surrogate_key("source_system", "source_article_id", "media_url").alias("media_id"),
        article_key().alias("article_id"), "source_system", "media_type", "media_url",
        "mime_type", "caption", "credit", F.lit(None).cast(I).alias("position"),
        F.lit(None).cast(B).alias("is_primary"), whole_number("width").alias("width"),
        whole_number("height").alias("height"), "relation",
        F.lit(None).cast(I).alias("duration_seconds"), F.lit(None).cast(S).alias("thumbnail_url"),
        *[v.alias(k) for k, v in _meta(run_date).items()], F.col("ingested_ts").alias("_ts"))
    return latest_per_key(rows, ["media_id"], ARTICLE_MEDIA.columns)


def build_sources(bronze: DataFrame, run_date, adapters=ADAPTERS) -> DataFrame:
    """One row per publisher seen in bronze: display name and latest endpoint.

    Only rows whose payload is a JSON object count. A window per publisher is
    safe here: the per-task group limit leaves one row per publisher and task
    before the shuffle.
    """
    names = F.create_map(*[x for a in adapters for x in (F.lit(a.source_system), F.lit(a.display_name))])
    ts = instant("ingested_at")
    rows = (bronze.where(is_json_object(F.col("response_payload")))
            .select("source_system", "url", ts.alias("_ts")))
    w = Window.partitionBy("source_system").orderBy(F.col("_ts").desc_nulls_last(),
                                                    F.col("url").asc_nulls_last())
    latest = rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return latest.select(
        "source_system", names[F.col("source_system")].alias("source_name"),
        F.col("url").alias("api_url"), utc_date("_ts").alias("ingestion_date"),
        _run_day(run_date).alias("processed_at"), "_ts")


BUILDERS = {
    "articles": build_articles,
    "article_content": build_article_content,
    "sections": build_sections,
    "authors": build_authors,
    "tags": build_tags,
    "article_authors": build_article_authors,
    "article_tags": build_article_tags,
    "article_media": build_article_media,
}


def build_tables(versions: DataFrame, bronze: DataFrame, run_date,
                 names: list[str] | None = None) -> dict[str, DataFrame]:
    """All nine tables (or the named ones) as lazy DataFrames over shared versions."""
    names = names or list(CONTRACTS)
    out = {}
    for name in names:
        if name == "sources":
            out[name] = build_sources(bronze, run_date)
        elif name in BUILDERS:
            out[name] = BUILDERS[name](versions, run_date)
        else:
            raise ValueError(f"no silver table named {name!r}")
    return out


def null_key_mentions(versions: DataFrame) -> DataFrame:
    """Per version, how many mentions of each entity a null key part sets aside.

    Counted inside each row with array functions, so no mention is exploded.
    Columns: the version's lineage, then article, tag, author, media counts.
    """
    return versions.select(
        *[c for c in ["source", "ingestion_date", "section", "page", "ingested_at",
                      "source_system", "url", "_fp", "position", "landed_date"]
          if c in versions.columns],
        F.when(F.col("source_article_id").isNull(), 1).otherwise(0).alias("article"),
        F.size(F.filter("tags", lambda t: t["tag_type"].isNull() | t["tag_value"].isNull())).alias("tag"),
        F.size(F.filter("authors", lambda a: a["source_author_id"].isNull())).alias("author"),
        F.size(F.filter("media", lambda m: m["media_url"].isNull())).alias("media"),
    )
