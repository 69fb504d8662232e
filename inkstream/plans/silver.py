"""Silver jobs: landed pages to the nine typed tables.

Each ``load_*`` job reads every landed page, keeps the current version of
each key and writes the table (partitioned by ``ingestion_date`` where the
table contract says so) under the shared work folder, then returns what it
reads back. Rows with a null key part are set aside and counted in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.html import html_to_text as html_text
from inkstream.functions.times import utc_date
from inkstream.operators.silver import build_tables, contract, null_key_mentions
from inkstream.operators.versions import dedupe_versions, explode_results as explode_results_op
from inkstream.operators.versions import explode_versions, version_headers
from inkstream.plans.common import DEFAULT_RUN_DATE, bronze, materialize, read, work_dir
from inkstream.sources.storage import write_table

def null_key_counts(versions: DataFrame) -> DataFrame:
    """Rows set aside for a null key part, per source, landing day and entity."""
    per_version = null_key_mentions(versions)
    distinct = dedupe_versions(per_version)
    long = distinct.select(
        "source_system", F.col("landed_date").alias("ingestion_date"),
        F.explode(F.array(*[F.struct(F.lit(e).alias("entity"), F.col(e).alias("rows"))
                            for e in ("article", "tag", "author", "media")])).alias("x"))
    return (long.groupBy("source_system", "ingestion_date", F.col("x.entity").alias("entity"))
            .agg(F.sum("x.rows").cast("bigint").alias("rows"))
            .where(F.col("rows") > 0))


def null_key_report(spark: SparkSession, root: str) -> DataFrame:
    """How many rows the silver load sets aside for a null key part."""
    return null_key_counts(explode_versions(bronze(spark, root)))


def explode_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per article element of every landed page, with its lineage."""
    return explode_results_op(bronze(spark, root))


def load_table(spark: SparkSession, root: str, name: str, run_date=DEFAULT_RUN_DATE,
               out_path: str | None = None) -> DataFrame:
    """Build one silver table from all landed pages, write it, and return it.

    Rows set aside for a null key part are counted by ``null_key_report``.
    """
    pages = bronze(spark, root)
    c = contract(name)
    out_path = out_path or work_dir(spark, name)
    write_table(c.align(build_tables(explode_versions(pages), pages, run_date, [name])[name]), out_path, c.partition_by)
    return c.align(spark.read.parquet(out_path))


def load_articles(spark, root):
    """Typed articles: one current row per article of all landed pages."""
    return load_table(spark, root, "articles")


def load_sections(spark, root):
    """Sections dimension: one row per source and section key."""
    return load_table(spark, root, "sections")


def load_article_content(spark, root):
    """Article text: body, summary and trail converted from HTML, plus last-modified time."""
    return load_table(spark, root, "article_content")


def load_authors(spark, root):
    """Authors from Guardian contributor tags and NYT bylines, names normalized."""
    return load_table(spark, root, "authors")


def load_tags(spark, root):
    """Tags, keywords and taxonomy labels, case and padding variants merged."""
    return load_table(spark, root, "tags")


def load_article_authors(spark, root):
    """Article-author bridge, one row per pair."""
    return load_table(spark, root, "article_authors")


def load_article_tags(spark, root):
    """Article-tag bridge for non-contributor tags, keyed like the tags table."""
    return load_table(spark, root, "article_tags")


def load_article_media(spark, root):
    """Media from Guardian element assets and NYT multimedia, one row per article and URL."""
    return load_table(spark, root, "article_media")


def load_sources(spark, root):
    """Sources dimension: one row per publisher seen in bronze."""
    return load_table(spark, root, "sources")


def section_volume(articles: DataFrame, sections: DataFrame) -> DataFrame:
    """Articles and words per section and UTC publication day.

    Articles are aggregated first and joined to the sections dimension
    afterwards, so the join sees one row per section and day. Both sides are
    derived from the same scan here, so no size is known before it runs;
    adaptive execution measures the aggregated sides and broadcasts the
    smaller one at run time.
    """
    daily = (articles.where(F.col("publication_date").isNotNull())
             .groupBy("section_id", utc_date("publication_date").alias("day"), "source_system")
             .agg(F.count(F.lit(1)).alias("articles"),
                  F.coalesce(F.sum("wordcount"), F.lit(0)).cast("bigint").alias("words"),
                  F.count_if(F.col("wordcount").isNull()).alias("articles_without_count")))
    names = sections.select("section_id", "section_name")
    return daily.join(names, "section_id", "left").select(
        "section_id", "day", "source_system", "section_name", "articles", "words",
        "articles_without_count")


def daily_section_volume(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """How many articles and words each section published per day, from landed pages.

    Page payloads are parsed once: the narrow version headers are written to
    the work folder and both the articles and the sections are built from them.
    """
    pages = bronze(spark, root)
    headers = materialize(version_headers(explode_versions(pages)), "version_headers")
    tables = build_tables(headers, pages, run_date, ["articles", "sections"])
    return section_volume(tables["articles"], tables["sections"])


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Convert stored raw web pages from HTML to plain text."""
    pages = read(spark, root, "pages")
    return pages.select("page_id", html_text("html", spark).alias("text"))


# Checking SQL for html_to_text (DuckDB): a regular-expression recipe that
# agrees with the HTML parser on the stored web pages (not on HTML in general).
HTML_TO_TEXT_SQL = r"""
WITH stripped AS (
  SELECT page_id, html,
         regexp_replace(html, '(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>', ' ', 'g')
           AS t
  FROM pages),
decoded AS (
  SELECT page_id, html,
         regexp_replace(replace(replace(replace(t, '&middot;', '·'), '&copy;', '©'), '&quot;', '"'),
                        '&amp;?', '&', 'g') AS t
  FROM stripped)
SELECT page_id,
       CASE WHEN html IS NULL OR html = '' THEN ''
            ELSE trim(regexp_replace(t, '\s+', ' ', 'g'), ' ') END AS text
FROM decoded
"""


# Checking SQL (DuckDB) for the article elements of every landing, shared by
# explode_results, load_articles and load_sections.
_ELEMENTS_SQL = """
b AS (SELECT DISTINCT * FROM bronze_pages),
v AS (
  SELECT *, TRY_CAST(ingested_at AS TIMESTAMPTZ) AS ts,
         CASE WHEN json_valid(response_payload) THEN response_payload END AS j,
         CASE source_system WHEN 'the_guardian' THEN '$.response.results'
                            WHEN 'new_york_times' THEN '$.response.docs'
                            WHEN 'washington_post' THEN '$.items' END AS result_path
  FROM b),
e AS (
  SELECT v.*, CAST(t.key AS INTEGER) + 1 AS position, t.value AS el
  FROM v, json_each(v.j, v.result_path) AS t
  WHERE json_type(v.j) = 'OBJECT' AND json_type(v.j, v.result_path) = 'ARRAY'),
x AS (
  SELECT *,
    CASE source_system WHEN 'the_guardian' THEN json_extract_string(el, '$.id')
                       WHEN 'new_york_times' THEN coalesce(json_extract_string(el, '$.id'),
                                                           json_extract_string(el, '$._id'))
                       ELSE json_extract_string(el, '$._id') END AS sid,
    CASE source_system WHEN 'the_guardian' THEN json_extract_string(el, '$.apiUrl')
                       WHEN 'new_york_times' THEN json_extract_string(el, '$.web_url') END AS article_url,
    CASE source_system WHEN 'the_guardian' THEN json_extract_string(el, '$.fields.headline')
                       WHEN 'new_york_times' THEN json_extract_string(el, '$.headline.main')
                       ELSE json_extract_string(el, '$.headlines.basic') END AS headline,
    CASE source_system WHEN 'the_guardian' THEN json_extract_string(el, '$.webPublicationDate')
                       WHEN 'new_york_times' THEN json_extract_string(el, '$.pub_date')
                       ELSE coalesce(json_extract_string(el, '$.publish_date'),
                                     json_extract_string(el, '$.display_date')) END AS published,
    CASE source_system
      WHEN 'the_guardian' THEN json_extract_string(el, '$.sectionId')
      WHEN 'new_york_times' THEN lower(trim(json_extract_string(el, '$.section_name'), ' '))
        || CASE WHEN json_extract_string(el, '$.subsection_name') IS NOT NULL
                THEN '/' || lower(trim(json_extract_string(el, '$.subsection_name'), ' ')) ELSE '' END
      ELSE section END AS section_key,
    CASE source_system WHEN 'the_guardian' THEN json_extract_string(el, '$.sectionName')
                       WHEN 'new_york_times' THEN json_extract_string(el, '$.section_name') END
      AS section_name,
    CASE source_system WHEN 'new_york_times' THEN json_extract_string(el, '$.subsection_name') END
      AS subsection_name,
    CASE source_system WHEN 'the_guardian' THEN json_extract_string(el, '$.fields.wordcount') END
      AS wordcount_text
  FROM e)
"""

EXPLODE_RESULTS_SQL = "WITH " + _ELEMENTS_SQL + """
SELECT source_system, ts AS ingested_at, CAST(timezone('UTC', ts) AS DATE) AS ingestion_date,
       section, page, url, position, sid AS source_article_id
FROM x
"""

LOAD_ARTICLES_SQL = "WITH " + _ELEMENTS_SQL + """,
r AS (
  SELECT md5(concat_ws('||', source_system, sid)) AS article_id, source_system,
         sid AS source_article_id, article_url AS url, headline,
         TRY_CAST(published AS TIMESTAMPTZ) AS publication_date,
         md5(concat_ws('||', source_system, section_key)) AS section_id, true AS is_live,
         CASE WHEN regexp_full_match(wordcount_text, '[0-9]+') THEN TRY_CAST(wordcount_text AS INTEGER) END
           AS wordcount,
         CAST(timezone('UTC', ts) AS DATE) AS ingestion_date, CAST(timezone('UTC', now()) AS DATE) AS processed_at, ts
  FROM x WHERE sid IS NOT NULL),
k AS (SELECT *, row_number() OVER (
        PARTITION BY article_id
        ORDER BY ts DESC NULLS LAST, article_id, source_system, source_article_id, url NULLS LAST,
                 headline NULLS LAST, publication_date NULLS LAST, section_id, is_live,
                 wordcount NULLS LAST, ingestion_date NULLS LAST, processed_at) AS rn
      FROM r)
SELECT article_id, source_system, source_article_id, url, headline, publication_date, section_id,
       is_live, wordcount, ingestion_date, processed_at
FROM k WHERE rn = 1
"""

LOAD_SECTIONS_SQL = "WITH " + _ELEMENTS_SQL + """,
r AS (
  SELECT md5(concat_ws('||', source_system, section_key)) AS section_id, source_system,
         section_key AS source_section_id, section_name, subsection_name,
         CAST(timezone('UTC', ts) AS DATE) AS ingestion_date, CAST(timezone('UTC', now()) AS DATE) AS processed_at, ts
  FROM x WHERE section_key IS NOT NULL),
k AS (SELECT *, row_number() OVER (
        PARTITION BY section_id
        ORDER BY ts DESC NULLS LAST, section_id, source_system, source_section_id,
                 section_name NULLS LAST, subsection_name NULLS LAST, ingestion_date NULLS LAST,
                 processed_at) AS rn
      FROM r)
SELECT section_id, source_system, source_section_id, section_name, subsection_name, ingestion_date,
       processed_at
FROM k WHERE rn = 1
"""

DAILY_SECTION_VOLUME_SQL = (
    "WITH articles AS (" + LOAD_ARTICLES_SQL + "), sections AS (" + LOAD_SECTIONS_SQL + """),
d AS (SELECT section_id, CAST(timezone('UTC', publication_date) AS DATE) AS day, source_system,
             count(*) AS articles, CAST(coalesce(sum(wordcount), 0) AS BIGINT) AS words,
             count(*) FILTER (WHERE wordcount IS NULL) AS articles_without_count
      FROM articles WHERE publication_date IS NOT NULL GROUP BY ALL)
SELECT d.section_id, d.day, d.source_system, s.section_name, d.articles, d.words, d.articles_without_count
FROM d LEFT JOIN sections s ON s.section_id = d.section_id
""")

LOAD_TAGS_SQL = "WITH " + _ELEMENTS_SQL + """,
m AS (
  SELECT x.source_system, x.ts,
         CASE x.source_system WHEN 'the_guardian' THEN json_extract_string(t.value, '$.type')
                              WHEN 'new_york_times' THEN json_extract_string(t.value, '$.name')
                              ELSE 'keyword' END AS tag_type,
         lower(trim(CASE x.source_system WHEN 'the_guardian' THEN json_extract_string(t.value, '$.webTitle')
                                         WHEN 'new_york_times' THEN json_extract_string(t.value, '$.value')
                                         ELSE json_extract_string(t.value, '$.text') END, ' ')) AS tag_value
  FROM x, json_each(x.el, CASE x.source_system WHEN 'the_guardian' THEN '$.tags'
                                               WHEN 'new_york_times' THEN '$.keywords'
                                               ELSE '$.taxonomy.tags' END) AS t
  WHERE json_type(x.el, CASE x.source_system WHEN 'the_guardian' THEN '$.tags'
                                             WHEN 'new_york_times' THEN '$.keywords'
                                             ELSE '$.taxonomy.tags' END) = 'ARRAY'),
r AS (SELECT md5(concat_ws('||', source_system, tag_type, tag_value)) AS tag_id, source_system, tag_type,
             tag_value, CAST(timezone('UTC', ts) AS DATE) AS ingestion_date,
             CAST(timezone('UTC', now()) AS DATE) AS processed_at, ts
      FROM m WHERE tag_type IS NOT NULL AND tag_value IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY tag_id ORDER BY ts DESC NULLS LAST, tag_id, source_system,
                                   tag_type, tag_value, ingestion_date NULLS LAST) AS rn FROM r)
SELECT tag_id, source_system, tag_type, tag_value, ingestion_date, processed_at FROM k WHERE rn = 1
"""

_LINK_MENTIONS_SQL = """
tagm AS (
  SELECT x.source_system, x.sid, x.ts, x.source, x.ingestion_date AS folder_date, x.section, x.page,
         x.ingested_at, x.url, x.position, x.request, x.response_payload,
         CASE x.source_system WHEN 'the_guardian' THEN json_extract_string(t.value, '$.type')
                              WHEN 'new_york_times' THEN json_extract_string(t.value, '$.name')
                              ELSE 'keyword' END AS tag_type,
         lower(trim(CASE x.source_system WHEN 'the_guardian' THEN json_extract_string(t.value, '$.webTitle')
                                         WHEN 'new_york_times' THEN json_extract_string(t.value, '$.value')
                                         ELSE json_extract_string(t.value, '$.text') END, ' ')) AS tag_value
  FROM x, json_each(x.el, CASE x.source_system WHEN 'the_guardian' THEN '$.tags'
                                               WHEN 'new_york_times' THEN '$.keywords'
                                               ELSE '$.taxonomy.tags' END) AS t
  WHERE json_type(x.el, CASE x.source_system WHEN 'the_guardian' THEN '$.tags'
                                             WHEN 'new_york_times' THEN '$.keywords'
                                             ELSE '$.taxonomy.tags' END) = 'ARRAY'),
authm AS (
  SELECT x.source_system, x.sid, x.ts, x.source, x.ingestion_date AS folder_date, x.section, x.page,
         x.ingested_at, x.url, x.position, x.request, x.response_payload,
         json_extract_string(t.value, '$.id') AS source_author_id
  FROM x, json_each(x.el, '$.tags') AS t
  WHERE x.source_system = 'the_guardian' AND json_type(x.el, '$.tags') = 'ARRAY'
    AND json_extract_string(t.value, '$.type') = 'contributor'
  UNION ALL
  SELECT x.source_system, x.sid, x.ts, x.source, x.ingestion_date, x.section, x.page,
         x.ingested_at, x.url, x.position, x.request, x.response_payload,
         lower(trim(json_extract_string(p.value, '$.firstname'), ' ')) || '-'
           || lower(trim(json_extract_string(p.value, '$.lastname'), ' '))
  FROM x, json_each(x.el, '$.byline.person') AS p
  WHERE x.source_system = 'new_york_times' AND json_type(x.el, '$.byline.person') = 'ARRAY'),
mediam AS (
  SELECT x.source_system, x.sid, x.ts, x.source, x.ingestion_date AS folder_date, x.section, x.page,
         x.ingested_at, x.url, x.position, x.request, x.response_payload,
         json_extract_string(a.value, '$.type') AS media_type, json_extract_string(a.value, '$.file') AS media_url,
         json_extract_string(a.value, '$.mimeType') AS mime_type,
         json_extract_string(a.value, '$.typeData.caption') AS caption,
         json_extract_string(a.value, '$.typeData.credit') AS credit,
         json_extract_string(a.value, '$.typeData.width') AS width,
         json_extract_string(a.value, '$.typeData.height') AS height,
         json_extract_string(el2.value, '$.relation') AS relation
  FROM x, json_each(x.el, '$.elements') AS el2, json_each(el2.value, '$.assets') AS a
  WHERE x.source_system = 'the_guardian' AND json_type(x.el, '$.elements') = 'ARRAY'
    AND json_type(el2.value, '$.assets') = 'ARRAY'
  UNION ALL
  SELECT x.source_system, x.sid, x.ts, x.source, x.ingestion_date, x.section, x.page,
         x.ingested_at, x.url, x.position, x.request, x.response_payload,
         json_extract_string(m.value, '$.type'), json_extract_string(m.value, '$.url'), NULL,
         json_extract_string(m.value, '$.caption'), json_extract_string(m.value, '$.credit'),
         json_extract_string(m.value, '$.width'), json_extract_string(m.value, '$.height'), NULL
  FROM x, json_each(x.el, '$.multimedia') AS m
  WHERE x.source_system = 'new_york_times' AND json_type(x.el, '$.multimedia') = 'ARRAY')
"""

LOAD_ARTICLE_TAGS_SQL = "WITH " + _ELEMENTS_SQL + "," + _LINK_MENTIONS_SQL + """
SELECT md5(concat_ws('||', source_system, sid)) AS article_id,
       md5(concat_ws('||', source_system, tag_type, tag_value)) AS tag_id, source_system,
       CAST(timezone('UTC', max(ts)) AS DATE) AS ingestion_date, CAST(timezone('UTC', now()) AS DATE) AS processed_at
FROM tagm
WHERE sid IS NOT NULL AND tag_type IS NOT NULL AND tag_value IS NOT NULL
  AND (source_system <> 'the_guardian' OR tag_type <> 'contributor')
GROUP BY 1, 2, 3
"""

LOAD_ARTICLE_AUTHORS_SQL = "WITH " + _ELEMENTS_SQL + "," + _LINK_MENTIONS_SQL + """
SELECT md5(concat_ws('||', source_system, sid)) AS article_id,
       md5(concat_ws('||', source_system, source_author_id)) AS author_id, source_system,
       CAST(timezone('UTC', max(ts)) AS DATE) AS ingestion_date, CAST(timezone('UTC', now()) AS DATE) AS processed_at
FROM authm
WHERE sid IS NOT NULL AND source_author_id IS NOT NULL
GROUP BY 1, 2, 3
"""

LOAD_ARTICLE_MEDIA_SQL = "WITH " + _ELEMENTS_SQL + "," + _LINK_MENTIONS_SQL + """,
r AS (
  SELECT md5(concat_ws('||', source_system, sid, media_url)) AS media_id,
         md5(concat_ws('||', source_system, sid)) AS article_id, source_system, media_type, media_url,
         mime_type, caption, credit, CAST(NULL AS INTEGER) AS position, CAST(NULL AS BOOLEAN) AS is_primary,
         CASE WHEN regexp_full_match(width, '[0-9]+') THEN TRY_CAST(width AS INTEGER) END AS width,
         CASE WHEN regexp_full_match(height, '[0-9]+') THEN TRY_CAST(height AS INTEGER) END AS height,
         relation, CAST(NULL AS INTEGER) AS duration_seconds, CAST(NULL AS VARCHAR) AS thumbnail_url,
         CAST(timezone('UTC', ts) AS DATE) AS ingestion_date, CAST(timezone('UTC', now()) AS DATE) AS processed_at, ts
  FROM mediam WHERE sid IS NOT NULL AND media_url IS NOT NULL),
k AS (SELECT *, row_number() OVER (
        PARTITION BY media_id
        ORDER BY ts DESC NULLS LAST, media_id, article_id, source_system, media_type NULLS LAST, media_url,
                 mime_type NULLS LAST, caption NULLS LAST, credit NULLS LAST, width NULLS LAST,
                 height NULLS LAST, relation NULLS LAST, ingestion_date NULLS LAST) AS rn
      FROM r)
SELECT media_id, article_id, source_system, media_type, media_url, mime_type, caption, credit, position,
       is_primary, width, height, relation, duration_seconds, thumbnail_url, ingestion_date, processed_at
FROM k WHERE rn = 1
"""

NULL_KEY_REPORT_SQL = "WITH " + _ELEMENTS_SQL + "," + _LINK_MENTIONS_SQL + """,
counts AS (
  SELECT source_system, CAST(timezone('UTC', ts) AS DATE) AS ingestion_date, 'article' AS entity,
         count(*) FILTER (WHERE sid IS NULL) AS rows FROM x GROUP BY ALL
  UNION ALL
  SELECT source_system, CAST(timezone('UTC', ts) AS DATE), 'tag',
         count(*) FILTER (WHERE tag_type IS NULL OR tag_value IS NULL) FROM tagm GROUP BY ALL
  UNION ALL
  SELECT source_system, CAST(timezone('UTC', ts) AS DATE), 'author',
         count(*) FILTER (WHERE source_author_id IS NULL) FROM authm GROUP BY ALL
  UNION ALL
  SELECT source_system, CAST(timezone('UTC', ts) AS DATE), 'media',
         count(*) FILTER (WHERE media_url IS NULL) FROM mediam GROUP BY ALL)
SELECT source_system, ingestion_date, entity, CAST(sum(rows) AS BIGINT) AS rows
FROM counts GROUP BY ALL HAVING sum(rows) > 0
"""

LOAD_SOURCES_SQL = """
WITH d AS (SELECT DISTINCT * FROM bronze_pages),
v AS (SELECT *, CASE WHEN json_valid(response_payload) THEN response_payload END AS j FROM d),
k AS (SELECT source_system, url, TRY_CAST(ingested_at AS TIMESTAMPTZ) AS ts,
             row_number() OVER (PARTITION BY source_system
                                ORDER BY TRY_CAST(ingested_at AS TIMESTAMPTZ) DESC NULLS LAST, url ASC NULLS LAST)
               AS rn
      FROM v WHERE json_type(j) = 'OBJECT')
SELECT source_system,
       CASE source_system WHEN 'the_guardian' THEN 'The Guardian'
                          WHEN 'new_york_times' THEN 'The New York Times'
                          WHEN 'washington_post' THEN 'The Washington Post' END AS source_name,
       url AS api_url, CAST(timezone('UTC', ts) AS DATE) AS ingestion_date, CAST(timezone('UTC', now()) AS DATE) AS processed_at
FROM k WHERE rn = 1
"""
