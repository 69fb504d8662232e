"""Clusters and near-duplicates: articles sharing media, co-author groups, syndicated copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.keys import surrogate_key
from inkstream.operators.graph import bipartite_components, sized_components
from inkstream.operators.silver import media_mentions
from inkstream.operators.similarity import near_duplicates
from inkstream.operators.versions import explode_versions
from inkstream.plans.common import bronze, read
from inkstream.plans.silver import _ELEMENTS_SQL, _LINK_MENTIONS_SQL


def media_clusters(versions: DataFrame) -> DataFrame:
    """Articles grouped into components connected through shared media URLs."""
    edges = (media_mentions(versions.where(F.col("source_article_id").isNotNull()))
             .where(F.col("media_url").isNotNull())
             .select(surrogate_key("source_system", "source_article_id").alias("article_id"),
                     "media_url"))
    labels = bipartite_components(edges, "article_id", "media_url")
    return sized_components(labels, "article_id")


def shared_media_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of articles connected through shared images, over all landings."""
    return media_clusters(explode_versions(bronze(spark, root)))


def coauthor_groups(article_authors: DataFrame) -> DataFrame:
    """Authors connected by co-writing, with component size and articles."""
    links = article_authors.select("article_id", "author_id").distinct()
    labels = bipartite_components(links, "author_id", "article_id")
    groups = sized_components(labels, "author_id")
    articles = (links.join(labels, "author_id").groupBy("component")
                .agg(F.count_distinct("article_id").alias("articles"))
                .withColumnRenamed("component", "component_id"))
    return groups.join(articles, "component_id").select(
        "author_id", "component_id", "component_size", "articles")


def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of authors connected by co-writing articles."""
    return coauthor_groups(read(spark, root, "silver_article_authors"))


def near_duplicate_articles(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of stored articles with nearly the same body text (exact Jaccard >= threshold)."""
    content = read(spark, root, "silver_content").where(
        F.col("body_text").isNotNull() & (F.length("body_text") > 0))
    return near_duplicates(content, "article_id", "body_text", threshold)


# --- checking SQL (DuckDB, over the same tables registered as views) ----------------
# Reachability by a recursive query over node pairs: simple to state, fine for
# checking on small tables, and unlike the Spark jobs above quadratic in a hub.

COAUTHOR_COMPONENTS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT article_id, author_id FROM silver_article_authors),
edges AS (SELECT DISTINCT a.author_id AS x, b.author_id AS y FROM l a JOIN l b ON a.article_id = b.article_id),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
comp AS (SELECT x AS author_id, min(y) AS component_id, count(DISTINCT y) AS component_size
         FROM reach GROUP BY x),
arts AS (SELECT c.component_id, count(DISTINCT l.article_id) AS articles
         FROM comp c JOIN l ON l.author_id = c.author_id GROUP BY c.component_id)
SELECT c.author_id, c.component_id, c.component_size, a.articles
FROM comp c JOIN arts a ON a.component_id = c.component_id
WHERE c.component_size >= 2
"""

SHARED_MEDIA_COMPONENTS_SQL = ("WITH RECURSIVE " + _ELEMENTS_SQL + "," + _LINK_MENTIONS_SQL + """,
l AS (SELECT DISTINCT md5(concat_ws('||', source_system, sid)) AS article_id, media_url
      FROM mediam WHERE sid IS NOT NULL AND media_url IS NOT NULL),
edges AS (SELECT DISTINCT a.article_id AS x, b.article_id AS y FROM l a JOIN l b ON a.media_url = b.media_url),
reach(x, y) AS (SELECT x, y FROM edges UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
comp AS (SELECT x AS article_id, min(y) AS component_id, count(DISTINCT y) AS component_size
         FROM reach GROUP BY x)
SELECT article_id, component_id, component_size FROM comp WHERE component_size >= 2
""")
