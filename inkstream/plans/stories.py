"""Running stories: articles of all publishers that report on the same matter, one following another.

Articles are linked if their texts are similar and they came out close together;
a story is whatever links join. As for related coverage, articles are compared
in blocks: time is cut into stretches as long as the window, a stretch into
blocks of as many words as a task can take, and each block meets those of its
own stretch and the next.

What a meeting of two blocks returns is not each similar pair, of which many
copies of one text have very many, but one link for each article: to the first
one of those that the meeting joins it with. That gives the same stories.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream.functions.times import hours_between
from inkstream.operators.graph import components
from inkstream.plans.common import materialize
from inkstream.plans.gold import SCORING_SQL, _scored
from inkstream.plans.related import BLOCK, HOUR, WINDOW_HOURS, article_vectors, close, cosines, tiles

MIN_SIMILARITY = 0.3


def joined(similar: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the first node that links lead to."""
    first = np.arange(len(similar))
    while True:
        reached = np.minimum(first, np.where(similar, first[None, :], len(first)).min(axis=1, initial=len(first)))
        reached = reached[reached]
        if (reached == first).all():
            return first
        first = reached


def tile_links(one: pd.DataFrame, other: pd.DataFrame, min_similarity: float, window_hours: int) -> np.ndarray:
    """Pairs of places: each article of two tiles (or one, given twice) with the first that links lead to."""
    linked = cosines(one, other) >= min_similarity
    linked &= np.abs(one["at"].to_numpy()[:, None] - other["at"].to_numpy()[None, :]) <= window_hours * HOUR
    places = one["place"].to_numpy()
    if one is not other:
        n = len(one)
        across, linked = linked, np.zeros((n + len(other),) * 2, bool)
        linked[:n, n:], linked[n:, :n] = across, across.T
        places = np.concatenate([places, other["place"].to_numpy()])
    first = joined(linked)
    moved = np.flatnonzero(first != np.arange(len(first)))
    return np.stack([places[moved], places[first[moved]]])


def first_linked(nodes: int, links: np.ndarray) -> np.ndarray:
    """For each node, the first node that ``links``, pairs of nodes, lead to."""
    first = np.arange(nodes)
    while True:
        least, reached = first[links].min(axis=0), first.copy()
        for side in links:
            np.minimum.at(reached, side, least)
        reached = reached[reached]
        if (reached == first).all():
            return first
        first = reached


def story_links(pair: pd.DataFrame, min_similarity: float, window_hours: int) -> pd.DataFrame:
    """Links (article_id, other_id) among the articles of two blocks, or within one."""
    pair = pair.sort_values("article_id", ignore_index=True)
    pair["place"] = np.arange(len(pair))
    ones = tiles(pair[pair["block"] == pair["one"]])
    if pair["one"].iloc[0] == pair["other"].iloc[0]:
        meetings = [(one, other) for i, one in enumerate(ones) for other in ones[i:]]
    else:
        others = tiles(pair[pair["block"] == pair["other"]])
        meetings = [(one, other) for one in ones for other in others]
    links = [tile_links(one, other, min_similarity, window_hours) for one, other in meetings if close(one, other, window_hours)]
    first = first_linked(len(pair), np.concatenate([np.empty((2, 0), int), *links], axis=1))
    moved = np.flatnonzero(first != np.arange(len(first)))
    ids = pair["article_id"].to_numpy(object)
    return pd.DataFrame({"article_id": ids[moved], "other_id": ids[first[moved]]})


def time_blocks(articles: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """The articles (article_id, stretch, words) with their block's name, and the pairs of blocks (one, other) to compare."""
    sizes = articles.groupBy("stretch").agg(F.least(F.ceil(F.sum("words") / block), F.count(F.lit(1))).alias("parts"))
    name = F.concat_ws("/", "stretch", "part")
    placed = (articles.join(sizes, "stretch").withColumn("part", F.pmod(F.xxhash64("article_id"), F.col("parts")))
              .select("article_id", name.alias("block")))
    blocks = sizes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    ones = blocks.select(name.alias("one"), F.col("stretch").alias("from"), F.col("part").alias("from_part"),
                         F.explode(F.array(F.col("stretch"), F.col("stretch") + 1)).alias("stretch"))
    pairs = ones.join(blocks.select("stretch", "part", name.alias("other")), "stretch")
    return placed, pairs.where((F.col("from") != F.col("stretch")) | (F.col("from_part") <= F.col("part"))).select("one", "other")


def stories(scored: DataFrame, min_similarity: float = MIN_SIMILARITY, window_hours: int = WINDOW_HOURS,
            block: int = BLOCK) -> DataFrame:
    """Each article with its story, its place there and the hours since the story began.

    Articles without a publication date, or similar to none, are stories of their own.
    """
    at = F.unix_micros("publication_date")
    dated = materialize(
        scored.where(F.col("publication_date").isNotNull())
        .select("article_id", at.alias("at"), F.floor(at / (window_hours * HOUR)).alias("stretch"))
        .join(article_vectors(scored), "article_id"), "article-vectors")
    placed, pairs = time_blocks(dated.select("article_id", "stretch", F.size("terms").alias("words")), block)
    meetings = pairs.select("one", "other", F.explode(F.array_distinct(F.array("one", "other"))).alias("block"))
    rows = (placed.join(meetings, "block").join(dated, "article_id")
            .select("one", "other", "block", "article_id", "at", F.col("terms.token").alias("tokens"), F.col("terms.weight").alias("weights")))
    links = materialize(rows.groupBy("one", "other").applyInPandas(
        lambda pair: story_links(pair, min_similarity, window_hours), "article_id string, other_id string"), "story-links")
    found = components(links, "article_id", "other_id").select(F.col("node").alias("article_id"), F.col("component").alias("story_id"))
    named = (scored.select("article_id", "source_system", "publication_date").join(found, "article_id", "left")
             .withColumn("story_id", F.coalesce("story_id", "article_id")))
    totals = named.groupBy("story_id").agg(F.count(F.lit(1)).alias("articles"), F.count_distinct("source_system").alias("sources"),
                                           F.min("publication_date").alias("begun"))
    order = Window.partitionBy("story_id").orderBy("publication_date", "article_id")
    return named.join(totals, "story_id").select(
        "article_id", "story_id", "articles", "sources", F.row_number().over(order).alias("position"),
        hours_between("publication_date", "begun").alias("hours_after_first"))


def news_stories(spark: SparkSession, root: str, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The running stories that all stored articles belong to."""
    return stories(_scored(spark, root), min_similarity)


# --- checking SQL (DuckDB, over the same tables registered as views) --------------

NEWS_STORIES_SQL = "WITH RECURSIVE " + SCORING_SQL + """,
tf AS (SELECT article_id, token, count(*) AS tf FROM toks WHERE token IS NOT NULL GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
n AS (SELECT count(*) AS n FROM scored),
w AS (SELECT tf.article_id, tf.token, tf.tf * ln(n.n / df.df) AS w FROM tf JOIN df ON df.token = tf.token CROSS JOIN n),
v AS (SELECT article_id, token, w / sqrt(sum(w * w) OVER (PARTITION BY article_id)) AS w FROM w WHERE w > 0),
near AS (
  SELECT a.article_id AS a, b.article_id AS b FROM scored a JOIN scored b ON a.article_id <> b.article_id
  WHERE abs(epoch_us(b.publication_date) - epoch_us(a.publication_date)) <= 72 * 3600000000),
links AS (SELECT p.a, p.b FROM near p JOIN v x ON x.article_id = p.a JOIN v y ON y.article_id = p.b AND y.token = x.token
          GROUP BY p.a, p.b HAVING round(sum(x.w * y.w), 9) >= 0.3),
reach AS (SELECT article_id AS a, article_id AS b FROM scored
          UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
named AS (SELECT s.article_id, s.source_system, s.publication_date, min(r.b) AS story_id
          FROM scored s JOIN reach r ON r.a = s.article_id GROUP BY ALL),
t AS (SELECT story_id, count(*) AS articles, count(DISTINCT source_system) AS sources, min(publication_date) AS begun
      FROM named GROUP BY story_id)
SELECT n.article_id, n.story_id, t.articles, t.sources,
       CAST(row_number() OVER (PARTITION BY n.story_id ORDER BY n.publication_date, n.article_id) AS INTEGER) AS position,
       (epoch_us(n.publication_date) - epoch_us(t.begun)) / 3600000000 AS hours_after_first
FROM named n JOIN t ON t.story_id = n.story_id
"""
