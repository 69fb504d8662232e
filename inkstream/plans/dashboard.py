"""Figures a dashboard reads ready-made: sentiment and emotion for every mix of dimensions.

Articles are first counted per finest combination and emotion, which leaves a
small table; only that is summed up for the coarser levels. Distinct authors
don't add up, so their links are carried to every level and counted there.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.text import norm
from inkstream.functions.times import month_start, utc_date
from inkstream.operators import scoring
from inkstream.operators.sizing import broadcast_if_small
from inkstream.plans.common import materialize, read
from inkstream.plans.gold import SCORING_SQL, _gold, _lexicon, _scored

DIMENSIONS = {"source": "source_system", "section": "section", "month": "month"}
LEVELS = [names for size in range(len(DIMENSIONS), -1, -1) for names in combinations(DIMENSIONS, size)]
CELL = ["level", *DIMENSIONS.values()]


def at_every_level(rows: DataFrame) -> DataFrame:
    """Each row once per level, with the dimensions not in force set to null."""
    cells = F.array(*[F.struct(
        F.lit("+".join(level) or "total").alias("level"),
        *[F.when(F.lit(name in level), F.col(column)).alias(column) for name, column in DIMENSIONS.items()])
        for level in LEVELS])
    rest = [c for c in rows.columns if c not in CELL]
    return rows.select(F.explode(cells).alias("cell"), *rest).select("cell.*", *rest)


def cube_figures(articles: DataFrame, links: DataFrame) -> DataFrame:
    """The figures of every level and combination.

    ``articles`` holds a row per article with the dimensions, score, label and
    dominant_emotion; ``links`` holds article_id and author_id.
    """
    finest = articles.groupBy(*DIMENSIONS.values(), "dominant_emotion").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("score").alias("score"),
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"))
    sums = at_every_level(finest).groupBy(*CELL, "dominant_emotion").agg(
        *[F.sum(c).alias(c) for c in ("articles", "score", "positive", "negative")])
    figures = sums.groupBy(*CELL).agg(
        F.sum("articles").alias("articles"), (F.sum("score") / F.sum("articles")).alias("mean_score"),
        (F.sum("positive") / F.sum("articles")).alias("positive_share"),
        (F.sum("negative") / F.sum("articles")).alias("negative_share"),
        F.min(F.struct(-F.col("articles"), "dominant_emotion"))["dominant_emotion"].alias("top_emotion"))
    linked = (articles.join(links.select("article_id", "author_id"), "article_id")
              .select(*DIMENSIONS.values(), "author_id").distinct())
    authors = (at_every_level(linked).distinct().groupBy(*CELL).agg(F.count("author_id").alias("authors"))
               .select(F.struct(*CELL).alias("cell"), "authors"))
    return (figures.join(authors, F.struct(*CELL).eqNullSafe(F.col("cell")), "left")
            .select(*CELL, "articles", F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
                    "mean_score", "positive_share", "negative_share", "top_emotion"))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment and emotion per publisher, section and month, with all subtotals, as a gold dataset."""
    scored, lexicon = _scored(spark, root), _lexicon(spark, root)
    sections = broadcast_if_small(read(spark, root, "silver_sections").select("section_id", norm("section_name").alias("section")))
    articles = (scoring.sentiment(scored, lexicon, carry=("publication_date", "section_id"))
                .join(scoring.dominant_emotion(scoring.emotions(scored, lexicon)), "article_id")
                .join(sections, "section_id", "left")
                .withColumn("month", month_start(utc_date("publication_date"))))
    # Written, as both the figures and the author counts read it.
    articles = materialize(articles.select("article_id", *DIMENSIONS.values(), "score", "label", "dominant_emotion"),
                           "dashboard_articles")
    return _gold(cube_figures(articles, read(spark, root, "silver_article_authors")), spark, "dashboard_cube")


# --- checking SQL (DuckDB, over the same tables registered as views) --------------

DASHBOARD_CUBE_SQL = "WITH " + SCORING_SQL + """,
a AS (SELECT l.article_id, l.source_system, lower(trim(x.section_name, ' ')) AS section,
             CAST(date_trunc('month', CAST(l.publication_date AS TIMESTAMP)) AS DATE) AS month,
             l.score, l.label, d.dominant_emotion
      FROM labelled l JOIN dominant d ON d.article_id = l.article_id
      LEFT JOIN silver_sections x ON x.section_id = l.section_id),
emotion_counts AS (
  SELECT grouping(source_system, section, month) AS g, source_system, section, month, dominant_emotion, count(*) AS n
  FROM a GROUP BY GROUPING SETS ((source_system, section, month, dominant_emotion), (source_system, section, dominant_emotion),
    (source_system, month, dominant_emotion), (section, month, dominant_emotion), (source_system, dominant_emotion),
    (section, dominant_emotion), (month, dominant_emotion), (dominant_emotion))),
top AS (SELECT g, source_system, section, month, dominant_emotion FROM emotion_counts
        QUALIFY row_number() OVER (PARTITION BY g, source_system, section, month ORDER BY n DESC, dominant_emotion) = 1),
authors AS (SELECT grouping(source_system, section, month) AS g, source_system, section, month, count(DISTINCT author_id) AS n
            FROM a JOIN (SELECT article_id, author_id FROM silver_article_authors) l USING (article_id)
            GROUP BY CUBE (source_system, section, month)),
figures AS (SELECT grouping(source_system, section, month) AS g, source_system, section, month, count(*) AS articles,
                   avg(score) AS mean_score, count(*) FILTER (WHERE label = 'positive') / count(*) AS positive_share,
                   count(*) FILTER (WHERE label = 'negative') / count(*) AS negative_share
            FROM a GROUP BY CUBE (source_system, section, month))
SELECT ['source+section+month', 'source+section', 'source+month', 'source', 'section+month', 'section', 'month', 'total'][f.g + 1]
         AS level,
       f.source_system, f.section, f.month, f.articles, coalesce(u.n, 0) AS authors, f.mean_score, f.positive_share,
       f.negative_share, t.dominant_emotion AS top_emotion
FROM figures f
JOIN top t ON t.g = f.g AND t.source_system IS NOT DISTINCT FROM f.source_system
          AND t.section IS NOT DISTINCT FROM f.section AND t.month IS NOT DISTINCT FROM f.month
LEFT JOIN authors u ON u.g = f.g AND u.source_system IS NOT DISTINCT FROM f.source_system
          AND u.section IS NOT DISTINCT FROM f.section AND u.month IS NOT DISTINCT FROM f.month
"""
