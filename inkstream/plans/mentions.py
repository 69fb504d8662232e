"""Tags that an article's text names but the article doesn't carry, to complete its tagging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.text import tokens
from inkstream.operators.sizing import broadcast_if_small
from inkstream.plans.common import materialize, read
from inkstream.plans.gold import SCORING_SQL, _scored


def tag_phrases(tags: DataFrame) -> DataFrame:
    """(tag_id, phrase): the tokens of each tag's value; contributors and values without a token are left out."""
    phrase = tokens("tag_value")
    return (tags.where(F.col("tag_type").isNull() | (F.col("tag_type") != "contributor"))
            .where(F.size(phrase) > 0).select("tag_id", F.array_join(phrase, " ").alias("phrase")))


def phrase_mentions(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """(article_id, phrase, mentions): where the ``phrases`` (phrase) stand in the articles' texts, token by token.

    Texts are cut into runs of tokens of each length that phrases have, and matched where they are read.
    """
    phrases = phrases.select("phrase").distinct()
    sizes = sorted(r[0] for r in phrases.select(F.size(F.split("phrase", " "))).distinct().collect())

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - (size - 1))
        found = F.transform(starts, lambda i: F.array_join(F.slice("words", i, size), " "))
        return F.when(F.size("words") >= size, found).otherwise(F.array().cast("array<string>"))

    words = scored.select("article_id", tokens("text").alias("words"))
    found = words.select("article_id", F.explode(F.concat(F.array().cast("array<string>"), *map(runs, sizes))).alias("phrase"))
    return found.join(broadcast_if_small(phrases), "phrase").groupBy("article_id", "phrase").agg(F.count(F.lit(1)).alias("mentions"))


def missing_tags(scored: DataFrame, tags: DataFrame, links: DataFrame) -> DataFrame:
    """Phrases of tags that articles mention but don't carry, with how many articles carry them."""
    phrases = materialize(tag_phrases(tags), "tag-phrases")
    carried = materialize(links.select("article_id", "tag_id").join(phrases, "tag_id").select("article_id", "phrase").distinct()
                          .join(scored.select("article_id"), "article_id", "left_semi"), "carried-phrases")
    tagged = carried.groupBy("phrase").agg(F.count(F.lit(1)).alias("tagged_articles"))
    return (phrase_mentions(scored, phrases).join(carried, ["article_id", "phrase"], "left_anti").join(tagged, "phrase", "left")
            .select("article_id", "phrase", "mentions", F.coalesce("tagged_articles", F.lit(0)).alias("tagged_articles")))


def untagged_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Known tags that stored articles name in their text but don't carry."""
    return missing_tags(_scored(spark, root), read(spark, root, "silver_tags"), read(spark, root, "silver_article_tags"))


# --- checking SQL (DuckDB, over the same tables registered as views) --------------

UNTAGGED_MENTIONS_SQL = "WITH " + SCORING_SQL + r""",
words AS (SELECT article_id, regexp_extract_all(lower(text), '\p{L}+') AS words FROM scored),
phrases AS (
  SELECT tag_id, regexp_extract_all(lower(coalesce(tag_value, '')), '\p{L}+') AS phrase FROM silver_tags
  WHERE tag_type IS DISTINCT FROM 'contributor' AND len(regexp_extract_all(lower(coalesce(tag_value, '')), '\p{L}+')) > 0),
places AS (SELECT article_id, words, unnest(range(1, len(words) + 1)) AS i FROM words),
found AS (
  SELECT p.article_id, f.phrase, count(*) AS mentions
  FROM places p JOIN (SELECT DISTINCT phrase FROM phrases) f
    ON p.words[p.i] = f.phrase[1] AND p.words[p.i:p.i + len(f.phrase) - 1] = f.phrase
  GROUP BY ALL),
carried AS (
  SELECT DISTINCT l.article_id, f.phrase FROM silver_article_tags l JOIN phrases f ON f.tag_id = l.tag_id
  JOIN silver_articles a ON a.article_id = l.article_id),
tagged AS (SELECT phrase, count(*) AS n FROM carried GROUP BY phrase)
SELECT m.article_id, array_to_string(m.phrase, ' ') AS phrase, m.mentions, coalesce(t.n, 0) AS tagged_articles
FROM found m LEFT JOIN tagged t ON t.phrase = m.phrase
WHERE NOT EXISTS (SELECT 1 FROM carried c WHERE c.article_id = m.article_id AND c.phrase = m.phrase)
"""
