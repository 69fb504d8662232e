"""Edits that changed an article's tone: the sentiment before and after each rewrite of its body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream.functions.html import html_to_text
from inkstream.functions.keys import surrogate_key
from inkstream.functions.text import tokens
from inkstream.operators import scoring
from inkstream.operators.sizing import broadcast_if_small
from inkstream.operators.versions import explode_versions
from inkstream.plans.common import bronze, materialize, read

EDIT = ["article_id", "revised_at", "source_system"]


def body_texts(versions: DataFrame) -> DataFrame:
    """(article_id, revised_at, source_system, text): the article's body at each landing; empty ones are left out.

    Of different bodies landed at one instant the first by code point counts.
    """
    bodies = (versions.where(F.col("has_content") & F.col("source_article_id").isNotNull() & (F.length("body") > 0))
              .select(surrogate_key("source_system", "source_article_id").alias("article_id"),
                      F.col("ingested_ts").alias("revised_at"), "source_system", "body").distinct())
    return (bodies.withColumn("text", html_to_text("body", versions.sparkSession)).where(F.length("text") > 0)
            .groupBy(*EDIT).agg(F.min("text").alias("text")))


def rewrites(bodies: DataFrame) -> DataFrame:
    """Each body that differs from the article's previous one, with that one as ``before``."""
    earlier = F.lag("text").over(Window.partitionBy("article_id").orderBy("revised_at"))
    return bodies.withColumn("before", earlier).where(F.col("text") != F.col("before"))


def tone_changes(edits: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Scores before and after each edit, and how many words it added and removed.

    Both texts are counted word by word in one pass: a word's count before and after stand in one row.
    """
    polar = broadcast_if_small(scoring.clean_lexicon(lexicon).groupBy("word").agg(
        F.bool_or(F.col("polarity") == 1).cast("int").alias("positive"), F.bool_or(F.col("polarity") == -1).cast("int").alias("negative")))

    def side(text: str, after: bool) -> Column:
        return F.transform(tokens(text), lambda t: F.struct(t.alias("word"), F.lit(after).alias("after")))

    words = (edits.select(*EDIT, F.explode_outer(F.concat(side("before", False), side("text", True))).alias("one"))
             .groupBy(*EDIT, F.col("one.word").alias("word"))
             .agg(F.count_if("one.after").alias("after"), F.count_if(~F.col("one.after")).alias("before"))
             .join(polar, "word", "left"))

    def hits(when: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.col(when) * F.col(kind)), F.lit(0))

    def score(when: str) -> Column:
        positive, negative = hits(when, "positive"), hits(when, "negative")
        return F.when(positive + negative == 0, 0.0).otherwise(F.try_divide(positive - negative, positive + negative))

    gained = F.col("after") - F.col("before")
    return words.groupBy(*EDIT).agg(
        score("before").alias("score_before"), score("after").alias("score_after"),
        F.sum(F.greatest(gained, F.lit(0))).alias("words_added"), F.sum(F.greatest(-gained, F.lit(0))).alias("words_removed")).select(
        *EDIT, "score_before", "score_after", (F.col("score_after") - F.col("score_before")).alias("change"),
        "words_added", "words_removed")


def revision_tone(spark: SparkSession, root: str) -> DataFrame:
    """Every rewrite of an article's body among all landed pages, with the change of tone."""
    edits = materialize(rewrites(body_texts(explode_versions(bronze(spark, root)))), "rewrites")
    return tone_changes(edits, read(spark, root, "emotion_lexicon"))
