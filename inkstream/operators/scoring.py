"""Lexicon scoring of article text.

Opinion-word counting after Hu and Liu (KDD 2004) and word-emotion
associations after Mohammad and Turney (Computational Intelligence, 2013).
The lexicon is an input table (word, emotion, polarity); words are trimmed
and lowercased and repeated rows count once.

Plan shape: tokens are exploded next to their article (a narrow, map-side
step), matched against the lexicon with a broadcast hash join (the lexicon's
size is checked first), and counted per article. All tokens of an article
sit in one task, so map-side partial aggregation sends one row per article
through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkstream.functions.text import norm, scored_text, tokens
from inkstream.operators.sizing import broadcast_if_small


def clean_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct (word, emotion, polarity) with words trimmed and lowercased."""
    return lexicon.select(norm("word").alias("word"), "emotion", "polarity").distinct()


def scored_articles(articles: DataFrame, content: DataFrame) -> DataFrame:
    """Articles with the text they are scored on (body, else summary, else headline)."""
    text = content.select("article_id", "body_text", "summary_text")
    return (articles.join(text, "article_id", "left")
            .select("article_id", "source_system", "publication_date", "headline", "section_id",
                    scored_text("body_text", "summary_text", "headline").alias("text")))


def article_tokens(scored: DataFrame, outer: bool = False, carry=()) -> DataFrame:
    """(article_id, source_system, *carry, token) per token occurrence.

    With ``outer`` an article without tokens keeps one row with a null token.
    """
    explode = F.explode_outer if outer else F.explode
    return scored.select("article_id", "source_system", *carry,
                         explode(tokens("text")).alias("token"))


def sentiment(scored: DataFrame, lexicon: DataFrame, carry=()) -> DataFrame:
    """pos, neg, score = (pos - neg) / (pos + neg) (0 without hits) and label per article.

    ``carry`` names article columns (such as ``publication_date``) to keep
    alongside the scores, so callers need not join the text again.
    """
    polar = broadcast_if_small(clean_lexicon(lexicon).where(F.col("polarity") != 0)
                               .select("word", "polarity").distinct())
    toks = article_tokens(scored, outer=True, carry=carry)
    hits = toks.join(polar, toks["token"] == polar["word"], "left")
    counts = hits.groupBy("article_id", "source_system", *carry).agg(
        F.count_if(F.col("polarity") == 1).alias("pos"),
        F.count_if(F.col("polarity") == -1).alias("neg"))
    total = F.col("pos") + F.col("neg")
    score = F.when(total == 0, F.lit(0.0)).otherwise((F.col("pos") - F.col("neg")) / total)
    return counts.select(
        "article_id", "source_system", *carry, "pos", "neg", score.alias("score"),
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral").alias("label"))


def emotions(scored: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per article and emotion with hits: hits, share and whether it dominates.

    Ties for the most hits go to the alphabetically first emotion; an article
    without hits gets one 'neutral' row (hits 0, share 0, dominant).
    """
    lex = broadcast_if_small(clean_lexicon(lexicon).select("word", "emotion").distinct())
    # Articles without hits keep a row without an emotion, so the text is read once.
    toks = article_tokens(scored, outer=True)
    hits = (toks.join(lex, toks["token"] == lex["word"], "left")
            .groupBy("article_id", "emotion").agg(F.count("emotion").alias("hits")))
    per_article = Window.partitionBy("article_id")
    ranked = Window.partitionBy("article_id").orderBy(F.col("hits").desc(), F.col("emotion").asc())
    return (hits.withColumn("total", F.sum("hits").over(per_article))
            .withColumn("is_dominant", F.row_number().over(ranked) == 1)
            .where(F.col("emotion").isNotNull() | (F.col("total") == 0))
            .select("article_id", F.coalesce("emotion", F.lit("neutral")).alias("emotion"), "hits",
                    F.when(F.col("total") == 0, 0.0).otherwise(F.col("hits") / F.col("total")).alias("share"),
                    "is_dominant"))


def dominant_emotion(emotion_rows: DataFrame) -> DataFrame:
    """(article_id, dominant_emotion) from ``emotions`` output."""
    return emotion_rows.where("is_dominant").select(
        "article_id", F.col("emotion").alias("dominant_emotion"))


def emotion_probabilities(scored: DataFrame, model: DataFrame) -> DataFrame:
    """Probability of each emotion per article, from a linear model of word weights.

    ``model`` has a row per token and a column per emotion, in thousandths; the
    row ``<bias>`` holds the constants. An article's weights are the means over
    its known tokens, repeats included. Probabilities are taken relative to the
    largest weight, so they stay finite however large the weights are.
    """
    emotions = sorted(c for c in model.columns if c != "token")
    model = model.distinct()
    bias = model.where("token = '<bias>'").first()
    toks = article_tokens(scored, outer=True).withColumnRenamed("token", "_token")
    known = toks.join(broadcast_if_small(model), F.col("_token") == F.col("token"), "left")
    means = known.groupBy("article_id").agg(*[F.avg(e).alias(e) for e in emotions])
    z = means.select("article_id", F.array(*[
        F.struct(((F.lit(float(bias[e] or 0) if bias else 0.0) + F.coalesce(e, F.lit(0.0))) / 1000).alias("z"),
                 F.lit(e).alias("emotion")) for e in emotions]).alias("all"))
    z = z.withColumn("most", F.array_max(F.transform("all", lambda x: x["z"])))
    z = z.withColumn("total", F.aggregate("all", F.lit(0.0), lambda a, x: a + F.exp(x["z"] - F.col("most"))))
    # Emotions stand in alphabetical order, so the first with the largest weight is the dominant one.
    first = F.filter("all", lambda x: x["z"] == F.col("most"))[0]["emotion"]
    return (z.select("article_id", "most", "total", first.alias("first"), F.explode("all").alias("one"))
            .select("article_id", "one.emotion", (F.exp(F.col("one.z") - F.col("most")) / F.col("total")).alias("probability"),
                    (F.col("one.emotion") == F.col("first")).alias("is_dominant")))
