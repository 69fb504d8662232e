"""Gold jobs: sentiment, emotion, trends and comparisons over the stored tables.

All jobs read the stored silver tables (``silver_articles``,
``silver_content``, ...) and the lexicon under one root folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream.functions.text import norm
from inkstream.functions.times import month_start, utc_date, week_start
from inkstream.operators import scoring
from inkstream.operators.sizing import broadcast_if_small
from inkstream.plans.common import read, work_dir
from inkstream.sources.storage import upsert, write_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scored_articles(read(spark, root, "silver_articles"),
                                   read(spark, root, "silver_content"))


def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "emotion_lexicon")


def _gold(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write a gold dataset under the work folder and return it as read back."""
    out = work_dir(spark, label)
    write_table(df, out)
    return spark.read.parquet(out).select(*df.columns)


# --- per-article scores --------------------------------------------------------

def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each stored article by counting positive and negative lexicon words."""
    return _gold(scoring.sentiment(_scored(spark, root), _lexicon(spark, root)), spark,
                 "sentiment_scores")


def emotion_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each emotion's lexicon hits per article, with shares and the dominant emotion."""
    return _gold(scoring.emotions(_scored(spark, root), _lexicon(spark, root)), spark,
                 "emotion_scores")


def lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each source's text the lexicon covers."""
    scored = _scored(spark, root)
    words = broadcast_if_small(scoring.clean_lexicon(_lexicon(spark, root)).select("word").distinct())
    toks = scoring.article_tokens(scored)
    matched = toks.join(words, toks["token"] == words["word"], "left")
    per_source = matched.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("tokens"), F.count("word").alias("matched"),
        F.count_distinct("word").alias("distinct_matched"))
    articles = scored.groupBy("source_system").agg(F.count(F.lit(1)).alias("articles"))
    out = articles.join(per_source, "source_system", "left").select(
        "source_system", "articles",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce("distinct_matched", F.lit(0)).cast("bigint").alias("distinct_matched"))
    return out.select(
        "source_system", "articles", "tokens", "matched",
        F.when(F.col("tokens") == 0, F.lit(0.0))
        .otherwise(F.col("matched") / F.col("tokens")).alias("share"), "distinct_matched")


# --- trends and comparisons ----------------------------------------------------

def trend(scores: DataFrame, days: int = 7) -> DataFrame:
    """Daily mean score per source, trailing mean over ``days`` days, change from the last day.

    Scores are reduced to one row per source and day before any window, so the
    windows (one partition per source) see days, not articles.
    """
    daily = (scores.where(F.col("publication_date").isNotNull())
             .groupBy("source_system", utc_date("publication_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("articles"), F.sum("score").alias("score_sum")))
    by_day = Window.partitionBy("source_system").orderBy(F.unix_date("day"))
    trailing = by_day.rangeBetween(-(days - 1), 0)
    mean = F.col("score_sum") / F.col("articles")
    return daily.select(
        "source_system", "day", "articles", mean.alias("mean_score"),
        (F.sum("score_sum").over(trailing) / F.sum("articles").over(trailing)).alias("trailing_mean"),
        (mean - F.lag(mean).over(by_day)).alias("change"))


def sentiment_trend(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Daily sentiment per source with a trailing mean and day-over-day change."""
    scores = scoring.sentiment(_scored(spark, root), _lexicon(spark, root),
                               carry=("publication_date",))
    return trend(scores, days)


def emotion_mix(dominant: DataFrame, grain: str = "week") -> DataFrame:
    """Articles and shares per source, period and dominant emotion."""
    if grain not in ("week", "month"):
        raise ValueError("grain must be 'week' or 'month'")
    day = utc_date("publication_date")
    period = week_start(day) if grain == "week" else month_start(day)
    counts = (dominant.where(F.col("publication_date").isNotNull())
              .groupBy("source_system", period.alias("period"),
                       F.col("dominant_emotion").alias("emotion"))
              .agg(F.count(F.lit(1)).alias("articles")))
    per_period = Window.partitionBy("source_system", "period")
    return counts.withColumn("share", F.col("articles") / F.sum("articles").over(per_period))


def emotion_trend(spark: SparkSession, root: str, grain: str = "week") -> DataFrame:
    """Weekly (or monthly) mix of dominant emotions per source."""
    scored = _scored(spark, root)
    dom = scoring.dominant_emotion(scoring.emotions(scored, _lexicon(spark, root)))
    rows = scored.select("article_id", "source_system", "publication_date").join(dom, "article_id")
    return emotion_mix(rows, grain)


def compare_sources(scores: DataFrame, sections: DataFrame) -> DataFrame:
    """Per section name and source: counts, mean score, label shares, gap from the section mean."""
    names = broadcast_if_small(sections.select("section_id", norm("section_name").alias("section"))
                               .where(F.col("section").isNotNull()))
    grouped = (scores.join(names, "section_id").groupBy("section", "source_system").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("score").alias("score_sum"),
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative")))
    per_section = Window.partitionBy("section")
    section_mean = F.sum("score_sum").over(per_section) / F.sum("articles").over(per_section)
    mean = F.col("score_sum") / F.col("articles")
    return grouped.select(
        "section", "source_system", "articles", mean.alias("mean_score"),
        (F.col("positive") / F.col("articles")).alias("positive_share"),
        (F.col("negative") / F.col("articles")).alias("negative_share"),
        (mean - section_mean).alias("gap"))


def source_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Compare sentiment across publishers within each section name."""
    scores = scoring.sentiment(_scored(spark, root), _lexicon(spark, root), carry=("section_id",))
    return compare_sources(scores, read(spark, root, "silver_sections"))


def section_trend(scores: DataFrame, sections: DataFrame) -> DataFrame:
    """Weekly mean score per section name over all sources, with the change from the week before it."""
    names = broadcast_if_small(sections.select("section_id", norm("section_name").alias("section"))
                               .where(F.col("section").isNotNull()))
    weekly = (scores.where(F.col("publication_date").isNotNull()).join(names, "section_id")
              .groupBy("section", week_start(utc_date("publication_date")).alias("week"))
              .agg(F.count(F.lit(1)).alias("articles"), F.count_distinct("source_system").alias("sources"),
                   F.avg("score").alias("mean_score")))
    earlier = F.lag("mean_score").over(Window.partitionBy("section").orderBy("week"))
    return weekly.withColumn("change", F.col("mean_score") - earlier)


def section_sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sentiment per section name across all publishers, to follow topics rather than sources."""
    scores = scoring.sentiment(_scored(spark, root), _lexicon(spark, root), carry=("publication_date", "section_id"))
    return section_trend(scores, read(spark, root, "silver_sections"))


def emotion_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each emotion's probability per article, from an already trained model's word weights."""
    return _gold(scoring.emotion_probabilities(_scored(spark, root), read(spark, root, "emotion_model")), spark,
                 "emotion_model_scores")


def insight_rows(scored: DataFrame, sentiment: DataFrame, emotions: DataFrame) -> DataFrame:
    """One serving row per article, from its scores: headline, score, label and dominant emotion."""
    return (scored.select("article_id", "source_system", "publication_date", "headline")
            .join(sentiment.select("article_id", "score", "label"), "article_id", "left")
            .join(scoring.dominant_emotion(emotions), "article_id", "left"))


INSIGHT_COLUMNS = ["article_id", "source_system", "publication_date", "headline", "score",
                   "label", "dominant_emotion"]


def refresh_insights(scored: DataFrame, sentiment: DataFrame, emotions: DataFrame, path: str):
    """Upsert the insight rows into the serving table at ``path`` (keyed by article_id)."""
    return upsert(insight_rows(scored, sentiment, emotions).select(*INSIGHT_COLUMNS), path, ["article_id"])


def insights_table(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The serving table of per-article insights, kept current at ``path`` by upsert on article_id."""
    path = path or f"{work_dir(spark, 'insights')}/insights"
    scored, lexicon = _scored(spark, root), _lexicon(spark, root)
    refresh_insights(scored, scoring.sentiment(scored, lexicon), scoring.emotions(scored, lexicon), path)
    return spark.read.parquet(path).select(*INSIGHT_COLUMNS)


# --- words --------------------------------------------------------------------

# Characters of text whose words one task counts. Counts take far more memory than the text they come from.
TASK_CHARACTERS = 8_000_000


def term_counts(scored: DataFrame) -> DataFrame:
    """(article_id, source_system, token, tf): occurrences of each token per article.

    Articles are dealt out by their id to as many tasks as their text needs, so
    a task's memory stays the same however much text there is. Counts need no
    further shuffle, as an article's tokens sit in one task.
    """
    characters = scored.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(scored.sparkSession.sparkContext.defaultParallelism, 1 + characters // TASK_CHARACTERS)
    return (scoring.article_tokens(scored.repartition(tasks, "article_id")).groupBy("article_id", "source_system", "token")
            .agg(F.count(F.lit(1)).alias("tf")))


def top_words(scored: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens per source, with the number of articles holding each."""
    per_source = (term_counts(scored).groupBy("source_system", "token")
                  .agg(F.sum("tf").alias("occurrences"), F.count(F.lit(1)).alias("articles")))
    w = Window.partitionBy("source_system").orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return (per_source.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("source_system", F.col("rank").cast("int"), "token",
                    F.col("occurrences").cast("bigint"), F.col("articles").cast("bigint")))


def word_frequency(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Most frequent words per source over stored article text."""
    return top_words(_scored(spark, root), k)


def tfidf_top_terms(scored: DataFrame, k: int = 5) -> DataFrame:
    """Each article's ``k`` tokens with the largest tf * ln(N / df)."""
    n_articles = scored.count()
    tf = term_counts(scored)
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    scored_terms = tf.join(broadcast_if_small(df), "token").select(
        "article_id", "token",
        (F.col("tf") * F.log(F.lit(float(n_articles)) / F.col("df"))).alias("tfidf"))
    w = Window.partitionBy("article_id").orderBy(F.col("tfidf").desc(), F.col("token").asc())
    return (scored_terms.where(F.col("tfidf") > 0)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("article_id", F.col("rank").cast("int"), "token", "tfidf"))


def keyword_tfidf(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top terms of each stored article by TF-IDF over all stored article text."""
    return tfidf_top_terms(_scored(spark, root), k)


# --- people and topics ----------------------------------------------------------

def _article_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.sentiment(_scored(spark, root), _lexicon(spark, root))


def score_summary(linked: DataFrame, *keys: str) -> DataFrame:
    """Articles, mean score and label shares per group of (key..., article) rows."""
    return linked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("articles"), F.avg("score").alias("mean_score"),
        (F.count_if(F.col("label") == "positive") / F.count(F.lit(1))).alias("positive_share"),
        (F.count_if(F.col("label") == "negative") / F.count(F.lit(1))).alias("negative_share"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def author_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment and label shares per author over their stored articles."""
    scores = _article_scores(spark, root).select("article_id", "score", "label")
    links = read(spark, root, "silver_article_authors").select("article_id", "author_id").distinct()
    summary = score_summary(links.join(scores, "article_id"), "author_id")
    authors = read(spark, root, "silver_authors").select("author_id", "first_name", "last_name")
    return summary.join(authors, "author_id", "left").select(
        "author_id", "first_name", "last_name", "articles", "mean_score", "positive_share",
        "negative_share")


def tag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean, min and max sentiment per tag and source."""
    scores = _article_scores(spark, root).select("article_id", "score", "label")
    tags = broadcast_if_small(read(spark, root, "silver_tags")
                              .select("tag_id", "source_system", "tag_type", "tag_value"))
    links = read(spark, root, "silver_article_tags").select("article_id", "tag_id").distinct()
    linked = (links.join(tags, "tag_id").join(scores, "article_id")
              .dropDuplicates(["source_system", "tag_type", "tag_value", "article_id"]))
    return score_summary(linked, "source_system", "tag_type", "tag_value").select(
        "source_system", "tag_type", "tag_value", "articles", "mean_score", "min_score",
        "max_score")


def star_rows(articles: DataFrame, content: DataFrame, sections: DataFrame, authors: DataFrame,
              article_authors: DataFrame, tags: DataFrame, article_tags: DataFrame) -> DataFrame:
    """One wide row per article with section, scored text, sorted authors and tags.

    Link tables are reduced to one array per article before joining, so no
    article row multiplies. Dimensions are broadcast when their size allows;
    otherwise adaptive execution splits the partitions of hot authors or tags.
    """
    names = (authors.select("author_id", F.concat_ws(" ", "first_name", "last_name").alias("name"),
                            "first_name", "last_name")
             .where(F.col("first_name").isNotNull() | F.col("last_name").isNotNull())
             .select("author_id", "name"))
    author_lists = (article_authors.select("article_id", "author_id").distinct()
                    .join(broadcast_if_small(names), "author_id")
                    .groupBy("article_id").agg(F.sort_array(F.collect_set("name")).alias("authors")))
    tag_lists = (article_tags.select("article_id", "tag_id").distinct()
                 .join(broadcast_if_small(tags.select("tag_id", "tag_value")
                                          .where(F.col("tag_value").isNotNull())), "tag_id")
                 .groupBy("article_id").agg(F.sort_array(F.collect_set("tag_value")).alias("tags")))
    section_names = broadcast_if_small(sections.select("section_id", "section_name"))
    empty = F.array().cast("array<string>")
    return (scoring.scored_articles(articles, content)
            .join(section_names, "section_id", "left")
            .join(author_lists, "article_id", "left").join(tag_lists, "article_id", "left")
            .select("article_id", "source_system", "headline", "publication_date", "section_name",
                    F.col("text").alias("scored_text"),
                    F.coalesce("authors", empty).alias("authors"),
                    F.coalesce("tags", empty).alias("tags")))


def article_star(spark: SparkSession, root: str) -> DataFrame:
    """Join the stored typed tables into one wide row per article (written as a gold dataset)."""
    t = {n: read(spark, root, f"silver_{n}") for n in (
        "articles", "content", "sections", "authors", "article_authors", "tags", "article_tags")}
    rows = star_rows(t["articles"], t["content"], t["sections"], t["authors"],
                     t["article_authors"], t["tags"], t["article_tags"])
    return _gold(rows, spark, "article_star")



# --- checking SQL (DuckDB, over the same tables registered as views) --------------

EMOTION_MODEL_SCORES_SQL = r"""
WITH scored AS (
  SELECT a.article_id, CASE WHEN length(c.body_text) > 0 THEN c.body_text WHEN length(c.summary_text) > 0 THEN c.summary_text
                            ELSE coalesce(a.headline, '') END AS text
  FROM silver_articles a LEFT JOIN silver_content c ON c.article_id = a.article_id),
toks AS (SELECT article_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS token FROM scored),
weights AS (UNPIVOT (SELECT DISTINCT * FROM emotion_model) ON COLUMNS(* EXCLUDE token) INTO NAME emotion VALUE weight),
means AS (SELECT t.article_id, w.emotion, avg(w.weight) AS m
          FROM toks t JOIN weights w ON w.token = t.token GROUP BY ALL),
names AS (SELECT DISTINCT emotion FROM weights),
z AS (SELECT s.article_id, n.emotion, (coalesce(b.weight, 0) + coalesce(m.m, 0)) / 1000 AS z
      FROM scored s CROSS JOIN names n LEFT JOIN weights b ON b.token = '<bias>' AND b.emotion = n.emotion
      LEFT JOIN means m ON m.article_id = s.article_id AND m.emotion = n.emotion)
SELECT article_id, emotion, exp(z - most) / sum(exp(z - most)) OVER (PARTITION BY article_id) AS probability,
       row_number() OVER (PARTITION BY article_id ORDER BY z DESC, emotion) = 1 AS is_dominant
FROM (SELECT *, max(z) OVER (PARTITION BY article_id) AS most FROM z)
"""

SCORING_SQL = r"""
scored AS (
  SELECT a.article_id, a.source_system, a.publication_date, a.section_id, a.headline,
         CASE WHEN c.body_text IS NOT NULL AND length(c.body_text) > 0 THEN c.body_text
              WHEN c.summary_text IS NOT NULL AND length(c.summary_text) > 0 THEN c.summary_text
              WHEN a.headline IS NOT NULL AND length(a.headline) > 0 THEN a.headline
              ELSE '' END AS text
  FROM silver_articles a LEFT JOIN silver_content c ON c.article_id = a.article_id),
toks AS (SELECT article_id, source_system, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS token
         FROM scored),
lex AS (SELECT DISTINCT lower(trim(word, ' ')) AS word, emotion, polarity FROM emotion_lexicon),
pol AS (SELECT DISTINCT word, polarity FROM lex WHERE polarity <> 0),
counts AS (SELECT t.article_id, count(*) FILTER (WHERE p.polarity = 1) AS pos,
                  count(*) FILTER (WHERE p.polarity = -1) AS neg
           FROM toks t JOIN pol p ON p.word = t.token GROUP BY t.article_id),
sentiment AS (
  SELECT s.article_id, s.source_system, s.publication_date, s.section_id, s.headline,
         CAST(coalesce(c.pos, 0) AS BIGINT) AS pos, CAST(coalesce(c.neg, 0) AS BIGINT) AS neg,
         CASE WHEN coalesce(c.pos, 0) + coalesce(c.neg, 0) = 0 THEN 0.0
              ELSE (c.pos - c.neg) / (c.pos + c.neg) END AS score
  FROM scored s LEFT JOIN counts c ON c.article_id = s.article_id),
labelled AS (SELECT *, CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative'
                            ELSE 'neutral' END AS label FROM sentiment),
emo AS (SELECT DISTINCT word, emotion FROM lex),
hits AS (SELECT t.article_id, e.emotion, count(*) AS hits
         FROM toks t JOIN emo e ON e.word = t.token GROUP BY ALL),
emotions AS (
  SELECT article_id, emotion, hits, hits / sum(hits) OVER (PARTITION BY article_id) AS share,
         row_number() OVER (PARTITION BY article_id ORDER BY hits DESC, emotion ASC) = 1 AS is_dominant
  FROM hits
  UNION ALL
  SELECT s.article_id, 'neutral', 0, 0.0, true FROM scored s
  WHERE NOT EXISTS (SELECT 1 FROM hits h WHERE h.article_id = s.article_id)),
dominant AS (SELECT article_id, emotion AS dominant_emotion FROM emotions WHERE is_dominant)
"""

SENTIMENT_SCORES_SQL = "WITH " + SCORING_SQL + """
SELECT article_id, source_system, pos, neg, score, label FROM labelled
"""

EMOTION_SCORES_SQL = "WITH " + SCORING_SQL + """
SELECT article_id, emotion, CAST(hits AS BIGINT) AS hits, share, is_dominant FROM emotions
"""

LEXICON_COVERAGE_SQL = "WITH " + SCORING_SQL + """,
words AS (SELECT DISTINCT word FROM lex),
m AS (SELECT t.source_system, count(*) AS tokens, count(w.word) AS matched,
             count(DISTINCT w.word) AS distinct_matched
      FROM toks t LEFT JOIN words w ON w.word = t.token GROUP BY t.source_system),
n AS (SELECT source_system, count(*) AS articles FROM scored GROUP BY source_system)
SELECT n.source_system, n.articles, CAST(coalesce(m.tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(m.matched, 0) AS BIGINT) AS matched,
       CASE WHEN coalesce(m.tokens, 0) = 0 THEN 0.0 ELSE m.matched / m.tokens END AS share,
       CAST(coalesce(m.distinct_matched, 0) AS BIGINT) AS distinct_matched
FROM n LEFT JOIN m ON m.source_system = n.source_system
"""

SENTIMENT_TREND_SQL = "WITH " + SCORING_SQL + """,
d AS (SELECT source_system, CAST(timezone('UTC', publication_date) AS DATE) AS day,
             count(*) AS articles, sum(score) AS score_sum
      FROM labelled WHERE publication_date IS NOT NULL GROUP BY ALL)
SELECT source_system, day, articles, score_sum / articles AS mean_score,
       sum(score_sum) OVER w / sum(articles) OVER w AS trailing_mean,
       score_sum / articles - lag(score_sum / articles) OVER (PARTITION BY source_system ORDER BY day) AS change
FROM d
WINDOW w AS (PARTITION BY source_system ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

EMOTION_TREND_SQL = "WITH " + SCORING_SQL + """,
g AS (SELECT s.source_system,
             CAST(date_trunc('week', timezone('UTC', s.publication_date)) AS DATE) AS period,
             d.dominant_emotion AS emotion, count(*) AS articles
      FROM scored s JOIN dominant d ON d.article_id = s.article_id
      WHERE s.publication_date IS NOT NULL GROUP BY ALL)
SELECT source_system, period, emotion, articles,
       articles / sum(articles) OVER (PARTITION BY source_system, period) AS share
FROM g
"""

SOURCE_COMPARISON_SQL = "WITH " + SCORING_SQL + """,
named AS (SELECT l.*, lower(trim(s.section_name, ' ')) AS section
          FROM labelled l JOIN silver_sections s ON s.section_id = l.section_id
          WHERE s.section_name IS NOT NULL),
g AS (SELECT section, source_system, count(*) AS articles, sum(score) AS score_sum,
             count(*) FILTER (WHERE label = 'positive') AS positive,
             count(*) FILTER (WHERE label = 'negative') AS negative
      FROM named GROUP BY ALL)
SELECT section, source_system, articles, score_sum / articles AS mean_score,
       positive / articles AS positive_share, negative / articles AS negative_share,
       score_sum / articles - sum(score_sum) OVER (PARTITION BY section)
                              / sum(articles) OVER (PARTITION BY section) AS gap
FROM g
"""

INSIGHTS_TABLE_SQL = "WITH " + SCORING_SQL + """
SELECT l.article_id, l.source_system, l.publication_date, l.headline, l.score, l.label,
       d.dominant_emotion
FROM labelled l LEFT JOIN dominant d ON d.article_id = l.article_id
"""

WORD_FREQUENCY_SQL = "WITH " + SCORING_SQL + """,
tf AS (SELECT article_id, source_system, token, count(*) AS tf FROM toks
       WHERE token IS NOT NULL GROUP BY ALL),
g AS (SELECT source_system, token, sum(tf) AS occurrences, count(*) AS articles FROM tf GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY source_system ORDER BY occurrences DESC, token ASC) AS rank
      FROM g)
SELECT source_system, CAST(rank AS INTEGER) AS rank, token, CAST(occurrences AS BIGINT) AS occurrences,
       CAST(articles AS BIGINT) AS articles
FROM k WHERE rank <= 100
"""

KEYWORD_TFIDF_SQL = "WITH " + SCORING_SQL + """,
tf AS (SELECT article_id, token, count(*) AS tf FROM toks WHERE token IS NOT NULL GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
n AS (SELECT count(*) AS n FROM scored),
w AS (SELECT tf.article_id, tf.token, tf.tf * ln(n.n / df.df) AS tfidf
      FROM tf JOIN df ON df.token = tf.token CROSS JOIN n),
k AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY tfidf DESC, token ASC) AS rank
      FROM w WHERE tfidf > 0)
SELECT article_id, CAST(rank AS INTEGER) AS rank, token, tfidf FROM k WHERE rank <= 5
"""

AUTHOR_SENTIMENT_SQL = "WITH " + SCORING_SQL + """,
l AS (SELECT DISTINCT article_id, author_id FROM silver_article_authors),
g AS (SELECT l.author_id, count(*) AS articles, avg(s.score) AS mean_score,
             count(*) FILTER (WHERE s.label = 'positive') / count(*) AS positive_share,
             count(*) FILTER (WHERE s.label = 'negative') / count(*) AS negative_share
      FROM l JOIN labelled s ON s.article_id = l.article_id GROUP BY l.author_id)
SELECT g.author_id, a.first_name, a.last_name, g.articles, g.mean_score, g.positive_share,
       g.negative_share
FROM g LEFT JOIN silver_authors a ON a.author_id = g.author_id
"""

TAG_SENTIMENT_SQL = "WITH " + SCORING_SQL + """,
l AS (SELECT DISTINCT article_id, tag_id FROM silver_article_tags),
r AS (SELECT DISTINCT t.source_system, t.tag_type, t.tag_value, s.article_id, s.score
      FROM l JOIN silver_tags t ON t.tag_id = l.tag_id JOIN labelled s ON s.article_id = l.article_id)
SELECT source_system, tag_type, tag_value, count(*) AS articles, avg(score) AS mean_score,
       min(score) AS min_score, max(score) AS max_score
FROM r GROUP BY ALL
"""

ARTICLE_STAR_SQL = "WITH " + SCORING_SQL + """,
au AS (SELECT l.article_id, list_sort(list(DISTINCT concat_ws(' ', a.first_name, a.last_name))) AS authors
       FROM (SELECT DISTINCT article_id, author_id FROM silver_article_authors) l
       JOIN silver_authors a ON a.author_id = l.author_id
       WHERE a.first_name IS NOT NULL OR a.last_name IS NOT NULL
       GROUP BY l.article_id),
tg AS (SELECT l.article_id, list_sort(list(DISTINCT t.tag_value)) AS tags
       FROM (SELECT DISTINCT article_id, tag_id FROM silver_article_tags) l
       JOIN silver_tags t ON t.tag_id = l.tag_id WHERE t.tag_value IS NOT NULL
       GROUP BY l.article_id)
SELECT s.article_id, s.source_system, s.headline, s.publication_date, sec.section_name,
       s.text AS scored_text, coalesce(au.authors, []) AS authors, coalesce(tg.tags, []) AS tags
FROM scored s LEFT JOIN silver_sections sec ON sec.section_id = s.section_id
LEFT JOIN au ON au.article_id = s.article_id LEFT JOIN tg ON tg.article_id = s.article_id
"""

SECTION_SENTIMENT_TREND_SQL = "WITH " + SCORING_SQL + """,
weekly AS (SELECT lower(trim(x.section_name, ' ')) AS section,
                  CAST(date_trunc('week', CAST(s.publication_date AS TIMESTAMP)) AS DATE) AS week,
                  count(*) AS articles, count(DISTINCT s.source_system) AS sources, avg(s.score) AS mean_score
           FROM sentiment s JOIN silver_sections x ON x.section_id = s.section_id
           WHERE x.section_name IS NOT NULL AND s.publication_date IS NOT NULL GROUP BY ALL)
SELECT *, mean_score - lag(mean_score) OVER (PARTITION BY section ORDER BY week) AS change FROM weekly
"""
