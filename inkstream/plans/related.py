"""Related coverage: what other publishers brought out on the same matter within three days.

Articles are compared by the cosine of their TF-IDF vectors over all tokens.
Only articles published close together can match, so time is cut into
stretches as long as the window, and the articles of one source and stretch
into blocks of about ``BLOCK`` words. Each block meets every block of another
source in the same or a neighbouring stretch. A very busy day makes more
blocks, not larger ones, and the work grows with the number of days, not with
its square.

Vectors are small next to the matrices that compare them. So a block holds all
that a task can take, as an article is sent once for each block that its own
meets, and a meeting compares ``TILE`` by ``TILE`` articles at a time.

Each meeting returns an article's best matches only, so what is ranked at
the end is a few rows per article and block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream.operators import scoring
from inkstream.plans.common import materialize
from inkstream.plans.gold import SCORING_SQL, _lexicon, _scored, term_counts

HOUR = 3_600_000_000  # microseconds
WINDOW_HOURS = 72
# Different words of each article, summed over a block's articles: 16 bytes each.
BLOCK = 1_000_000
TILE = 256
# Tokens compared at once; bounds the matrices, however many different words texts have.
SLICE = 4096


def article_vectors(scored: DataFrame) -> DataFrame:
    """(article_id, terms): hash and TF-IDF weight of each token that tells articles apart."""
    articles = scored.count()
    counts = materialize(term_counts(scored), "term-counts")
    frequency = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    weight = F.col("tf") * F.log(F.lit(float(articles)) / F.col("df"))
    return (counts.join(frequency, "token").select("article_id", F.xxhash64("token").alias("token"), weight.alias("weight"))
            .where("weight > 0").groupBy("article_id")
            .agg(F.collect_list(F.struct("token", "weight")).alias("terms")))


def _rows_of(side: pd.DataFrame, tokens: np.ndarray) -> np.ndarray:
    """A matrix of weights, articles by ``tokens`` (sorted), each article's whole vector scaled to length one."""
    row = np.repeat(np.arange(len(side)), side["tokens"].map(len))
    token, weight = np.concatenate(side["tokens"].tolist()), np.concatenate(side["weights"].tolist())
    weight = weight / np.sqrt(np.bincount(row, weight**2))[row]
    at = np.minimum(np.searchsorted(tokens, token), len(tokens) - 1)
    known = tokens[at] == token
    matrix = np.zeros((len(side), len(tokens)))
    matrix[row[known], at[known]] = weight[known]
    return matrix


def cosines(one: pd.DataFrame, other: pd.DataFrame) -> np.ndarray:
    """The similarity of every article of one block to every article of the other, to nine decimals."""
    common = np.intersect1d(np.concatenate(one["tokens"].tolist()), np.concatenate(other["tokens"].tolist()))
    total = np.zeros((len(one), len(other)))
    for start in range(0, len(common), SLICE):
        tokens = common[start:start + SLICE]
        total += _rows_of(one, tokens) @ _rows_of(other, tokens).T
    return np.round(total, 9)


def tiles(side: pd.DataFrame) -> list[pd.DataFrame]:
    """A block's articles in pieces of ``TILE`` that came out one after another, each in order of the ids."""
    side = side.sort_values("at")
    return [side.iloc[i:i + TILE].sort_values("article_id", ignore_index=True) for i in range(0, len(side), TILE)]


def close(one: pd.DataFrame, other: pd.DataFrame, window_hours: int) -> bool:
    """Whether any articles of two tiles can have come out within the window."""
    apart = max(one["at"].min() - other["at"].max(), other["at"].min() - one["at"].max())
    return apart <= window_hours * HOUR


def tile_matches(one: pd.DataFrame, other: pd.DataFrame, k: int, window_hours: int) -> list[pd.DataFrame]:
    """The ``k`` most similar articles across two tiles, for each article of either."""
    found, similar = [], cosines(one, other)
    for a, b, values in ((one, other, similar), (other, one, similar.T)):
        later = b["at"].to_numpy()[None, :] - a["at"].to_numpy()[:, None]
        values = np.where(np.abs(later) <= window_hours * HOUR, values, 0.0)
        # Tiles are in order of their ids, so a stable sort by similarity leaves ties in that order.
        best = np.argsort(-values, axis=1, kind="stable")[:, :k]
        i, j = np.repeat(np.arange(len(a)), best.shape[1]), best.ravel()
        i, j = i[values[i, j] > 0], j[values[i, j] > 0]
        found.append(pd.DataFrame({
            "article_id": a["article_id"].to_numpy()[i], "related_id": b["article_id"].to_numpy()[j],
            "similarity": values[i, j], "hours_later": later[i, j] / HOUR,
            "tone_gap": b["score"].to_numpy()[j] - a["score"].to_numpy()[i]}))
    return found


def best_matches(pair: pd.DataFrame, k: int, window_hours: int) -> pd.DataFrame:
    """The ``k`` most similar articles across two blocks, for each article of either."""
    first = pair["block"] == pair["one"]
    best = pd.DataFrame({name: np.array([], kind) for name, kind in (
        ("article_id", object), ("related_id", object), ("similarity", float), ("hours_later", float), ("tone_gap", float))})
    others = tiles(pair[~first])
    for one in tiles(pair[first]):
        found = [rows for other in others if close(one, other, window_hours) for rows in tile_matches(one, other, k, window_hours)]
        if found:
            best = pd.concat([best, *found] if len(best) else found)
            best = best.sort_values(["similarity", "related_id"], ascending=[False, True]).groupby("article_id").head(k)
    return best


def block_pairs(articles: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """The articles with their block's name, and the pairs of blocks (one, other) to compare.

    ``words`` says how many different words an article has; a block holds about ``block`` in all.
    """
    place = ["source_system", "stretch"]
    sizes = articles.groupBy(*place).agg(F.least(F.ceil(F.sum("words") / block), F.count(F.lit(1))).alias("parts"))
    name = F.concat_ws("/", *place, "part")
    placed = (articles.join(sizes, place).withColumn("part", F.pmod(F.xxhash64("article_id"), F.col("parts")))
              .withColumn("block", name).drop("part", "parts"))
    blocks = sizes.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    near = F.explode(F.array(*[F.col("stretch") + i for i in (-1, 0, 1)]))
    ones = blocks.select(F.col("source_system").alias("source"), name.alias("one"), near.alias("near"))
    others = blocks.select("source_system", "stretch", name.alias("other"))
    pairs = ones.join(others, (F.col("near") == F.col("stretch")) & (F.col("source") < F.col("source_system")))
    return placed, pairs.select("one", "other")


def related_articles(scored: DataFrame, lexicon: DataFrame, k: int = 5, window_hours: int = WINDOW_HOURS,
                     block: int = BLOCK) -> DataFrame:
    """Each article's ``k`` most similar articles of other sources, published within ``window_hours``.

    Articles without a publication date, or with no word that others lack, match nothing.
    """
    scores = scoring.sentiment(scored.where(F.col("publication_date").isNotNull()), lexicon, carry=("publication_date",))
    at = F.unix_micros("publication_date")
    articles = materialize(
        scores.select("article_id", "source_system", "score", at.alias("at"), F.floor(at / (window_hours * HOUR)).alias("stretch"))
        .join(article_vectors(scored), "article_id"), "article-vectors")
    placed, pairs = block_pairs(articles.select("article_id", "source_system", "stretch", F.size("terms").alias("words")), block)
    meetings = pairs.select("one", "other", F.explode(F.array("one", "other")).alias("block"))
    rows = (placed.select("article_id", "block").join(meetings, "block").join(articles, "article_id")
            .select("one", "other", "block", "article_id", "at", "score", F.col("terms.token").alias("tokens"),
                    F.col("terms.weight").alias("weights")))
    found = rows.groupBy("one", "other").applyInPandas(
        lambda pair: best_matches(pair, k, window_hours),
        "article_id string, related_id string, similarity double, hours_later double, tone_gap double")
    ranked = Window.partitionBy("article_id").orderBy(F.desc("similarity"), "related_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("article_id", "rank", "related_id", "similarity", "hours_later", "tone_gap"))


def related_coverage(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each stored article, the most similar ones of other publishers, and how their tone differs."""
    return related_articles(_scored(spark, root), _lexicon(spark, root), k)


# --- checking SQL (DuckDB, over the same tables registered as views) --------------

RELATED_COVERAGE_SQL = "WITH " + SCORING_SQL + """,
tf AS (SELECT article_id, token, count(*) AS tf FROM toks WHERE token IS NOT NULL GROUP BY ALL),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY token),
n AS (SELECT count(*) AS n FROM scored),
w AS (SELECT tf.article_id, tf.token, tf.tf * ln(n.n / df.df) AS w FROM tf JOIN df ON df.token = tf.token CROSS JOIN n),
v AS (SELECT article_id, token, w / sqrt(sum(w * w) OVER (PARTITION BY article_id)) AS w FROM w WHERE w > 0),
near AS (
  SELECT a.article_id, b.article_id AS related_id, b.score - a.score AS tone_gap,
         (epoch_us(b.publication_date) - epoch_us(a.publication_date)) / 3600000000 AS hours_later
  FROM labelled a JOIN labelled b ON a.source_system <> b.source_system
  WHERE abs(epoch_us(b.publication_date) - epoch_us(a.publication_date)) <= 72 * 3600000000),
s AS (SELECT p.article_id, p.related_id, round(sum(x.w * y.w), 9) AS similarity, any_value(p.hours_later) AS hours_later,
             any_value(p.tone_gap) AS tone_gap
      FROM near p JOIN v x ON x.article_id = p.article_id JOIN v y ON y.article_id = p.related_id AND y.token = x.token
      GROUP BY p.article_id, p.related_id),
r AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY similarity DESC, related_id) AS rank
      FROM s WHERE similarity > 0)
SELECT article_id, CAST(rank AS INTEGER) AS rank, related_id, similarity, hours_later, tone_gap FROM r WHERE rank <= 5
"""
