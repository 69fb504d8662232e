"""Toxicity as a severity grade, by cumulative-link ordinal regression.

The model is learned from labelled documents in three steps:

1. **Features.** Words that toxic documents use more often than others do, as
   counted by Spark over the labelled sample. What counts is the evidence for a
   word, not its share of all toxic documents: it must occur in ``MIN_TEXTS``
   different toxic texts, and differ from clean ones by a likelihood ratio that
   chance hardly reaches for any of a million words. Copies count once, so the
   vocabulary of a few mislabelled copies doesn't count.
2. **Grades.** Labels only tell toxic from not. Toxic documents are graded by
   how many of these words they use: 1 up to the median, 2 above it.
3. **Regression.** One weight per word is shared by both thresholds:
   P(grade > k) = sigmoid(w x - t_k) with t_0 <= t_1.

A document's severity is its expected grade (0 to 2), and it is toxic when
P(grade > 0) reaches ``threshold``. Scores depend on which words occur
anywhere in the text, not on its length.

At most ``max_rows`` labelled documents are used to fit, chosen by a hash of
their ids, so what the driver receives is bounded. Scoring reads every text.

Defined results: a null text counts as empty; an empty text has the lowest
severity; without toxic examples nothing is toxic; repeated rows and ties get
equal scores; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.llm.texts import plain_words, text_function, whole_text
from inkstream.plans.common import materialize, read

MAX_ROWS = 20_000
MIN_TEXTS = 5
# Least likelihood-ratio statistic of a word; chance exceeds it about once in a million.
MIN_EVIDENCE = 24.0
THRESHOLD = 0.3
GRADES = 2


@dataclass(frozen=True)
class SeverityModel:
    """Weights by word, and the thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def above(self, text: str) -> np.ndarray:
        """P(grade > k) for each threshold."""
        found = self.weights.keys() & plain_words(text) if self.weights else ()
        return _sigmoid(sum(self.weights[w] for w in found) - np.array(self.thresholds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _solve(times: Callable[[np.ndarray], np.ndarray], scale: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves ``times(x) = right`` by conjugate gradients; ``scale`` is the matrix's diagonal."""
    x, rest = np.zeros_like(right), right
    along = near = rest / scale
    for _ in range(500):
        if np.abs(rest).max() <= 1e-9 * max(1.0, np.abs(right).max()):
            break
        ahead = times(along)
        step = (rest @ near) / (along @ ahead)
        x, left = x + step * along, rest - step * ahead
        following = left / scale
        along = following + (left @ following) / (rest @ near) * along
        rest, near = left, following
    return x


def fit_ordinal(text: np.ndarray, word: np.ndarray, words: int, grade: np.ndarray, penalty: float = 1.0,
                steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of P(grade > k) = sigmoid(x w - t_k), by Newton's method.

    Text ``text[i]`` uses word ``word[i]``; only these pairs are held, so the
    number of words isn't bounded. ``penalty`` is the ridge on the weights. Both
    thresholds share the weights.
    """
    def by_text(w: np.ndarray) -> np.ndarray:
        return np.bincount(text, w[word], len(grade))

    def by_word(e: np.ndarray) -> np.ndarray:
        return np.bincount(word, e[text], words)

    w, t = np.zeros(words), np.zeros(GRADES)
    ridge = np.array([penalty] * words + [1e-3] * GRADES)
    for _ in range(steps):
        p = [_sigmoid(by_text(w) - t[k]) for k in range(GRADES)]
        errors, spreads = [(grade > k) - p[k] for k in range(GRADES)], [q * (1 - q) for q in p]
        slope = np.concatenate((by_word(sum(errors)), [-e.sum() for e in errors])) - ridge * np.concatenate((w, t))

        def curve(v: np.ndarray) -> np.ndarray:
            moved = by_text(v[:words])
            parts = [spreads[k] * (moved - v[words + k]) for k in range(GRADES)]
            return ridge * v + np.concatenate((by_word(sum(parts)), [-x.sum() for x in parts]))

        move = _solve(curve, ridge + np.concatenate((by_word(sum(spreads)), [x.sum() for x in spreads])), slope)
        move *= min(1.0, 4 / max(1e-12, np.abs(move).max()))
        w, t = w + move[:words], t + move[words:]
        if np.abs(move).max() < 1e-6:
            break
    return w, np.maximum.accumulate(t)


def _distinct_words(text: Column) -> Column:
    @text_function("array<binary>")
    def column(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set(plain_words(t))))
    return column(text)


def _evidence(toxic: int, clean: int) -> Column:
    """Likelihood-ratio statistic of a word in ``toxic`` and ``clean`` texts of so many of each."""
    with_word = F.col("toxic") + F.col("clean")
    cells = [(F.col("toxic"), with_word * toxic), (F.col("clean"), with_word * clean),
             (toxic - F.col("toxic"), (toxic + clean - with_word) * toxic),
             (clean - F.col("clean"), (toxic + clean - with_word) * clean)]
    return 2 * sum(F.when(seen > 0, seen * F.log(seen * (toxic + clean) / expected)).otherwise(0.0)
                   for seen, expected in cells)


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, min_texts: int = MIN_TEXTS,
                 min_evidence: float = MIN_EVIDENCE) -> SeverityModel:
    """Learns from ``labels`` (doc_id, toxic 0 or 1) and the texts they belong to."""
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .select("toxic", _distinct_words(whole_text()).alias("words")).distinct(), "labelled-words")
    toxic, clean = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    none = SeverityModel({}, (30.0,) * GRADES)
    if not toxic or not clean:
        return none
    numbered = sample.withColumn("text", F.monotonically_increasing_id())
    used = numbered.select("text", "toxic", F.explode("words").alias("word"))
    found = materialize(used.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
                        .where((F.col("toxic") >= min_texts) & (F.col("toxic") / toxic > 2 * F.col("clean") / clean)
                               & (_evidence(toxic, clean) >= min_evidence)).select("word"), "toxic-words")
    words = sorted(bytes(r.word) for r in found.collect())
    if not words:
        return none
    pairs = used.join(F.broadcast(found), "word").select("text", "toxic", "word").toArrow()
    number = {w: i for i, w in enumerate(words)}
    word = np.array([number[w] for w in pairs["word"].to_pylist()])
    _, first, text = np.unique(pairs["text"].to_numpy(), return_index=True, return_inverse=True)
    is_toxic = pairs["toxic"].to_numpy()[first]
    # Texts without any of the words follow those that have some.
    is_toxic = np.concatenate((is_toxic, np.repeat([1, 0], [toxic - is_toxic.sum(), clean - (1 - is_toxic).sum()])))
    uses = np.bincount(text, minlength=len(is_toxic))
    grade = is_toxic * (1 + (uses > np.median(uses[is_toxic == 1])))
    weights, thresholds = fit_ordinal(text, word, len(words), grade)
    return SeverityModel(dict(zip(words, weights.tolist())), tuple(thresholds.tolist()))


def severity(text: Column, model: SeverityModel) -> Column:
    """(severity, toxic_probability) of a text column."""
    @text_function("severity double, toxic_probability double")
    def column(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.above(t) for t in texts]).reshape(-1, GRADES)
        return pd.DataFrame({"severity": above.sum(axis=1), "toxic_probability": above[:, 0]})
    return column(text)


def drop_toxic(docs: DataFrame, model: SeverityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that aren't toxic."""
    return (docs.select(F.struct("*").alias("row"), severity(whole_text(), model).alias("score"))
            .where(F.col("score.toxic_probability") < threshold).select("row.*"))


def toxic_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of all ``documents``, as learned from ``labels``."""
    docs = read(spark, root, "documents")
    model = fit_severity(docs, read(spark, root, "labels"))
    return docs.select("doc_id", severity(whole_text(), model).alias("score")).select(
        "doc_id", "score.severity", "score.toxic_probability",
        (F.col("score.toxic_probability") >= THRESHOLD).alias("toxic"))
