"""Text quality by a sparse ensemble of rules over text statistics.

Small trees are grown on statistics of labelled texts (shares of letters,
digits and symbols, word lengths, repetition). Every path in them becomes a
rule, such as ``symbols > 0.12 AND long_words <= 0.3``. A logistic regression
with a lasso penalty weighs the rules and drops most. The rest is compiled
into one column expression, so scoring is a sum of comparisons.

At most ``max_rows`` labelled texts are used to fit, chosen by a hash of their
ids. Statistics cover each whole text; language, source and ids play no part.

Defined results: a null text counts as empty, an empty text has statistics of
zero and a score like any other; with labels of one kind only, every text gets
that label's share as its score; repeated rows and ties get equal scores.
"""

from __future__ import annotations

import math
from functools import reduce

import pandas as pd
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.llm.texts import text_function, whole_text
from inkstream.plans.common import materialize, read

MAX_ROWS = 20_000
TREES = 20
DEPTH = 3
LASSO = 0.002
SEED = 17

STATISTICS = ("size", "upper", "lower", "digits", "spaces", "symbols", "marks", "bars", "non_ascii",
              "word_length", "longest_word", "distinct_words", "distinct_lines", "line_length")

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_MARKS = b"!?"

# A rule: comparisons (statistic, is above, threshold) that must all hold.
Rule = frozenset[tuple[str, bool, float]]


def text_statistics(text: str) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one text."""
    data = text.encode()
    size = len(data) or 1
    words, lines = data.split(), data.splitlines()

    def share(kind: bytes) -> float:
        return (len(data) - len(data.translate(None, kind))) / size

    return (math.log1p(len(data)), share(_UPPER), share(_LOWER), share(_DIGITS), share(_SPACES), share(_SYMBOLS),
            share(_MARKS), data.count(b"|") / size, 1 - len(data.decode("ascii", "ignore")) / size if data else 0.0,
            sum(map(len, words)) / (len(words) or 1), math.log1p(max(map(len, words), default=0)),
            len(set(words)) / (len(words) or 1), len(set(lines)) / (len(lines) or 1),
            math.log1p(len(data) / (len(lines) or 1)))


def statistics(text: Column) -> Column:
    """A struct of ``STATISTICS`` for a text column."""
    @text_function(", ".join(f"{name} double" for name in STATISTICS))
    def column(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype=float)
    return column(text)


def _paths(node: JavaObject, above: tuple[tuple[str, bool, float], ...] = ()) -> list[Rule]:
    """The rules of a tree: the conditions on the way to each of its nodes."""
    if node.subtreeDepth() == 0:
        return []
    split = node.split()
    name, threshold = STATISTICS[split.featureIndex()], float(split.threshold())
    rules = []
    for child, is_above in ((node.leftChild(), False), (node.rightChild(), True)):
        path = (*above, (name, is_above, threshold))
        rules += [frozenset(path), *_paths(child, path)]
    return rules


def holds(rule: Rule, stats: str) -> Column:
    """Whether a rule holds for the statistics in the struct column ``stats``."""
    tests = [F.col(f"{stats}.{name}") > t if is_above else F.col(f"{stats}.{name}") <= t
             for name, is_above, t in sorted(rule)]
    return reduce(lambda a, b: a & b, tests)


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> tuple[float, dict[Rule, float]]:
    """The intercept and the weighted rules, from ``labels`` (doc_id, quality 0 or 1)."""
    chosen = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
              .select("doc_id", F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", statistics(whole_text()).alias("stats")),
                         "quality-sample").coalesce(1).cache()
    share, rows = sample.agg(F.avg("label"), F.count("label")).first()
    if not rows or share in (0.0, 1.0):
        sample.unpersist()
        share = min(max(0.5 if share is None else share, 1e-6), 1 - 1e-6)
        return math.log(share / (1 - share)), {}
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample.select("label", "stats.*"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=SEED).fit(vectors)
    rules = sorted({r for tree in forest._java_obj.trees() for r in _paths(tree.rootNode())}, key=sorted)
    ruled = sample.select("label", *[holds(r, "stats").cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    ruled = (VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(ruled)
             .select("label", "features"))
    model = LogisticRegression(regParam=LASSO, elasticNetParam=1.0, maxIter=60).fit(ruled)
    sample.unpersist()
    return model.intercept, {r: float(w) for r, w in zip(rules, model.coefficients) if w}


def rule_score(stats: str, intercept: float, rules: dict[Rule, float]) -> Column:
    """The probability of good quality as one expression over the struct column ``stats``."""
    total = reduce(lambda a, b: a + b, [F.when(holds(r, stats), w).otherwise(0.0) for r, w in rules.items()],
                   F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def quality_scores(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all ``documents``; a fifth of them, by a checksum of the id, is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    intercept, rules = fit_rules(docs, read(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), statistics(whole_text()).alias("stats")).select(
        "doc_id", "held_out", rule_score("stats", intercept, rules).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
