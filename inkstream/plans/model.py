"""A text classifier for article sentiment, trained on hand-labelled texts.

MLlib pipeline: letter-run tokens, hashed term frequencies, IDF weighting
and a multinomial logistic regression. Training and scoring are distributed
Spark jobs; the fitted pipeline is saved under the work folder so later runs
score with the same model.

Training rows: labelled texts with exact repeats removed and labels trimmed,
lowercased and kept only when positive, negative or neutral. Rows whose
``sample_id`` is divisible by 5 are held out and never used for fitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, RegexTokenizer, SQLTransformer, StringIndexer,
                                VarianceThresholdSelector, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.text import TOKEN_PATTERN, norm
from inkstream.operators.scoring import scored_articles
from inkstream.plans.common import log, materialize, read, work_dir

CLASSES = ("positive", "negative", "neutral")
HOLDOUT_MODULUS = 5
# Stronger than for scoring, as a review needs probabilities that are not too sure of themselves.
REVIEW_REG = 0.1


def labelled_rows(labelled: DataFrame) -> DataFrame:
    """(sample_id, text, label, holdout) from hand-labelled texts."""
    label = norm("label")
    return (labelled.distinct().where(label.isin(*CLASSES))
            .select("sample_id",
                    F.concat_ws(" ", F.coalesce("headline", F.lit("")), "text").alias("text"),
                    label.alias("label"),
                    (F.col("sample_id") % HOLDOUT_MODULUS == 0).alias("holdout")))


def sentiment_pipeline(num_features: int = 1 << 18, reg: float = 0.01) -> Pipeline:
    """The untrained classifier.

    Features alike in all training texts, mostly hashes that no word has, would get
    a weight of zero. They are left out before the regression, as each of its steps
    sends a number for every feature and class to the driver. A feature that is always
    zero stays, so that there is one even if all texts are alike.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="weighted"),
        VarianceThresholdSelector(featuresCol="weighted", outputCol="telling", varianceThreshold=0.0),
        SQLTransformer(statement="SELECT *, 0.0D AS nothing FROM __THIS__"),
        VectorAssembler(inputCols=["telling", "nothing"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_index", family="multinomial",
                           regParam=reg, elasticNetParam=0.0, maxIter=100),
    ])


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit on the training rows only."""
    train = labelled_rows(labelled).where(~F.col("holdout"))
    return sentiment_pipeline().fit(train)


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Adds predicted_label and probability (of that class) to rows with a ``text`` column."""
    indexer = model.stages[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label",
                             labels=indexer.labels)
    scored = to_label.transform(model.transform(texts.withColumn("label", F.lit(indexer.labels[0]))))
    return scored.withColumn("probability", F.array_max(vector_to_array("probability")))


def evaluate(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """rows, accuracy and macro F1 on the held-out rows (a class never predicted scores 0).

    With no held-out rows, rows is 0 and accuracy is null.
    """
    held = labelled_rows(labelled).where(F.col("holdout"))
    pred = predict(model, held.drop("label")).select(
        "sample_id", "predicted_label").join(held.select("sample_id", "label"), "sample_id")
    per_class = []
    for c in CLASSES:
        tp = F.count_if((F.col("label") == c) & (F.col("predicted_label") == c))
        fp = F.count_if((F.col("label") != c) & (F.col("predicted_label") == c))
        fn = F.count_if((F.col("label") == c) & (F.col("predicted_label") != c))
        per_class.append(F.when(2 * tp + fp + fn == 0, F.lit(0.0))
                         .otherwise(2 * tp / (2 * tp + fp + fn)))
    summary = pred.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.try_divide(F.count_if(F.col("label") == F.col("predicted_label")),
                     F.count(F.lit(1))).alias("accuracy"),
        (sum(per_class) / F.lit(float(len(CLASSES)))).alias("macro_f1"))
    return summary.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("rows", "accuracy", "macro_f1")])).alias("m")).select("m.*")


def sentiment_model_eval(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows, accuracy and macro F1 of the sentiment classifier."""
    labelled = read(spark, root, "labelled_texts")
    return evaluate(fit(labelled), labelled)


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train on labelled texts, save the model, and classify every stored article."""
    labelled = read(spark, root, "labelled_texts")
    model = fit(labelled)
    for row in evaluate(model, labelled).collect():
        log.info("sentiment model, held-out %s: %s", row["metric"], row["value"])
    path = f"{work_dir(spark, 'sentiment_model')}/model"
    model.write().overwrite().save(path)
    model = PipelineModel.load(path)
    articles = scored_articles(read(spark, root, "silver_articles"), read(spark, root, "silver_content"))
    return predict(model, articles.select("article_id", "text")).select(
        "article_id", "predicted_label", "probability")


# --- reviewing the labels ----------------------------------------------------------------

FOLDS = 5


def _judge(texts: DataFrame, train: DataFrame) -> DataFrame:
    """(sample_id, suggested_label, probability) of ``texts`` by a model fitted on ``train`` (text, label)."""
    known = sorted(r[0] for r in train.select("label").distinct().collect())
    if len(known) < 2:
        # One label or none can't train a classifier: it is all there is to suggest, with nothing to tell it from the others.
        return texts.select("sample_id", F.lit(known[0] if known else CLASSES[-1]).alias("suggested_label"),
                            F.lit(1 / len(CLASSES)).alias("probability"))
    return predict(sentiment_pipeline(reg=REVIEW_REG).fit(train), texts.select("sample_id", "text")).select(
        "sample_id", F.col("predicted_label").alias("suggested_label"), "probability")


def review_labels(labelled: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Judges each labelled text by a model that was trained without it and without any equal text.

    Texts are dealt into ``folds`` by their hash, so equal texts stay together,
    and each fold is judged by a model fitted on the others.
    """
    label = norm("label")
    rows = materialize(labelled.dropDuplicates(["sample_id"]).select(
        "sample_id", F.when(label.isin(*CLASSES), label).alias("label"), F.pmod(F.xxhash64("text"), F.lit(folds)).alias("fold"),
        F.concat_ws(" ", F.coalesce("headline", F.lit("")), "text").alias("text")), "labelled-texts")
    judged = None
    for fold in range(folds):
        part = _judge(rows.where(F.col("fold") == fold), rows.where((F.col("fold") != fold) & F.col("label").isNotNull()).select("text", "label"))
        judged = part if judged is None else judged.unionByName(part)
    return rows.select("sample_id", "label").join(judged, "sample_id").select(
        "sample_id", "label", "suggested_label", F.greatest("probability", F.lit(1 / len(CLASSES))).alias("probability"),
        (F.col("label") == F.col("suggested_label")).alias("agrees"))


def label_review(spark: SparkSession, root: str) -> DataFrame:
    """Hand-made labels next to what a model that never saw them suggests."""
    return review_labels(read(spark, root, "labelled_texts"))
