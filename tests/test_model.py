"""The sentiment classifier: held-out rows stay out of training and it beats the majority class."""

from __future__ import annotations

from pyspark.sql import functions as F

from inkstream.plans import model
from tests.conftest import data_dir


def test_training_rows_exclude_held_out(spark):
    labelled = spark.read.parquet(f"{data_dir('sf0.1')}/labelled_texts.parquet")
    rows = model.labelled_rows(labelled)
    train = rows.where(~F.col("holdout"))
    assert train.where(F.col("sample_id") % 5 == 0).count() == 0
    assert set(r.label for r in rows.select("label").distinct().collect()) <= set(model.CLASSES)


def test_held_out_quality(spark):
    metrics = {r.metric: r.value for r in model.sentiment_model_eval(spark, data_dir("sf0.1")).collect()}
    assert metrics["rows"] > 0
    assert metrics["accuracy"] >= 0.55
    assert metrics["macro_f1"] >= 0.45


def test_scores_every_article(spark):
    folder = data_dir("sf0.01")
    scores = model.model_scores(spark, folder)
    n_articles = spark.read.parquet(f"{folder}/silver_articles.parquet").count()
    assert scores.count() == n_articles
    assert scores.where((F.col("probability") < 1 / 3 - 1e-9) | (F.col("probability") > 1)).count() == 0


def test_training_weighs_only_features_that_differ(spark):
    texts = [(i, f"{'good' if i % 2 else 'bad'} day {i % 7}", "positive" if i % 2 else "negative") for i in range(40)]
    alike = [(i, "same words", "positive" if i % 3 else "negative") for i in range(12)]
    for rows, most in ((texts, 3), (alike, 1)):
        frame = spark.createDataFrame(rows, "sample_id long, text string, label string")
        trained = model.sentiment_pipeline().fit(frame)
        assert trained.stages[-1].coefficientMatrix.numCols <= most
        right = model.predict(trained, frame).select("sample_id", "predicted_label").join(frame, "sample_id").where("label = predicted_label").count()
        assert right == (40 if rows is texts else 8)
