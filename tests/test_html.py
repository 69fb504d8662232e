"""HTML to text: the documented cases, null handling, and the Spark column."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from inkstream.functions.html import html_to_text, html_to_text_value
from inkstream.functions.json_paths import element_paths_udf
from inkstream.operators.silver import latest_then_convert

CASES = [
    ("<p>Hello <b>world</b>!</p>", "Hello world !"),
    ("un<i>believ</i>able", "un believ able"),
    ("A&nbsp;&amp; B", "A & B"),
    ("&amp;lt;", "&lt;"),
    ("<h1>cut&amp</h1>", "cut&"),
    ('<script>var t="</p>";</script><style>p{}</style><!-- c -->x', "x"),
    ('<a title="a>b">x</a>', "x"),
    ("1 < 2", "1 < 2"),
    ("<p><b>open<br><p>next", "open next"),
    ("  plain text\n", "plain text"),
    (None, ""),
    ("", ""),
]


@pytest.mark.parametrize("raw,text", CASES)
def test_value(raw, text):
    assert html_to_text_value(raw) == text


def test_column(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(CASES)], "i int, html string")
    got = {r.i: r.text for r in df.select("i", html_to_text("html").alias("text")).collect()}
    assert got == {i: text for i, (_, text) in enumerate(CASES)}


def test_python_gets_long_texts_in_small_batches(spark):
    for setting in ("maxRecordsPerBatch", "maxBytesPerBatch"):
        spark.conf.unset(f"spark.sql.execution.arrow.{setting}")

    @F.pandas_udf("long")
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    for length, most in ((10, 500), (1 << 20, 10)):
        rows = spark.range(0, 1200 if length == 10 else 40, 1, 1).select(F.repeat(F.lit("x"), length).alias("raw"))
        for column in (html_to_text("raw"), element_paths_udf("raw", "raw")):
            assert rows.select(column.alias("_"), batch("raw").alias("n")).agg(F.max("n")).first()[0] <= most


def test_batches_are_small_in_the_session_that_owns_the_table(spark):
    """The active session may be another one than the table's."""
    other = spark.newSession()
    other.conf.set("spark.sql.shuffle.partitions", "1")

    @F.pandas_udf("long")
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    rows = other.range(0, 1200, 1, 1).select("id", F.lit("<p>x</p>").alias("raw"), F.lit(1).alias("_ts"))
    texts = latest_then_convert(rows, ["id"], ["id", "text"], {"text": "raw"})
    assert texts.select(batch("text").alias("n")).agg(F.max("n")).first()[0] <= 500
