"""Jobs that rewrite a store they are given: bridges, redaction, marks of landing times, re-keying."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from inkstream.operators import scoring
from inkstream.plans.related import related_articles
from inkstream.sources.storage import replace_table, write_table
from tests.conftest import data_dir

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("partition_by", [(), ("d",)])
def test_a_table_is_replaced_by_rows_worked_out_from_it(spark, tmp_path, partition_by):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([("a", D1), ("a", D1), ("b", D2)], "k string, d date"), path, partition_by)
    replace_table(spark.read.parquet(path).where("k = 'a'").distinct(), path, partition_by)
    assert _rows(spark.read.parquet(path)) == [("a", D1)]


def test_related_articles_do_not_depend_on_the_size_of_blocks(spark):
    folder = data_dir("odd")
    scored = scoring.scored_articles(*[spark.read.parquet(f"{folder}/silver_{t}.parquet") for t in ("articles", "content")])
    lexicon = spark.read.parquet(f"{folder}/emotion_lexicon.parquet")
    assert _rows(related_articles(scored, lexicon, block=3)) == _rows(related_articles(scored, lexicon))
