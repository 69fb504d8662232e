"""Queries without checking SQL, checked against answers computed plainly in Python."""

from __future__ import annotations

import datetime as dt
import itertools
import json

from pyspark.sql import functions as F

from inkstream.functions.keys import surrogate_key
from inkstream.operators.silver import media_mentions
from inkstream.operators.versions import explode_versions
from inkstream.plans import graphs
from inkstream.plans.common import bronze
from inkstream.sources.bronze import ENVELOPE_SCHEMA
from tests.conftest import data_dir
from tests.test_similarity_graph import _union_find


def _keyed_versions(spark, folder):
    v = explode_versions(bronze(spark, folder)).where(F.col("source_article_id").isNotNull())
    return v.withColumn("article_id", surrogate_key("source_system", "source_article_id"))


def test_media_components_match_union_find(spark):
    folder = data_dir("sf0.1")
    edges = (media_mentions(_keyed_versions(spark, folder)).where(F.col("media_url").isNotNull())
             .select(surrogate_key("source_system", "source_article_id").alias("article_id"), "media_url")
             .distinct().collect())
    want = _union_find([(r.article_id, r.media_url) for r in edges])
    got = {r.article_id: (r.component_id, r.component_size)
           for r in graphs.shared_media_components(spark, folder).collect()}
    assert got == want


def test_coauthor_components_match_union_find(spark):
    folder = data_dir("sf0.1")
    links = spark.read.parquet(f"{folder}/silver_article_authors.parquet").select(
        "article_id", "author_id").distinct().collect()
    groups = _union_find([(r.author_id, r.article_id) for r in links])
    articles = {}
    for r in links:
        if r.author_id in groups:
            articles.setdefault(groups[r.author_id][0], set()).add(r.article_id)
    got = {r.author_id: (r.component_id, r.component_size, r.articles)
           for r in graphs.coauthor_components(spark, folder).collect()}
    assert got == {a: (c, n, len(articles[c])) for a, (c, n) in groups.items()}
