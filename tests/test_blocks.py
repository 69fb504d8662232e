"""Comparing articles in blocks: few meetings for short texts, and the same answers however a block is cut up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from inkstream.plans import related, stories


def _pair(one: str, other: str) -> pd.DataFrame:
    rnd = np.random.default_rng(5)
    rows = [(one, other, block, f"{rnd.integers(1 << 40):x}", int(rnd.integers(0, 100 * related.HOUR)), rnd.random(),
             np.sort(rnd.choice(40, 6, replace=False)), rnd.integers(1, 4, 6).astype(float))
            for block in sorted({one, other}) for _ in range(40)]
    return pd.DataFrame(rows, columns=["one", "other", "block", "article_id", "at", "score", "tokens", "weights"])


def _sorted(frame: pd.DataFrame) -> list:
    return sorted(frame.itertuples(index=False, name=None))


def test_best_matches_do_not_depend_on_tiles(monkeypatch):
    whole = _sorted(related.best_matches(_pair("a", "b"), 3, 24))
    monkeypatch.setattr(related, "TILE", 7)
    assert len(whole) > 200 and _sorted(related.best_matches(_pair("a", "b"), 3, 24)) == whole


def test_blocks_too_far_apart_match_nothing(spark):
    pair = _pair("a", "b")
    pair.loc[pair["block"] == "b", "at"] += 1000 * related.HOUR
    frame = spark.createDataFrame(pair.assign(tokens=pair["tokens"].map(list), weights=pair["weights"].map(list)))
    found = frame.groupBy("one").applyInPandas(lambda rows: related.best_matches(rows, 3, 24), (
        "article_id string, related_id string, similarity double, hours_later double, tone_gap double"))
    assert found.count() == 0


@pytest.mark.parametrize("other", ["a", "b"])
def test_story_links_do_not_depend_on_tiles(monkeypatch, other):
    whole = _sorted(stories.story_links(_pair("a", other), 0.5, 24))
    monkeypatch.setattr(related, "TILE", 7)
    assert whole and _sorted(stories.story_links(_pair("a", other), 0.5, 24)) == whole


def test_many_short_articles_of_few_days_meet_once(spark):
    articles = spark.range(3000).select(F.col("id").cast("string").alias("article_id"), F.lit(1).cast("long").alias("stretch"),
                                        F.when(F.col("id") % 2 == 0, "x").otherwise("y").alias("source_system"), F.lit(100).alias("words"))
    assert related.block_pairs(articles, related.BLOCK)[1].count() == 1
    assert stories.time_blocks(articles, related.BLOCK)[1].count() == 1
