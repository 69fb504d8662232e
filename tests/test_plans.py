"""Physical plans: pruning, pushdown, broadcast lexicons, and Python only where needed."""

from __future__ import annotations

from pyspark.sql import functions as F

from inkstream.operators import scoring
from inkstream.operators.silver import build_tables
from inkstream.operators.versions import explode_versions
from inkstream.plans import gold
from inkstream.plans.common import bronze, read
from inkstream.sources import bronze as store
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_store_reads_only_requested_partitions(spark, tmp_path):
    pages = store.read_bronze_table(spark, f"{data_dir('sf0.001')}/bronze_pages.parquet")
    root = str(tmp_path / "bronze")
    store.write_bronze_store(pages, root)
    first = pages.select("source", "ingestion_date", "section").first()
    sliced = store.bronze_slice(store.read_bronze_store(spark, root), first.source, first.ingestion_date,
                                first.section)
    plan = _plan(sliced)
    assert "PartitionFilters: [" in plan and "isnotnull(source" in plan
    assert sliced.count() >= 1


def test_landing_again_replaces_only_that_page(spark, tmp_path):
    pages = store.read_bronze_table(spark, f"{data_dir('sf0.001')}/bronze_pages.parquet")
    root = str(tmp_path / "bronze")
    store.write_bronze_store(pages, root)
    before = store.read_bronze_store(spark, root).count()
    one = pages.limit(1).withColumn("ingested_at", F.lit("2099-01-01T00:00:00Z"))
    store.write_bronze_store(one, root)
    after = store.read_bronze_store(spark, root)
    key = one.select("source", "ingestion_date", "section", "page").first()
    same_page = after.where((F.col("source") == key.source) & (F.col("ingestion_date") == key.ingestion_date)
                            & (F.col("section") == key.section) & (F.col("page") == key.page))
    assert [r.ingested_at for r in same_page.collect()] == ["2099-01-01T00:00:00Z"]
    others_before = before - pages.where(
        (F.col("source") == key.source) & (F.col("ingestion_date") == key.ingestion_date)
        & (F.col("section") == key.section) & (F.col("page") == key.page)).count()
    assert after.count() == others_before + 1


def test_slice_filters_reach_the_scan(spark):
    pages = bronze(spark, data_dir("sf0.01"))
    part = pages.where((F.col("source") == "theguardian") & (F.col("ingestion_date") == F.lit("2024-05-11")))
    plan = _plan(part)
    assert "PushedFilters: [IsNotNull(source), IsNotNull(ingestion_date), EqualTo(source,theguardian)" in plan


def test_lexicon_is_broadcast_and_counts_aggregate_map_side(spark):
    folder = data_dir("sf0.01")
    scored = scoring.scored_articles(read(spark, folder, "silver_articles"), read(spark, folder, "silver_content"))
    plan = _plan(scoring.sentiment(scored, read(spark, folder, "emotion_lexicon")))
    assert "BroadcastHashJoin" in plan and "partial_count" in plan


def test_python_runs_only_for_html_after_deduplication(spark):
    pages = bronze(spark, data_dir("sf0.01"))
    tables = build_tables(explode_versions(pages), pages, "2024-07-08")
    content_plan = _plan(tables["article_content"])
    assert content_plan.count("ArrowEvalPython") == 1
    assert content_plan.index("ArrowEvalPython") < content_plan.index("Generate")
    for name in ("articles", "sections", "tags", "article_tags", "article_authors", "article_media"):
        assert "EvalPython" not in _plan(tables[name]), name
    assert "WindowGroupLimit" in _plan(tables["articles"])


def test_new_store_is_landed_without_moving_pages_afterwards(spark, tmp_path):
    # Made-up pages. Only a write that replaces pages leaves no marker beside them.
    pages = spark.createDataFrame([("a", None, "s", i, "2024-01-01T00:00:00Z", "a", "u", [("k", "v")], "{}") for i in (1, 1, 2)],
                                  store.ENVELOPE_SCHEMA)
    root = str(tmp_path / "bronze")
    store.write_bronze_store(pages, root)
    assert (tmp_path / "bronze" / "_SUCCESS").exists()
    store.write_bronze_store(pages.where("page = 2").withColumn("url", F.lit("new")), root)
    assert sorted((r.page, r.url) for r in store.read_bronze_store(spark, root).collect()) == [(1, "u"), (1, "u"), (2, "new")]


def test_more_text_is_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(gold, "TASK_CHARACTERS", 1000)
    scored = spark.range(200).select(F.col("id").cast("string").alias("article_id"), F.lit("s").alias("source_system"),
                                     F.repeat(F.lit("one two "), 25).alias("text"))
    counts = gold.term_counts(scored)
    assert counts.rdd.getNumPartitions() > 40
    assert {(r.token, r.tf) for r in counts.collect()} == {("one", 25), ("two", 25)} and counts.count() == 400
