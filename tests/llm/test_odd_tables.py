"""Every corpus operator and pipeline stage on odd tables: nulls, repeated rows, clashing columns, no rows at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from inkstream.llm import (exact_dedup, language_id, licences, packing, phrases, quality, secrets, simhash_dedup, source_mix,
                           text_fingerprint, toxicity, url_filter)

# Names that the operators use themselves for columns they add on the way.
CLASHING = ["label", "toxic", "quality", "row", "words", "rank", "slot", "start", "size", "epoch", "bucket", "block", "score", "stats",
            "piece", "place", "length", "hash", "component", "fingerprint", "found", "n", "host", "path", "rule", "verdict", "kind"]

BY_DOCUMENT = [exact_dedup.exact_copies, quality.quality_scores, toxicity.toxic_severity,
               secrets.secret_spans, licences.licence_labels, simhash_dedup.simhash_components, language_id.document_languages]


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp(request.param)
    # Texts are made up; some are repeated, empty, missing or very long.
    rows = [(i, f"Some plain words about item {i % 17} and its use. " * (i % 5 + 1), ["en", "fr", None][i % 3], ["a", "b", None][i % 3])
            for i in range(60)]
    rows += [(100, None, None, None), (101, "", "en", "a"), (102, " \n" * 1000, "fr", "c"), (103, "word " * 100_000, "en", "a"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 7 == 0)) for i in range(0, 60, 2)] + [(101, None, None), (999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([(1, "http://example.org/a", None), (2, None, "<p>"), (2, None, "<p>"), (3, "no url", "")],
                                  "page_id long, url string, html string")
    for name, table in (("documents", docs), ("labels", labels), ("pages", pages)):
        clashing = [F.lit("clash").alias(c) for c in CLASHING if c not in table.columns]
        table = table.select("*", *clashing).repartition(3)
        (table if request.param == "odd" else table.limit(0)).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("query", BY_DOCUMENT, ids=lambda q: q.__name__)
def test_one_row_for_each_document(spark, folder, query):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = query(spark, folder)
    assert sorted(r[0] for r in found.select("doc_id").collect()) == sorted(r[0] for r in docs.select("doc_id").collect())


def test_other_results(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert text_fingerprint.document_fingerprints(docs).count() == docs.count()
    for query in (source_mix.mixed_sources, packing.packed_documents):
        found = query(spark, folder)
        assert found.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert url_filter.page_verdicts(spark, folder).count() == spark.read.parquet(f"{folder}/pages.parquet").count()
    assert phrases.document_phrases(spark, folder).where("a < 100").count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=lambda s: s.__name__)
def test_stages(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = stage(spark, docs, folder)
    assert result.select("doc_id").distinct().count() <= docs.select("doc_id").distinct().count()
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert result.schema == docs.schema
