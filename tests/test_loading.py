"""Loading landed pages: odd payloads, failing sources, load order and the scheduled day.

All pages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from inkstream.functions.html import html_to_text_value
from inkstream.functions.json_text import is_json
from inkstream.functions.times import instant
from inkstream.operators.graph import components
from inkstream.operators.versions import explode_versions
from inkstream.plans.daily import daily_refresh
from inkstream.sources.adapters import payload_status
from inkstream.sources.bronze import ENVELOPE_SCHEMA


def _guardian(*articles: dict | str) -> str:
    return json.dumps({"response": {"results": list(articles)}})


def _article(key: str, headline: str = "A headline") -> dict:
    return {"id": key, "sectionId": "world", "sectionName": "World", "webPublicationDate": "2024-01-01T00:00:00Z",
            "fields": {"headline": headline, "body": "<p>Text</p>"}}


def _page(payload: str, landed: str, folder: dt.date, source: str = "theguardian", system: str = "the_guardian") -> tuple:
    row = {"source": source, "ingestion_date": folder, "section": "world", "page": 1, "ingested_at": landed,
           "source_system": system, "url": "u", "request": [], "response_payload": payload}
    return tuple(row[f.name] for f in ENVELOPE_SCHEMA.fields)


@pytest.mark.parametrize(("payload", "status"), [
    ('{"response": {"results": []}} and more', "unparseable"), ("{'response': {'results': []}}", "unparseable"),
    (None, "null"), ('{"response": {"results": [{"id"', "unparseable"), ("plain text", "unparseable"),
    ('[{"id": "a"}]', "unparseable"), ('{"a": 1, "a": 2}', "no_results"),
    ('{"response": {"results": []}}', "empty"), ('{"response": {"results": ["x", {"id": "b"}]}}', "ok")])
def test_payload_status(spark, payload, status):
    df = spark.createDataFrame([(payload, "theguardian")], "p string, s string")
    assert df.select(payload_status(F.col("p"), F.col("s")).getField("status")).first()[0] == status


def test_one_bad_element_leaves_the_others(spark):
    day = dt.date(2024, 1, 1)
    pages = spark.createDataFrame([_page(_guardian("x", _article("b")), "2024-01-01T10:00:00Z", day)], ENVELOPE_SCHEMA)
    assert [r.source_article_id for r in explode_versions(pages).collect()] == ["b"]


def test_text_node_with_a_bare_sign_stays_whole():
    assert html_to_text_value("<p>a<5 &amp; b</p><p>c</p>") == "a<5 & b c"


def test_bare_time_is_no_instant(spark):
    df = spark.createDataFrame([("10:30",), ("2024-01-01T10:30:00Z",)], "t string")
    assert [r[0] is None for r in df.select(instant("t")).collect()] == [True, False]


def test_long_chain_is_one_component(spark):
    chain = spark.range(999).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(chain, "a", "b")
    assert found.count() == 1000 and {r[0] for r in found.select("component").distinct().collect()} == {0}


def test_broken_json_is_no_page(spark):
    broken = [_guardian(_article("a")) + " <!-- cut -->", _guardian(_article("b")).replace('"', "'")]
    pages = spark.createDataFrame([_page(p, "2024-01-01T10:00:00Z", dt.date(2024, 1, 1)) for p in [*broken, "5", '"text"']], ENVELOPE_SCHEMA)
    assert explode_versions(pages).count() == 0
    assert [r[0] for r in pages.select(is_json(F.col("response_payload"))).collect()] == [False, False, True, True]
