"""The nine silver tables built from two hand-written landings of invented articles.

Article a1 lands twice (its second version changes headline, body and word
count and drops its images); a2 shares an image and a keyword with a1, has
no body and a word count that is not a number.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from inkstream.operators.silver import build_tables
from inkstream.operators.versions import explode_versions
from inkstream.sources.bronze import ENVELOPE_SCHEMA

A1_V1 = {"id": "world/a1", "apiUrl": "https://api.example.com/world/a1", "sectionId": "world",
         "sectionName": "World news", "webPublicationDate": "2024-01-01T10:00:00Z",
         "fields": {"headline": "First", "wordcount": "120", "body": "<p>Old</p>"},
         "tags": [{"id": "profile/sam-lee", "type": "contributor", "webTitle": "Sam Lee",
                   "firstName": " Sam ", "lastName": "LEE"},
                  {"type": "keyword", "webTitle": "Climate Crisis"}],
         "elements": [{"relation": "main", "assets": [
             {"type": "image", "file": "https://img.example.com/500.jpg", "mimeType": "image/jpeg",
              "typeData": {"width": "500", "height": "300"}},
             {"type": "image", "file": "https://img.example.com/1000.jpg"}]}]}
A2 = {"id": "world/a2", "sectionId": "world", "sectionName": "World news",
      "webPublicationDate": "2024-01-01T11:00:00Z", "fields": {"headline": "Second", "wordcount": "n/a"},
      "tags": [{"type": "keyword", "webTitle": " climate crisis "}],
      "elements": [{"relation": "thumbnail", "assets": [{"type": "image", "file": "https://img.example.com/500.jpg"}]}]}
A1_V2 = {"id": "world/a1", "apiUrl": "https://api.example.com/world/a1", "sectionId": "world",
         "sectionName": "World news", "webPublicationDate": "2024-01-01T10:00:00Z",
         "fields": {"headline": "First (updated)", "wordcount": 125,
                    "body": "<p>Café &amp; <b>tea</b></p>", "lastModified": "2024-01-02T20:00:00Z"},
         "tags": [{"id": "profile/sam-lee", "type": "contributor", "webTitle": "Sam Lee",
                   "firstName": " Sam ", "lastName": "LEE"},
                  {"type": "keyword", "webTitle": "Climate Crisis"}],
         "elements": []}


def _page(day: str, at: str, results: list) -> tuple:
    request = [("section", "world"), ("page", "1")]
    payload = json.dumps({"response": {"results": results}})
    return ("theguardian", dt.date.fromisoformat(day), "world", 1, at,
            "the_guardian", "https://api.example.com/search", request, payload)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [_page("2024-01-02", "2024-01-02T06:00:00+00:00", [A1_V1, A2]),
            _page("2024-01-03", "2024-01-03T06:00:00Z", [A1_V2])]
    pages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    built = build_tables(explode_versions(pages), pages, "2024-03-01")
    return {name: df.collect() for name, df in built.items()}


def test_articles_keep_latest_version(tables):
    rows = {r.article_id: r for r in tables["articles"]}
    assert set(rows) == {"7c65b13fc859d7f6137a9b46236ada07", "f1286d2e82112d5a810ea3a1db811ee5"}
    a1 = rows["7c65b13fc859d7f6137a9b46236ada07"]
    assert (a1.headline, a1.wordcount, str(a1.ingestion_date)) == ("First (updated)", 125, "2024-01-03")
    assert a1.section_id == "ebaf6ebfbbf003594668b529854f477d"
    assert rows["f1286d2e82112d5a810ea3a1db811ee5"].wordcount is None
    assert str(a1.processed_at) == "2024-03-01"


def test_content_is_plain_text(tables):
    rows = {r.article_id: r for r in tables["article_content"]}
    a1 = rows["7c65b13fc859d7f6137a9b46236ada07"]
    assert a1.body_text == "Café & tea" and a1.last_modified is not None
    a2 = rows["f1286d2e82112d5a810ea3a1db811ee5"]
    assert (a2.body_text, a2.summary_text, a2.trail_text) == ("", "", "")


def test_dimensions(tables):
    (section,) = tables["sections"]
    assert section.section_id == "ebaf6ebfbbf003594668b529854f477d"
    (author,) = tables["authors"]
    assert (author.author_id, author.first_name, author.last_name, author.bio, author.twitter_handle) == (
        "5a26d48d4ba6c5bc00e2ca29b260298b", "sam", "lee", "", None)
    values = {r.tag_value: r.tag_id for r in tables["tags"]}
    assert set(values) == {"sam lee", "climate crisis"}
    assert values["climate crisis"] == "c5aee68242be44cc5f254d1fdfee140a"
    (source,) = tables["sources"]
    assert (source.source_name, source.api_url) == ("The Guardian", "https://api.example.com/search")


def test_links_and_media(tables):
    assert len(tables["article_authors"]) == 1
    tag_links = tables["article_tags"]
    assert len(tag_links) == 2 and {r.tag_id for r in tag_links} == {"c5aee68242be44cc5f254d1fdfee140a"}
    media = tables["article_media"]
    assert len(media) == 3
    shared = [r for r in media if r.media_url.endswith("/500.jpg")]
    assert len({r.article_id for r in shared}) == 2


def test_input_order_does_not_matter(spark):
    rows = [_page("2024-01-03", "2024-01-03T06:00:00Z", [A1_V2]),
            _page("2024-01-02", "2024-01-02T06:00:00+00:00", [A1_V1, A2])]
    pages = spark.createDataFrame(rows * 2, ENVELOPE_SCHEMA).repartition(3)
    built = build_tables(explode_versions(pages), pages, "2024-03-01", ["articles"])["articles"]
    headlines = sorted(r.headline for r in built.collect())
    assert headlines == ["First (updated)", "Second"]
