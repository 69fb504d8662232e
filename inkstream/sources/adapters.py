"""Publisher payload mappings.

Each publisher's API returns its own JSON shape. An adapter declares the
payload fields we use (an explicit schema, so a field absent from a whole
batch reads as null instead of failing analysis) and one projection from a
result element to the common article struct below. Everything downstream is
written once against that struct, so a new publisher needs only an adapter.

Leaves are declared as strings: Spark keeps a JSON number's text for a string
field, and silver casts them with ``try_cast``-style rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.functions.json_text import is_json_object
from inkstream.functions.text import norm

S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


def _strings(*names: str) -> T.StructType:
    return _struct(*[(n, S) for n in names])


def _nested(path: tuple[str, ...], dtype: T.DataType) -> T.DataType:
    for name in reversed(path):
        dtype = _struct((name, dtype))
    return dtype


AUTHOR_MENTION = _strings("source_author_id", "first_name", "last_name", "bio", "twitter_handle")
TAG_MENTION = _struct(("tag_type", S), ("tag_value", S), ("linked", T.BooleanType()))
MEDIA_MENTION = _strings("media_type", "media_url", "mime_type", "caption", "credit",
                         "width", "height", "relation")

# The common article struct every adapter projects to. Names are silver's;
# values are raw text except names and tag values, which are normalized.
ARTICLE = _struct(
    ("source_article_id", S), ("article_url", S), ("headline", S), ("published", S),
    ("section_key", S), ("section_name", S), ("subsection_name", S), ("wordcount", S),
    ("body", S), ("summary", S), ("trail", S), ("last_modified", S),
    ("has_content", T.BooleanType()),
    ("authors", T.ArrayType(AUTHOR_MENTION)),
    ("tags", T.ArrayType(TAG_MENTION)),
    ("media", T.ArrayType(MEDIA_MENTION)),
)


@dataclass(frozen=True)
class Adapter:
    """How one publisher's payload maps to the common article struct."""

    source: str                 # config key, used in bronze paths
    source_system: str          # logical name, used in rows and keys
    display_name: str
    results_path: tuple[str, ...]
    element_schema: T.StructType
    project: Callable[[Column, Column], Column]  # (element, bronze section) -> ARTICLE

    @property
    def payload_schema(self) -> T.DataType:
        return _nested(self.results_path, T.ArrayType(self.element_schema))

    def results(self, parsed: Column) -> Column:
        for name in self.results_path:
            parsed = parsed.getField(name)
        return parsed

    def articles(self, payload: Column, section: Column) -> Column:
        """Array of ARTICLE structs for a payload text; null if not an object with results.

        An element that isn't an object makes the whole array unreadable under
        the schema. Only then are the elements read as texts and parsed one by
        one, so the page's other articles are kept.
        """
        elements = self.results(F.from_json(payload, self.payload_schema))
        texts = self.results(F.from_json(payload, _nested(self.results_path, T.ArrayType(S))))
        single = F.filter(F.transform(texts, lambda t: F.when(
            F.json_object_keys(t).isNotNull(), F.from_json(t, self.element_schema))), lambda e: e.isNotNull())
        return F.when(is_json_object(payload), F.transform(F.coalesce(elements, single), lambda e: self.project(e, section)))


def _article(**values: Column) -> Column:
    missing = [f.name for f in ARTICLE.fields if f.name not in values]
    for name in missing:
        values[name] = F.lit(None)
    return F.struct(*[values[f.name].cast(f.dataType).alias(f.name) for f in ARTICLE.fields])


def _empty(dtype: T.StructType) -> Column:
    return F.array().cast(T.ArrayType(dtype))


# --- The Guardian -----------------------------------------------------------

GUARDIAN_ELEMENT = _struct(
    ("id", S), ("apiUrl", S), ("sectionId", S), ("sectionName", S), ("webPublicationDate", S),
    ("fields", _strings("headline", "wordcount", "body", "standfirst", "trailText", "lastModified")),
    ("tags", T.ArrayType(_strings("id", "type", "webTitle", "firstName", "lastName", "bio",
                                  "twitterHandle"))),
    ("elements", T.ArrayType(_struct(
        ("relation", S),
        ("assets", T.ArrayType(_struct(
            ("type", S), ("file", S), ("mimeType", S),
            ("typeData", _strings("caption", "credit", "width", "height")))))))),
)


def _guardian(e: Column, section: Column) -> Column:
    tags = F.coalesce(e["tags"], F.array())
    contributors = F.filter(tags, lambda t: t["type"] == "contributor")
    media = F.flatten(F.transform(
        F.coalesce(e["elements"], F.array()),
        lambda el: F.transform(
            F.coalesce(el["assets"], F.array()),
            lambda a: F.struct(
                a["type"].alias("media_type"), a["file"].alias("media_url"),
                a["mimeType"].alias("mime_type"), a["typeData"]["caption"].alias("caption"),
                a["typeData"]["credit"].alias("credit"), a["typeData"]["width"].alias("width"),
                a["typeData"]["height"].alias("height"), el["relation"].alias("relation")))))
    return _article(
        source_article_id=e["id"], article_url=e["apiUrl"], headline=e["fields"]["headline"],
        published=e["webPublicationDate"], section_key=e["sectionId"],
        section_name=e["sectionName"], wordcount=e["fields"]["wordcount"],
        body=e["fields"]["body"], summary=e["fields"]["standfirst"],
        trail=e["fields"]["trailText"], last_modified=e["fields"]["lastModified"],
        has_content=F.lit(True),
        authors=F.transform(contributors, lambda t: F.struct(
            t["id"].alias("source_author_id"), norm(t["firstName"]).alias("first_name"),
            norm(t["lastName"]).alias("last_name"), t["bio"].alias("bio"),
            norm(t["twitterHandle"]).alias("twitter_handle"))),
        tags=F.transform(tags, lambda t: F.struct(
            t["type"].alias("tag_type"), norm(t["webTitle"]).alias("tag_value"),
            (t["type"].isNotNull() & (t["type"] != "contributor")).alias("linked"))),
        media=media,
    )


# --- The New York Times -----------------------------------------------------

NYTIMES_ELEMENT = _struct(
    ("_id", S), ("id", S), ("web_url", S), ("headline", _strings("main")), ("abstract", S),
    ("pub_date", S), ("body", S), ("section_name", S), ("subsection_name", S),
    ("byline", _struct(("person", T.ArrayType(_strings("firstname", "lastname"))))),
    ("keywords", T.ArrayType(_strings("name", "value"))),
    ("multimedia", T.ArrayType(_strings("type", "url", "caption", "credit", "width", "height"))),
)


def _nytimes(e: Column, section: Column) -> Column:
    sub = e["subsection_name"]
    section_key = F.concat(norm(e["section_name"]),
                           F.when(sub.isNotNull(), F.concat(F.lit("/"), norm(sub))).otherwise(F.lit("")))
    return _article(
        source_article_id=F.coalesce(e["id"], e["_id"]), article_url=e["web_url"],
        headline=e["headline"]["main"], published=e["pub_date"], section_key=section_key,
        section_name=e["section_name"], subsection_name=sub,
        body=e["body"], summary=e["abstract"], has_content=F.lit(True),
        authors=F.transform(F.coalesce(e["byline"]["person"], F.array()), lambda p: F.struct(
            F.concat(norm(p["firstname"]), F.lit("-"), norm(p["lastname"])).alias("source_author_id"),
            norm(p["firstname"]).alias("first_name"), norm(p["lastname"]).alias("last_name"),
            F.lit(None).cast(S).alias("bio"), F.lit(None).cast(S).alias("twitter_handle"))),
        tags=F.transform(F.coalesce(e["keywords"], F.array()), lambda k: F.struct(
            k["name"].alias("tag_type"), norm(k["value"]).alias("tag_value"),
            F.lit(True).alias("linked"))),
        media=F.transform(F.coalesce(e["multimedia"], F.array()), lambda m: F.struct(
            m["type"].alias("media_type"), m["url"].alias("media_url"),
            F.lit(None).cast(S).alias("mime_type"), m["caption"].alias("caption"),
            m["credit"].alias("credit"), m["width"].alias("width"), m["height"].alias("height"),
            F.lit(None).cast(S).alias("relation"))),
    )


# --- The Washington Post ----------------------------------------------------

WASHINGTONPOST_ELEMENT = _struct(
    ("_id", S), ("display_date", S), ("publish_date", S), ("headlines", _strings("basic")),
    ("taxonomy", _struct(("tags", T.ArrayType(_strings("text"))))),
)


def _washingtonpost(e: Column, section: Column) -> Column:
    return _article(
        source_article_id=e["_id"], headline=e["headlines"]["basic"],
        published=F.coalesce(e["publish_date"], e["display_date"]), section_key=section,
        has_content=F.lit(False), authors=_empty(AUTHOR_MENTION), media=_empty(MEDIA_MENTION),
        tags=F.transform(F.coalesce(e["taxonomy"]["tags"], F.array()), lambda t: F.struct(
            F.lit("keyword").alias("tag_type"), norm(t["text"]).alias("tag_value"),
            F.lit(True).alias("linked"))),
    )


GUARDIAN = Adapter("theguardian", "the_guardian", "The Guardian", ("response", "results"),
                   GUARDIAN_ELEMENT, _guardian)
NYTIMES = Adapter("nytimes", "new_york_times", "The New York Times", ("response", "docs"),
                  NYTIMES_ELEMENT, _nytimes)
WASHINGTONPOST = Adapter("wp", "washington_post", "The Washington Post", ("items",),
                         WASHINGTONPOST_ELEMENT, _washingtonpost)

ADAPTERS: tuple[Adapter, ...] = (GUARDIAN, NYTIMES, WASHINGTONPOST)


def by_source_system(adapters=ADAPTERS) -> dict[str, Adapter]:
    return {a.source_system: a for a in adapters}


def by_source(adapters=ADAPTERS) -> dict[str, Adapter]:
    return {a.source: a for a in adapters}


def dispatch(key: Column, choices: dict[str, Column], default: Column | None = None) -> Column:
    """CASE over a key column; only the matching branch is evaluated per row."""
    expr = None
    for value, branch in choices.items():
        expr = F.when(key == value, branch) if expr is None else expr.when(key == value, branch)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def payload_status(payload: Column, key: Column, adapters=ADAPTERS, by: str = "source") -> Column:
    """Classify a page payload against its publisher's result array.

    Returns a struct ``(status, results)``: status is 'null' (no payload),
    'unparseable' (not a JSON object), 'no_results' (an object without the
    result array), 'empty' (the array is present and empty) or 'ok'; results
    is the array's size, or null when there is no array. A publisher without
    an adapter has no result array to find.
    """
    # Elements are counted as texts, so no article is parsed for its page's status.
    size = dispatch(key, {
        a.source if by == "source" else a.source_system:
            F.size(a.results(F.from_json(payload, _nested(a.results_path, T.ArrayType(S))))) for a in adapters})
    size = F.when(size >= 0, size)
    status = (F.when(payload.isNull(), "null")
              .when(~is_json_object(payload), "unparseable")
              .when(size.isNull(), "no_results")
              .when(size == 0, "empty")
              .otherwise("ok"))
    return F.struct(status.alias("status"), size.alias("results"))
