"""Secrets in texts, found by regular expressions behind a trigram index.

From each rule's expression follows which trigrams a text must contain to match
it at all: ``(token|secret)=`` needs all of ``tok``, ``oke``, ``ken`` or all of
``sec``, ``ecr``, ``cre``, ``ret``. These trigrams are indexed over the corpus
as postings (trigram, document); a rule's candidates are the documents in its
postings, intersected and united as its query says, and only they are searched
with the expression. Rules without such trigrams search every text.

The index ignores letter case and so may name a few documents too many, never
too few. It can be written once and used for other rules on the same trigrams.

Defined results: a null text counts as empty and has no secrets; documents
without a doc_id aren't in the index and are searched for every rule; where
rows share a doc_id, each is searched if any of them is a candidate; other
columns play no part; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.llm.texts import whole_text
from inkstream.plans.common import materialize, read


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("url_login", r"[a-z]{2,10}://[^\s/:@]*:[^\s/@]{4,}@"),
)
RULES = BASE_RULES + MORE_RULES

# A trigram query: a trigram, ("and", parts), ("or", parts), or None where nothing is required.
Query = str | tuple[str, tuple["Query", ...]] | None


def _join(kind: str, parts: list[Query]) -> Query:
    if kind == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(p for p in parts if p))
    return (kind, tuple(parts)) if len(parts) > 1 else parts[0] if parts else None


def trigram_query(pattern: str) -> Query:
    """Which lower-case trigrams a text needs for ``pattern`` to match anywhere in it."""
    def of(tokens: list[tuple[object, object]]) -> Query:
        needed: list[Query] = []
        run = ""
        for name, value in [*((str(n), v) for n, v in tokens), ("END", None)]:
            if name == "LITERAL":
                run += chr(value).lower()
                continue
            needed += [run[i:i + 3] for i in range(len(run) - 2)]
            run = ""
            if name == "SUBPATTERN":
                needed.append(of(value[-1]))
            elif name == "BRANCH":
                needed.append(_join("or", [of(branch) for branch in value[1]]))
            elif name == "MAX_REPEAT" and value[0] > 0:
                needed.append(of(value[2]))
        return _join("and", needed)
    return of(list(re._parser.parse(pattern)))


def trigrams(query: Query) -> set[str]:
    """The trigrams that a query names."""
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(trigrams, query[1]))


def trigram_postings(docs: DataFrame, wanted: set[str]) -> DataFrame:
    """The index over ``wanted``: a row (trigram, doc_id) for each document that contains it."""
    lower = docs.where("doc_id IS NOT NULL").select("doc_id", F.lower(whole_text()).alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in sorted(wanted)]))
    return lower.select("doc_id", F.explode(present).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(doc_id, kinds): the documents that each rule's query finds in the index."""
    names = sorted(set().union(*map(trigrams, queries.values())))
    found = postings.groupBy("doc_id").agg(*[F.bool_or(F.col("trigram") == t).alias(f"t{i}") for i, t in enumerate(names)])

    def holds(query: Query) -> Column:
        if isinstance(query, str):
            return F.col(f"t{names.index(query)}")
        return reduce((lambda a, b: a & b) if query[0] == "and" else (lambda a, b: a | b), map(holds, query[1]))

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return found.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(rule: Rule) -> Column:
    """All matches of a rule in ``text`` that are long enough: (start, end, kind), in characters.

    The text between matches comes from splitting at the same expression, so
    the lengths of both lists add up to every match's start.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, 0)
    sized = matches if rule.group == 0 else F.regexp_extract_all("text", pattern, rule.group)
    lengths = F.arrays_zip(F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
                           F.transform(matches, F.length).alias("size"), F.transform(sized, F.length).alias("value"))
    walked = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda state, m: F.struct(
            (state["at"] + m["gap"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
            F.when(m["value"] >= rule.least, F.array_append(state["spans"], F.struct(
                (state["at"] + m["gap"]).alias("start"), (state["at"] + m["gap"] + m["size"]).alias("end"))))
            .otherwise(state["spans"]).alias("spans")),
        lambda state: state["spans"])
    return F.when(F.rlike("text", pattern), walked).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Rows (doc_id, <kind> for each rule), where a kind's column lists the spans (start, end) of its matches."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    rows = docs.select("doc_id", whole_text().alias("text"))
    if indexed:
        postings = materialize(trigram_postings(docs, set().union(*map(trigrams, indexed.values()))), "trigrams")
        found = candidates(postings, indexed).withColumnRenamed("doc_id", "_found")
        rows = rows.join(found, F.col("doc_id") == F.col("_found"), "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    return rows.select("doc_id", *[
        (F.when(F.array_contains("kinds", r.kind) | F.col("doc_id").isNull(), _spans(r)).otherwise(none)
         if r.kind in indexed else _spans(r)).alias(r.kind) for r in rules])


def _listed(rules: tuple[Rule, ...]) -> Column:
    """All spans as ``kind:start:end``, comma-joined, by start and then by the rules' order."""
    def named(order: int, kind: str) -> Column:
        return F.transform(kind, lambda span: F.struct(
            span["start"].alias("start"), F.lit(order).alias("order"),
            F.concat_ws(":", F.lit(kind), span["start"], span["end"]).alias("name")))

    spans = F.flatten(F.array(*[named(i, r.kind) for i, r in enumerate(rules)]))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: s["name"]), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all ``documents``: how many of the base kinds, and where all of them stand."""
    found = find_secrets(read(spark, root, "documents"))
    return found.select("doc_id", *[F.size(r.kind).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES],
                        F.sha2(_listed(BASE_RULES), 256).alias("base_sha256"), _listed(RULES).alias("spans"))
