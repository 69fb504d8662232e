"""Near-duplicates, components and quantile sketches against brute-force answers."""

from __future__ import annotations

import itertools
import math
import random
import re

from pyspark.sql import functions as F

from inkstream.operators.graph import bipartite_components, sized_components
from inkstream.operators.similarity import near_duplicates
from tests.conftest import data_dir


def _shingles(text, k=5):
    toks = re.findall(r"[^\W\d_]+", (text or "").lower())
    return {tuple(toks[i:i + k]) for i in range(len(toks) - k + 1)}


def _brute_pairs(docs, threshold):
    sets = {d: _shingles(t) for d, t in docs}
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if sa and sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= threshold:
                out[(a, b)] = j
    return out


def test_near_duplicates_made_up_texts(spark):
    rnd = random.Random(7)
    words = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta", "theta", "iota", "kappa"]
    base = " ".join(rnd.choice(words) for _ in range(200))
    variant = base.split()
    variant[100] = "omega"
    docs = [("d1", base), ("d2", base), ("d3", " ".join(variant)), ("d4", "short text"),
            ("d5", " ".join(rnd.choice(words) for _ in range(200))), ("d6", None), ("d7", "")]
    df = spark.createDataFrame(docs, "id string, body string")
    got = {(r.article_a, r.article_b): r.similarity for r in near_duplicates(df, "id", "body").collect()}
    want = _brute_pairs(docs, 0.8)
    assert set(got) == set(want)
    for pair, sim in want.items():
        assert math.isclose(got[pair], sim)


def test_near_duplicates_on_stored_articles(spark):
    content = spark.read.parquet(f"{data_dir('sf0.01')}/silver_content.parquet")
    docs = [(r.article_id, r.body_text) for r in content.collect() if r.body_text]
    want = _brute_pairs(docs, 0.8)
    got = {(r.article_a, r.article_b) for r in near_duplicates(
        content.where(F.length("body_text") > 0), "article_id", "body_text").collect()}
    assert got == set(want)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = {}
    for node, hub in edges:
        find(node)
        if hub in hubs:
            a, b = find(node), find(hubs[hub])
            parent[max(a, b)] = min(a, b)
        else:
            hubs[hub] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g if len(g) >= 2}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randrange(40)}", f"h{rnd.randrange(30)}") for _ in range(45)]
    edges += [("n1", None), (None, "h1")]
    df = spark.createDataFrame(edges, "node string, hub string")
    got = {r.node: (r.component_id, r.component_size)
           for r in sized_components(bipartite_components(df, "node", "hub"), "node").collect()}
    assert got == _union_find([e for e in edges if None not in e])
