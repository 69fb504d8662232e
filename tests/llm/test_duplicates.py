"""Exact and near-duplicates against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from inkstream.llm.exact_dedup import copy_groups, drop_copies
from inkstream.llm.simhash_dedup import drop_near_duplicates, fingerprint_links, near_duplicate_groups, node_links, simhash
from inkstream.operators.graph import components

SCHEMA = "doc_id long, text string, digest string, possible int, code long, row string"  # names the operators use, too


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in rows], SCHEMA)


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


ROWS = [(1, "One text"), (2, "one TEXT"), (3, "École"), (4, "école"), (5, None), (6, ""), (7, "alone"), (8, "x" * 200_000),
        (9, "X" * 200_000), (10, "twice"), (10, "twice"), (None, "no id"), (None, "no ID"), *[(100 + i, "hot") for i in range(300)]]


@pytest.mark.parametrize("max_bits", [2**31, 64])  # the second fills the filter at once
def test_copy_groups_match_brute_force(spark, max_bits):
    groups = {}
    for i, t in ROWS:
        groups.setdefault(_lower(t), []).append(i)
    found = copy_groups(_docs(spark, ROWS), max_bits).collect()
    assert len(found) == len(ROWS)
    want = sorted((str(i), str(max((x for x in groups[_lower(t)] if x is not None), default=None)), len(groups[_lower(t)]),
                   hashlib.sha256(_lower(t).encode()).hexdigest()) for i, t in ROWS)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_drop_copies_keeps_one_whole_row_of_each_text(spark):
    docs = _docs(spark, ROWS)
    kept = drop_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(_lower(r.text) for r in kept.collect()) == sorted({_lower(t) for _, t in ROWS})


def _plain_simhash(text, size=4):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", ["", "one", "Über  uns\tund\x0bDICH hier", "a b c d", "a b c d e " * 50, "w " * 70_000])
def test_simhash_is_the_majority_of_shingle_hashes(text):
    assert simhash(text) == _plain_simhash(text)


def _classes(codes, distance):
    parent = {c: c for c in codes}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for a, b in itertools.combinations(codes, 2):
        if (a ^ b).bit_count() <= distance:
            parent[root(a)] = root(b)
    return {frozenset(c for c in codes if root(c) == r) for r in {root(c) for c in codes}}


def _codes(seed, centres, around):
    rnd = random.Random(seed)
    codes = set()
    for _ in range(centres):
        centre = rnd.getrandbits(64)
        codes |= {centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))) for _ in range(around)}
    return sorted(codes)


def test_links_within_a_node_connect_the_same_codes_as_all_pairs():
    codes = _codes(1, 30, 12)
    roots = node_links(np.array(sorted(codes, key=lambda c: c ^ c >> 1), np.uint64), 4)
    ordered = sorted(codes, key=lambda c: c ^ c >> 1)
    found = {}
    for code, root in zip(ordered, roots.tolist()):
        found.setdefault(root, set()).add(code)
    assert set(map(frozenset, found.values())) == _classes(codes, 4)


def test_index_finds_every_component(spark, monkeypatch):
    codes = _codes(2, 40, 8)
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    for node_size in (4096, 1):  # the second makes longer patterns and more of them
        monkeypatch.setattr("inkstream.llm.simhash_dedup.NODE_SIZE", node_size)
        links = fingerprint_links(spark.createDataFrame(signed, "code long"), 4)
        groups = {}
        for r in components(links, "a", "b").collect():
            groups.setdefault(r.component, set()).add(r.node % (1 << 64))
        assert set(map(frozenset, groups.values())) == {c for c in _classes(codes, 4) if len(c) > 1}


def test_near_duplicates_of_texts(spark):
    words = [f"w{i}" for i in range(400)]
    near = " ".join([*words[:200], "changed", *words[201:]])
    rows = [(5, " ".join(words)), (3, near), (9, "something else entirely here"), (7, None), (8, ""), (None, "no id at all"),
            (5, " ".join(words))]
    assert (simhash(rows[0][1]) ^ simhash(near)).bit_count() <= 4
    found = {(r.doc_id, r.component_id) for r in near_duplicate_groups(_docs(spark, rows)).collect()}
    assert found == {(5, 3), (3, 3), (9, 9), (7, 7), (8, 7), (None, None)}
    kept = drop_near_duplicates(_docs(spark, rows))
    assert kept.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    assert {r.doc_id for r in kept.collect()} == {3, 7, 9, None}


def test_empty_tables(spark):
    docs = _docs(spark, [])
    for result in (copy_groups(docs), drop_copies(docs), near_duplicate_groups(docs), drop_near_duplicates(docs)):
        assert result.where(F.lit(True)).count() == 0
