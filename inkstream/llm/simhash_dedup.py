"""Near-duplicates by SimHash: every pair of fingerprints within a few bits, exactly.

A text's fingerprint has 64 bits; a bit is set when it is set in more than
half of the hashes of the text's word shingles. Documents link when their
fingerprints differ in at most ``distance`` bits.

The links come from a hierarchical index over the distinct fingerprints:

* **Upper nodes** are shared masked patterns. The 64 bits are cut into blocks;
  two fingerprints with at most ``distance`` differing bits agree on all but
  ``distance`` of the blocks, so they meet in the node of at least one choice
  of the other blocks. More fingerprints get more blocks, and so longer
  patterns, which keeps nodes small at any size without losing a pair.
* **Lower nodes** are runs of 64 fingerprints in Gray rank inside an upper
  node. Neighbours in Gray rank share many bits, so each run has a pattern of
  the bits that all its members agree on. A search adds up the differences to
  that pattern and skips the run once they exceed ``distance``.

Inside a node, fingerprints that link are gathered outwards from one of them
and leave the search as soon as they are found. A large group of copies thus
costs one pass over it, and yields one link per fingerprint rather than one
per pair. Links of all nodes are joined into components over the cluster.

Defined results: a null text counts as empty; a text without words has
fingerprint zero and links like any other; a text with fewer words than a
shingle is hashed whole. A component's id is its smallest ``doc_id`` (null if
it has none). An empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.llm.texts import text_function, whole_text
from inkstream.operators.graph import components
from inkstream.plans.common import materialize, read

SEED = 42
BITS = 64
RUN = 64
# Upper nodes hold at most about this many fingerprints on average.
NODE_SIZE = 4096
# Shingles whose bits are counted at once; bounds the memory of very long texts.
CHUNK = 65536


def simhash(text: str, shingle: int = 4) -> int:
    """The fingerprint of one text, as an unsigned number."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    if len(words) < shingle:
        spans = [(0, len(joined))]
    else:
        spans = list(zip(starts[:len(words) - shingle + 1].tolist(), (ends[shingle - 1:] - 1).tolist()))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), CHUNK):
        part = spans[at:at + CHUNK]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part), np.uint64, len(part))
        votes += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(spans), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """SimHash of a text column, as a long with the fingerprint's 64 bits."""
    @text_function("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))
    return column(text)


def _masks(blocks: int, distance: int) -> list[int]:
    """Every choice of ``blocks - distance`` of the blocks, as signed 64-bit masks."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m
            for m in map(sum, combinations(parts, blocks - distance))]


def _blocks(count: int, distance: int) -> int:
    """The fewest blocks whose patterns keep upper nodes near ``NODE_SIZE`` fingerprints."""
    blocks = distance + 1
    while count >> (BITS * (blocks - distance) // blocks) > NODE_SIZE:
        blocks += 1
    return blocks


def _gray_rank(code: Column) -> Column:
    """The position of a code in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def node_links(codes: np.ndarray, distance: int) -> np.ndarray:
    """For each distinct code of a node, in Gray order: the code that stands for its component."""
    runs = -(-len(codes) // RUN)
    table = np.concatenate((codes, np.repeat(codes[-1:], runs * RUN - len(codes)))).reshape(runs, RUN)
    pattern = np.bitwise_and.reduce(table, axis=1)
    shared = ~(np.bitwise_or.reduce(table, axis=1) ^ pattern)
    left = np.arange(runs * RUN).reshape(runs, RUN) < len(codes)
    root = codes.copy()
    for i in range(len(codes)):
        if not left[i // RUN, i % RUN]:
            continue
        left[i // RUN, i % RUN] = False
        queue = [codes[i]]
        while queue:
            code = queue.pop()
            near = np.flatnonzero(np.bitwise_count((pattern ^ code) & shared) <= distance)
            run, place = np.nonzero(left[near] & (np.bitwise_count(table[near] ^ code) <= distance))
            if len(run):
                found = near[run] * RUN + place
                left.reshape(-1)[found] = False
                root[found] = codes[i]
                queue.extend(codes[found])
    return root


def _links(nodes: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) within each upper node of a partition sorted by node; a node may span batches."""
    def found(mask: np.ndarray, pattern: np.ndarray, code: np.ndarray) -> pd.DataFrame:
        cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(pattern) != 0)) + 1
        cuts = np.concatenate(([0], cuts, [len(code)]))
        a, b = [], []
        for at in np.flatnonzero(np.diff(cuts) > 1):
            codes = code[cuts[at]:cuts[at + 1]]
            root = node_links(codes, distance)
            a.append(codes[root != codes])
            b.append(root[root != codes])
        none = [np.empty(0, np.uint64)]
        return pd.DataFrame({"a": np.concatenate(a or none).view(np.int64),
                             "b": np.concatenate(b or none).view(np.int64)})

    held: list[tuple[np.ndarray, ...]] = []
    for batch in nodes:
        if batch.empty:
            continue
        new = batch["mask"].to_numpy(), batch["pattern"].to_numpy(), batch["code"].to_numpy().view(np.uint64)
        last = np.flatnonzero((new[0] != new[0][-1]) | (new[1] != new[1][-1]))
        cut = last[-1] + 1 if len(last) else 0
        if held and (cut or (held[-1][0][-1], held[-1][1][-1]) != (new[0][0], new[1][0])):
            held.append(tuple(x[:cut] for x in new))
            yield found(*map(np.concatenate, zip(*held)))
            held = []
        elif cut:
            yield found(*(x[:cut] for x in new))
        held.append(tuple(x[cut:] for x in new))
    if held:
        yield found(*map(np.concatenate, zip(*held)))


def fingerprint_links(codes: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values within ``distance`` bits.

    Codes in one component are connected by links, not each pair by its own.
    """
    blocks = _blocks(codes.count(), distance)
    nodes = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("pattern"))
        for i, m in enumerate(_masks(blocks, distance))])).alias("node")).select("node.*", "code")
    return (nodes.repartition("mask", "pattern")
            .sortWithinPartitions("mask", "pattern", _gray_rank(F.col("code")))
            .mapInPandas(lambda it: _links(it, distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, code (the fingerprint), component_id."""
    text = whole_text()
    coded = materialize(docs.select("doc_id", F.xxhash64(text).alias("text_hash"),
                                    fingerprints(text, shingle).alias("code")), "fingerprints")
    codes = materialize(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    linked = components(fingerprint_links(codes.select("code"), distance), "a", "b")
    linked = codes.join(linked.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component"))
    ids = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(ids, "component").select("code", "component_id")
    return coded.join(groups, "code").select("doc_id", "text_hash", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` with one document of each group: the one with the smallest doc_id.

    A document is told by its doc_id and text, so exact repeats of a row stay
    or go together. Documents without a doc_id stay.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    gone = (groups.where(F.col("doc_id") != F.col("component_id"))
            .select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash")))
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64(whole_text()).alias("hash"), F.struct("*").alias("row"))
    return rows.join(gone, (F.col("id") == F.col("gone_id")) & (F.col("hash") == F.col("gone_hash")),
                     "left_anti").select("row.*")


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` with each document's fingerprint in hex."""
    return near_duplicate_groups(read(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
