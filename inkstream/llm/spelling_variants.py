"""Spelling variants: words that differ by one letter, grouped under the form used far more often.

Words are points: how often each letter occurs in them. One inserted, deleted
or replaced letter moves a point by two at most (sum of absolute differences),
so a word's near words are found by range searches in a k-d tree, once among
words of its own length and once among those a letter longer. Boxes of the tree
that are farther away are skipped whole. What is left is compared letter by
letter.

The upper part of the tree deals the vocabulary out to tasks: its cuts are
learned from ``SAMPLE`` words at most, but hold for all words. A word is stored
in the one region it lies in, and searched for in every region within reach.
Regions that hold more than ``REGION`` words are dealt out further, so no task
gets more than about that many on either side. Each task goes on cutting its
words the same way. What it returns is one row per word with near words.

Defined results: a null text has no words; words are told apart by code points
after lower-casing A to Z; ties between forms go to the first in code-point
order; repeated documents count as often as they occur; a word without near
words has none (0) and no form; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.llm.texts import lower_ascii
from inkstream.plans.common import materialize

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
# A form is used at least so many times as often as its variant.
RATIO = 5
REACH = 2
SAMPLE = 50_000
REGION = 20_000
# Letters are counted in so many kinds; letters that share one only bring points closer.
KINDS = 32
LEAF = 32
PAIRS = 1 << 20

Boxes = tuple[np.ndarray, np.ndarray]


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of letters in ``docs`` (doc_id, text), A to Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), 0)
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough to be compared."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


# --- points and boxes -----------------------------------------------------------------

def letters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.array(words, dtype=f"U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each kind of letter occurs in each row of code points."""
    counts = np.zeros((len(rows), KINDS), np.int16 if rows.shape[1] < 1 << 14 else np.int32)
    each = np.arange(len(rows))
    for column in rows.T:
        counts[each, column % KINDS] += 1
    return counts


def _distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """From each point to a box; 0 inside."""
    return (np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(axis=1, dtype=np.int64)


def _cut(points: np.ndarray) -> tuple[int, int] | None:
    """The letter that tells these points apart best, and its largest count on the lower side."""
    kind = int(np.argmax(points.var(axis=0)))
    counts = points[:, kind]
    at = int(np.median(counts))
    at -= at == counts.max()
    return (kind, at) if at >= counts.min() else None


def regions(points: np.ndarray, most: float) -> Boxes:
    """Boxes that share out all of space, each holding about ``most`` of these points."""
    low, high = np.full(KINDS, -1, np.int32), np.full(KINDS, np.iinfo(np.int32).max // KINDS, np.int32)
    found, open_boxes = [], [(points, low, high)]
    while open_boxes:
        inside, low, high = open_boxes.pop()
        cut = _cut(inside) if len(inside) > most else None
        if cut is None:
            found.append((low, high))
            continue
        kind, at = cut
        below, above = high.copy(), low.copy()
        below[kind], above[kind] = at, at + 1
        left = inside[:, kind] <= at
        open_boxes += [(inside[left], low, below), (inside[~left], above, high)]
    return np.array([b[0] for b in found]), np.array([b[1] for b in found])


def close_points(queries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all (query, point) within ``REACH`` of each other, by cutting ``points`` into a k-d tree."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    branches = [(np.arange(len(queries)), np.arange(len(points)))] if len(points) else []
    while branches:
        asking, held = branches.pop()
        inside = points[held]
        asking = asking[_distance(queries[asking], inside.min(axis=0), inside.max(axis=0)) <= REACH]
        if not len(asking):
            continue
        cut = _cut(inside) if len(held) > LEAF else None
        if cut is None:
            for start in range(0, len(asking), 4096):
                part = asking[start:start + 4096]
                near = np.abs(queries[part][:, None] - inside[None]).sum(axis=2, dtype=np.int64) <= REACH
                i, j = np.nonzero(near)
                found.append((part[i], held[j]))
        else:
            left = inside[:, cut[0]] <= cut[1]
            branches += [(asking, held[left]), (asking, held[~left])]
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


# --- words one edit apart ----------------------------------------------------------------

def _one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each pair of rows differs by exactly one edit; ``longer`` has as many letters, or one more."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= length


def near_words(shorter: np.ndarray, longer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the rows of code points that are one edit apart, in portions."""
    groups = []
    for rows in (shorter, longer):
        points, group = np.unique(letter_counts(rows), axis=0, return_inverse=True)
        groups.append((points, np.argsort(group.ravel(), kind="stable"), np.bincount(group.ravel(), minlength=len(points))))
    (points_a, order_a, size_a), (points_b, order_b, size_b) = groups
    a, b = close_points(points_a, points_b)
    first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    ends = np.cumsum(size_a[a] * size_b[b])
    step = max(1, PAIRS * 16 // (shorter.shape[1] + 16))
    for start in range(0, int(ends[-1]) if len(ends) else 0, step):
        flat = np.arange(start, min(start + step, int(ends[-1])))
        pair = np.searchsorted(ends, flat, side="right")
        place = flat - (ends[pair] - size_a[a[pair]] * size_b[b[pair]])
        i = order_a[first_a[a[pair]] + place // size_b[b[pair]]]
        j = order_b[first_b[b[pair]] + place % size_b[b[pair]]]
        near = _one_edit(shorter[i], longer[j])
        yield i[near], j[near]


def _search(held: pd.DataFrame) -> pd.DataFrame:
    """Of one region: each word's number of near words here, and the most frequent of them."""
    held = held.sort_values(["n", "word"], ascending=[False, True], kind="stable", ignore_index=True)
    length = held["word"].str.len()
    stored = np.flatnonzero(held["stored"])
    found, best = np.zeros(len(held), np.int64), np.full(len(held), len(held))
    for m in sorted(set(length[~held["stored"]])):
        asking = np.flatnonzero(~held["stored"] & (length == m))
        size = int(length[stored[0]]) if len(stored) else m
        for i, j in near_words(letters(held["word"][asking].tolist(), m), letters(held["word"][stored].tolist(), size)):
            # Words of one length ask for each other; a longer one is only asked for.
            for one, other in ((asking[i], stored[j]), (stored[j], asking[i]))[:1 + (size > m)]:
                found += np.bincount(one, minlength=len(held))
                np.minimum.at(best, one, other)
    some = np.flatnonzero(found)
    words, counts = held["word"].to_numpy(object), held["n"].to_numpy()
    return pd.DataFrame({"word": words[some], "near": found[some], "form": words[best[some]], "form_n": counts[best[some]]})


def _deal(vocabulary: DataFrame, tree: dict[int, Boxes]) -> DataFrame:
    """(region, word, n, stored): each word where it is stored, and wherever it is searched for."""
    everywhere = regions(np.zeros((0, KINDS), np.int16), 1)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m, words in batch.groupby(batch["word"].str.len()):
                points = letter_counts(letters(words["word"].tolist(), m))
                for size in (m, m + 1):
                    for number, (low, high) in enumerate(zip(*tree.get(size, everywhere))):
                        away = _distance(points, low, high)
                        for stored in (False, True)[:1 + (size == m)]:
                            dealt = words[away == 0 if stored else away <= REACH]
                            yield dealt.assign(word=dealt["word"].astype(object), region=f"{size}/{number}", stored=stored)

    return vocabulary.mapInPandas(deal, "word string, n long, region string, stored boolean")


def near_counts(vocabulary: DataFrame) -> DataFrame:
    """(word, near, form, form_n): number of near words of ``vocabulary`` (word, n) and the most frequent one."""
    sample = vocabulary.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").toPandas()["word"]
    most = REGION * len(sample) / max(1, vocabulary.count())
    tree = {int(m): regions(letter_counts(letters(words.tolist(), m)), most) for m, words in sample.groupby(sample.str.len())}
    dealt = materialize(_deal(vocabulary, tree), "word-regions")
    # A row per region. Larger ones are cut on both sides, and each part meets each part of the other side.
    parts = dealt.groupBy("region").agg(*[F.ceil(F.count_if(F.col("stored") == side) / REGION).alias(name)
                                          for side, name in ((True, "held"), (False, "asked"))])

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("word"), F.greatest(of, F.lit(1)))

    def all_parts(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(of, F.lit(1)) - 1))

    placed = dealt.join(F.broadcast(parts), "region")
    stored = placed.where("stored").withColumn("held_part", part("held")).withColumn("asked_part", all_parts("asked"))
    asking = placed.where("NOT stored").withColumn("held_part", all_parts("held")).withColumn("asked_part", part("asked"))
    found = stored.unionByName(asking).select("region", "held_part", "asked_part", "word", "n", "stored").groupBy(
        "region", "held_part", "asked_part").applyInPandas(
        lambda region: _search(region[["word", "n", "stored"]]), "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("near").alias("near"), best.alias("best"))
            .select("word", "near", "best.form", (-F.col("best.less")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form). A form is more frequent than its word, so the way ends; each round doubles the steps."""
    ways = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(on, "root", "left_semi").isEmpty():
            return ways
        ways = materialize(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(vocabulary: DataFrame, ratio: int = RATIO) -> DataFrame:
    """For each word of ``vocabulary`` (word, n): its form, the last form it leads to, and its near words.

    A word's form is its most frequent near word, if that is used ``ratio`` times as often.
    """
    vocabulary = materialize(vocabulary.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    near = vocabulary.join(near_counts(vocabulary), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = materialize(near.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "near-words")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
