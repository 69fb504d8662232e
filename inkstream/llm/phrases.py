"""Phrases: words that stand together far more often than chance would have it.

Texts are cut at punctuation and line ends, and each language is counted by
itself. A phrase of 2 to 5 words that occurs ``a`` times can be cut in two
parts that occur ``l`` and ``r`` times among the language's ``n`` words; its
score is floor(1000 a n / (l r)) for the cut that gives the least. Phrases
that occur only inside one longer phrase are dropped.

The best phrases of each language are found by branch and bound. Phrases grow
from their first word, a word at a time. However one goes on, its right part
occurs at least ``a`` times, so its score is at most 1000 n / f, with ``f`` the
count of its first word. Hence words are branches with a known bound, rarest
words first:

1. The branches with the best bounds, an eighth of all words, are expanded.
2. The score of the ``most``-th phrase that survives there is a score that the
   final list reaches too. Every branch whose bound reaches it is expanded now,
   so ties are settled as well; the others can't contribute. If there aren't
   ``most`` phrases yet, all branches are expanded.

Texts are split into words once and written as portions (``encode``): the words
of each and a number for every place. Counting a level reads these. Only
phrases whose beginning is frequent go on, told by a table of marks with a fixed
size (``SLOTS``); marks may let too many pass, never too few, and what is
counted is counted exactly, by the words themselves. Portions are counted where
they are read, and only their totals are shuffled.

Defined results: a null text counts as empty, a null language as ``und``; equal
scores rank by count, then by the phrase in UTF-8 order; repeated documents
count as often as they occur; other columns play no part; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream.llm.texts import small_batches, whole_text
from inkstream.plans.common import materialize, read

LONGEST = 5
LEAST = 100
MOST = 2000
NO_LANGUAGE = "und"
# Places in a portion of encoded text.
PORTION = 1 << 18
# Phrases that a task hands to Spark at once.
HANDED = 1 << 14
# Marks that tell tasks which phrases are frequent; a byte each.
SLOTS = 1 << 24
# Share of all words that the first branches hold.
FIRST_SHARE = 0.125

COUNTS = "lang string, phrase string, n long"

_SPACED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


# --- encoded texts ------------------------------------------------------------------------

def _portion(language: str, texts: list[bytes]) -> tuple[str, bytes, bytes]:
    places = b"\n".join(texts).replace(b"\n", b" \n ").split(b" ")
    number = dict.fromkeys(places)
    number.pop(b"", None)
    number.pop(b"\n", None)
    words = b" ".join(number)
    number = dict(zip(number, range(1, len(number) + 1))) | {b"\n": 0, b"": -1}
    at = np.fromiter(map(number.__getitem__, places), np.int32, len(places))
    return language, words, at[at >= 0].tobytes()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def give(languages: list[str]) -> pa.RecordBatch:
        rows = [_portion(language, held.pop(language)) for language in languages]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.binary(), pa.binary()))],
                               ["lang", "words", "places"])

    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py().encode().translate(_SPACED)
            held.setdefault(language, []).append(text)
            sizes[language] = sizes.get(language, 0) + text.count(b" ") + 1
            if sizes[language] >= PORTION:
                sizes[language] = 0
                yield give([language])
    for language in list(held):
        yield give([language])


def encode(docs: DataFrame) -> DataFrame:
    """(lang, words, places): texts (lang, text) in portions.

    ``words`` are the portion's different words, joined by spaces; ``places``
    are their numbers from 1 in the order of the text, as 32-bit integers, with
    0 wherever a phrase must end.
    """
    small_batches()
    return docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), whole_text().alias("text")).mapInArrow(
        _encode, "lang string, words binary, places binary")


# Slots that are marked, and their marks.
Marks = tuple[np.ndarray, np.ndarray]


# Different phrases and how many of each there are.
Counts = Iterator[tuple[list[bytes], np.ndarray]]


def _each(encoded: DataFrame, count: Callable[..., Counts], *marks: Marks) -> DataFrame:
    """Totals of what ``count`` finds in each portion, given its language, words (from 1), places and the marks of all slots."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for slots, mark in marks:
            tables.append(np.zeros(SLOTS, np.uint8))
            tables[-1][slots] = mark
        for batch in batches:
            for row in range(batch.num_rows):
                language, words, places = (c[row].as_py() for c in batch.columns)
                words = np.array([b"", *words.split()], object) if words else np.array([b""], object)
                for phrases, n in count(language, words, np.frombuffer(places, np.int32), *tables):
                    yield pa.record_batch([pa.array([language] * len(phrases), pa.string()),
                                           pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
                                          ["lang", "phrase", "n"])
    return encoded.mapInArrow(task, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_words(encoded: DataFrame) -> DataFrame:
    """(lang, phrase, n) of all words."""
    def count(language: str, words: np.ndarray, places: np.ndarray) -> Counts:
        n = np.bincount(places, minlength=len(words))
        for start in range(1, len(words), HANDED):
            yield words[start:start + HANDED].tolist(), n[start:start + HANDED]
    return _each(encoded, count)


# --- marks ------------------------------------------------------------------------------

def _slots(language: str, words: np.ndarray) -> np.ndarray:
    """A number for each word of a language, the same in every task."""
    seed = xxhash.xxh64_intdigest(language.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _joined(slots: np.ndarray, places: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """The slot of the phrase of ``length`` words at each of ``at``."""
    code = slots[places[at]]
    for ahead in range(1, length):
        code = (code ^ code >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + slots[places[at + ahead]]
    return (code ^ code >> np.uint64(32)) % np.uint64(SLOTS)


def marks(phrases: DataFrame) -> Marks:
    """The slots of ``phrases`` (lang, phrase, mark), each with the least mark (1 to 255) that falls on it."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for language, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                words = np.array(phrase.encode().split(b" "), object)
                slots.append(_joined(_slots(language, words), np.arange(len(words)), np.zeros(1, np.int64), len(words))[0])
            yield pa.record_batch([pa.array(np.array(slots, np.int64)), batch.column("mark").cast(pa.int32())], ["slot", "mark"])
    found = (phrases.select("lang", "phrase", F.col("mark").cast("int").alias("mark")).mapInArrow(task, "slot long, mark int")
             .groupBy("slot").agg(F.min("mark").alias("mark")).toArrow())
    return found["slot"].to_numpy().astype(np.uint32), found["mark"].to_numpy().astype(np.uint8)


# --- counting ---------------------------------------------------------------------------------

def _count_at(words: np.ndarray, places: np.ndarray, at: np.ndarray, length: int) -> Counts:
    """The different phrases of ``length`` words that begin at ``at``, and how many of each there are."""
    code = places[at].astype(np.int64)
    for ahead in range(1, length):
        _, code = np.unique(code * len(words) + places[at + ahead], return_inverse=True)
    _, first, n = np.unique(code, return_index=True, return_counts=True)
    for start in range(0, len(first), HANDED):
        some = at[first[start:start + HANDED], None] + np.arange(length)
        yield [b" ".join(p) for p in words[places[some]]], n[start:start + HANDED]


def _whole(places: np.ndarray, length: int) -> np.ndarray:
    """Where a phrase of ``length`` words can begin."""
    inside = places != 0
    return np.flatnonzero(reduce(np.logical_and, [inside[i:len(inside) - length + 1 + i] for i in range(length)]
                                 if len(inside) >= length else [np.zeros(0, bool)]))


def grow(encoded: DataFrame, levels: Marks, frontier: dict[str, tuple[int, int]], least: int) -> DataFrame:
    """(lang, phrase, n) of the frequent phrases whose first word's level lies within its language's ``frontier``.

    ``levels`` marks frequent words. Each round counts phrases that are a word longer than the last round's.
    """
    encoded = encoded.where(F.col("lang").isin(list(frontier)))
    found: list[DataFrame] = []
    for length in range(2, LONGEST + 1):
        tables = [levels, marks(found[-1].withColumn("mark", F.lit(1)))] if found else [levels]

        def count(language: str, words: np.ndarray, places: np.ndarray, levels: np.ndarray, going_on: np.ndarray | None = None,
                  length: int = length) -> Counts:
            slots = _slots(language, words)
            level = levels[_joined(slots, np.arange(len(words)), np.arange(len(words)), 1)]
            level[0] = 0
            places = np.where(level[places] > 0, places, 0)
            at = _whole(places, length)
            above, upto = frontier[language]
            first = level[places[at]]
            at = at[(first > above) & (first <= upto)]
            if going_on is not None:
                at = at[going_on[_joined(slots, places, at, length - 1)] > 0]
            return _count_at(words, places, at, length)

        found.append(materialize(_each(encoded, count, *tables).where(F.col("n") >= least), f"phrases-{length}"))
        if found[-1].isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def count_these(encoded: DataFrame, wanted: DataFrame, followed: DataFrame) -> DataFrame:
    """(lang, phrase, n) of the phrases ``wanted``, and of those that are one of ``followed`` with a word before it."""
    def count(language: str, words: np.ndarray, places: np.ndarray, own: np.ndarray, inner: np.ndarray) -> Counts:
        slots = _slots(language, words)
        for length in range(2, LONGEST + 1):
            at = _whole(places, length)
            chosen = np.zeros(len(at), bool)
            if length > 2:
                chosen |= inner[_joined(slots, places, at + 1, length - 1)] > 0
            if length < LONGEST:
                chosen |= own[_joined(slots, places, at, length)] > 0
            yield from _count_at(words, places, at[chosen], length)

    return _each(encoded, count, *[marks(p.withColumn("mark", F.lit(1))) for p in (wanted, followed)])


# --- scores -----------------------------------------------------------------------------------

def _words(phrase: str | Column) -> Column:
    return F.split(phrase, " ", -1)


def _part(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _score(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 a n / (l r)), exact where products pass 64 bits."""
    wide = "CAST({} AS DECIMAL(18, 0))".format
    return F.expr(f"(CAST(1000 AS DECIMAL(4, 0)) * {wide(a)} * {wide(n)}) DIV ({wide(left)} * {wide(right)})")


def survivors(encoded: DataFrame, vocabulary: DataFrame, totals: DataFrame, grown: DataFrame, floor: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the ``grown`` phrases that no longer phrase takes in.

    Leaves out what can't reach its language's score in ``floor`` (lang, least_score).
    """
    key = ["lang", "phrase"]
    whole = grown.withColumnRenamed("n", "a").withColumn("words", _words("phrase")).withColumn("size", F.size("words"))
    # A phrase that is always followed by one word is taken in by the phrase with that word.
    longer = whole.select("lang", _part("words", F.lit(1), F.col("size") - 1).alias("phrase"), "a").distinct()
    free = whole.join(longer, [*key, "a"], "left_anti").join(F.broadcast(totals), "lang").join(F.broadcast(floor), "lang", "left")
    # The last word's count bounds the score as the first one's does.
    last = vocabulary.select("lang", F.col("phrase").alias("last"), F.col("n").alias("last_n"))
    free = materialize(
        free.withColumn("last", F.element_at("words", -1)).join(last, ["lang", "last"])
        .where(F.col("least_score").isNull() | (1000 * F.col("n") / F.col("last_n") >= F.col("least_score") * (1 - 1e-9)))
        .drop("last", "last_n", "least_score"), "free-phrases")
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "n", "k", _part("words", F.lit(1), F.col("k")).alias("left"),
        _part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    parts = cuts.select("lang", F.col("right").alias("phrase")).where(F.instr("phrase", " ") > 0).distinct()
    counted = materialize(count_these(encoded, parts, free.where(F.col("size") < LONGEST).select(*key)), "phrase-parts")
    before = counted.withColumn("words", _words("phrase")).select(
        "lang", _part("words", F.lit(2), F.size("words") - 1).alias("phrase"), F.col("n").alias("a")).distinct()
    known = materialize(vocabulary.select(*key, "n").unionByName(grown.select(*key, "n")).unionByName(counted).distinct(), "part-counts")
    scored = cuts.join(before, [*key, "a"], "left_anti")
    for side, name in (("left", "l"), ("right", "r")):
        scored = scored.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    least = F.min(F.struct(_score("a", "n", "l", "r").alias("score"), "k", "l", "r"))
    return (scored.groupBy("lang", "phrase", "a", "n").agg(least.alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _nth_score(found: DataFrame, most: int) -> DataFrame:
    """(lang, least_score): the score of each language's ``most``-th phrase, where it has so many."""
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"))
    return (found.select("lang", "score").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
            .groupBy("lang").agg(F.min("score").alias("least_score"), F.count(F.lit(1)).alias("found"))
            .where(F.col("found") >= most).drop("found"))


def _level(n: Column | float, least: int) -> Column:
    """Counts in steps of a fifth, from 1 for ``least``."""
    return F.least(F.lit(255), 1 + F.floor(F.log(n / F.lit(float(least))) / F.log(F.lit(1.2)) + 1e-9)).cast("int")


def best_phrases(docs: DataFrame, most: int = MOST, least: int = LEAST) -> DataFrame:
    """The ``most`` best phrases of each language in ``docs`` (lang, text) that occur at least ``least`` times."""
    # A portion is about a megabyte. Pages of a hundred rows, the least by default, would take as much memory for each column.
    encoded = materialize(encode(docs), "encoded-texts", {"parquet.page.size.row.check.min": "1"})
    words = materialize(count_words(encoded), "words")
    totals = materialize(words.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    vocabulary = materialize(words.where(F.col("n") >= least).withColumn("mark", _level(F.col("n"), least)), "frequent-words")
    levels = marks(vocabulary)
    shares = (vocabulary.groupBy("lang", "mark").agg(F.sum("n").alias("held")).join(totals, "lang")
              .withColumn("upto", F.sum("held").over(Window.partitionBy("lang").orderBy("mark")) / F.col("n")))
    # One row per language; branches that hold the rarest words go first.
    first = {r.lang: (0, r.upto) for r in shares.groupBy("lang").agg(
        F.coalesce(F.min(F.when(F.col("upto") >= FIRST_SHARE, F.col("mark"))), F.lit(255)).alias("upto")).collect()}
    schema = "lang string, phrase string, a long, l long, r long, n long, score long"
    if not first:
        return encoded.sparkSession.createDataFrame([], "lang string, rank long, " + schema.split(", ", 1)[1])

    def expand(frontier: dict[str, tuple[int, int]], floor: DataFrame) -> DataFrame:
        return materialize(survivors(encoded, vocabulary, totals, grow(encoded, levels, frontier, least), floor), "phrases")

    none = encoded.sparkSession.createDataFrame([], "lang string, least_score long")
    found = expand(first, none)
    floor = materialize(_nth_score(found, most), "least-scores")
    bounds = totals.join(floor, "lang", "left").select(
        "lang", F.coalesce(_level(1000 * F.col("n") / F.col("least_score"), least), F.lit(255)).alias("upto"))
    rest = {r.lang: (first[r.lang][1], r.upto) for r in bounds.collect() if r.lang in first and r.upto > first[r.lang][1]}
    if rest:
        found = found.unionByName(expand(rest, floor))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = found.join(F.broadcast(floor), "lang", "left").where(F.col("score") >= F.coalesce("least_score", F.lit(0)))
    return (found.withColumn("rank", F.row_number().over(ranked).cast("long")).where(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in ``documents``."""
    return best_phrases(read(spark, root, "documents"))
