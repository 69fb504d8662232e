"""Fingerprints of texts from closed syncmers, for finding texts that share passages.

Three words in a row form a k-mer, each word an inner part of it. A k-mer is an
anchor if the smallest hash among its words is at one of its ends. Whether it
is chosen depends on nothing outside it, so a passage has the same anchors in
whatever text it stands, and their positions can be matched between texts.

A text's fingerprint keeps all anchors and their positions: it has a field for
each word, which is empty where no anchor begins. Texts are matched by runs of
anchors: two texts share a run if the same anchors stand at the same distances,
over ``RUN`` words, anywhere in both. Their likeness is the share of different
runs that they have in common, so any shared passage of ``RUN + 2`` words leaves
a trace, however long the texts are.

Words stand between white space. Of longer ones than 32 characters each
character counts as a word, so that texts without spaces are matched as well.

Defined results: a null text counts as empty and has an empty fingerprint; two
empty fingerprints are alike (1), an empty and another one are not (0); a text
of fewer than ``RUN + 2`` words has itself as its only anchor. Equal texts have
equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.llm.texts import whole_text

# Words at which the k-mers of a run begin; the last k-mer reaches two words further.
RUN = 4
# A word of up to 32 characters between white space, or one character of a longer one.
WORD = r"(?<!\S)\S{1,32}+(?!\S)|\S"


def with_anchors(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the hashes of the text's anchors, in order, null where a k-mer isn't one."""
    hashes = f"_{name}"

    def anchor(first: Column, i: Column) -> Column:
        middle, last = F.get(F.col(hashes), i + 1), F.get(F.col(hashes), i + 2)
        return F.when((first <= middle) | (last <= middle), F.xxhash64(first, middle, last))

    words = F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0))
    return (rows.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
            .withColumn(name, F.when(F.size(hashes) >= RUN + 2, F.transform(F.col(hashes), anchor))
                        .when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))
                        .otherwise(F.array().cast("array<bigint>")))
            .drop(hashes))


def runs(anchors: str) -> Column:
    """The different runs of a text: hashes of the anchors in ``RUN`` places, and of the gaps between them."""
    def run(first: Column, i: Column) -> Column:
        others = [F.get(F.col(anchors), i + k) for k in range(1, RUN)]
        return F.when(i + RUN + 2 <= F.size(anchors),
                      F.xxhash64(*[F.coalesce(a, F.lit(0)) for a in (first, *others)]))

    return F.array_distinct(F.array_compact(
        F.when(F.size(anchors) > 1, F.transform(F.col(anchors), run)).otherwise(F.col(anchors))))


def likeness(a: str, b: str) -> Column:
    """The share of runs that two texts have in common."""
    common = F.size(F.array_intersect(a, b))
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(common / F.greatest(both - common, F.lit(1)))


def fingerprint(anchors: str) -> Column:
    """All anchors in hexadecimal, a field for each word, parted by commas."""
    return F.lower(F.array_join(F.transform(F.col(anchors), lambda h: F.hex(h)), ",", ""))


def compare_texts(rows: DataFrame, text: str, *others: str) -> DataFrame:
    """Adds ``<column>_fingerprint`` for each of these text columns, and ``near_<other>``, each other's likeness to ``text``."""
    kept = rows.columns
    for name in (text, *others):
        rows = with_anchors(rows, name, f"_{name}_anchors").withColumn(f"_{name}_runs", runs(f"_{name}_anchors"))
    return rows.select(*kept, *[fingerprint(f"_{name}_anchors").alias(f"{name}_fingerprint") for name in (text, *others)],
                       *[likeness(f"_{text}_runs", f"_{name}_runs").alias(f"near_{name}") for name in others])


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of each of ``docs`` (doc_id, text)."""
    return compare_texts(docs.select("doc_id", whole_text().alias("text")), "text").select(
        "doc_id", F.col("text_fingerprint").alias("fingerprint"))
