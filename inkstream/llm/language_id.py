"""Language of a text, by prediction by partial matching (PPM).

For each language, a tree of byte contexts of up to ``ORDER`` bytes counts
which byte followed. A text's code length under such a tree says how well the
language predicts it, and the language with the shortest code wins. A byte that
a context has seen ``c`` times costs -log2(c / (n + q)), with ``n`` bytes of
``q`` kinds seen there. Another one costs the escape, -log2(q / (n + q)), plus
its code in the context that is a byte shorter. Below the empty context all
bytes cost 8 bits. Counts are frozen: scoring a text doesn't change them.

Trees are learned from at most ``max_rows`` documents of each language, chosen
by a hash of their ids, and keep at most ``max_nodes`` counts each, the largest
first, so what every task receives is bounded. Scoring reads every byte of every
text; case, digits and ASCII punctuation play no part.

Defined results: a null text, or one without any letter, is ``und`` with score
0, as is every text if there is nothing to learn from; ties go to the first
language in code-point order; repeated rows get equal results; other columns
play no part; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream.llm.texts import small_batches, text_function
from inkstream.operators.sizing import broadcast_if_small
from inkstream.plans.common import materialize, read

ORDER = 3
MAX_ROWS = 2_000
MAX_NODES = 1 << 16
# Entries of the table of code lengths (contexts times languages); bounds it for many languages.
MAX_ENTRIES = 1 << 24
NO_LANGUAGE = "und"
# Bytes scored at a time, however long a text is.
SLICE = 1 << 19

_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letter_bytes(text: str) -> bytes:
    """A text in UTF-8 as it is modelled: lower case, with one space for anything ASCII between letters."""
    return b" ".join(text.lower().encode(errors="replace").translate(_LETTERS_ONLY).split())


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of all texts, it and the ``ORDER`` bytes before it as one number; and where texts end."""
    data = np.frombuffer(b"".join(b" " * ORDER + t for t in texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    keep = np.ones(len(data), bool)
    for lead in range(ORDER):
        keep[ends - np.diff(ends, prepend=0) + np.arange(len(texts)) * ORDER + lead] = False
    at = np.flatnonzero(keep)
    code = np.zeros(len(at), np.uint32)
    for back in range(ORDER, -1, -1):
        code = code << np.uint32(8) | data[at - back]
    return code, ends


@dataclass(frozen=True)
class ContextTrees:
    """Code lengths of all languages.

    ``nodes[k]`` holds, for each known context of k bytes with its next byte,
    the code length in each language. ``escapes[k]`` holds the escape of each
    known context of k bytes. Both are sorted by their bytes as a number.
    """

    languages: list[str]
    nodes: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    def code_lengths(self, code: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each byte (with the context before it, see ``grams``) in each language."""
        if order < 0:
            return np.full((len(code), len(self.languages)), 8.0, np.float32)
        code = code & np.uint32((1 << 8 * (order + 1)) - 1)
        bits, known = _look_up(self.nodes[order], code)
        other = np.flatnonzero(~known)
        if len(other):
            bits[other] = _look_up(self.escapes[order], code[other] >> np.uint32(8))[0] + self.code_lengths(code[other], order - 1)
        return bits

    def text_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([len(t) for t in texts], np.int64)
        # Long texts are cut into slices, each with the bytes before it for context.
        for part in _slices(sizes):
            code, ends = grams([texts[i][max(0, start - ORDER):stop] for i, start, stop in part])
            skip = np.array([min(start, ORDER) for _, start, _ in part])
            text = np.repeat([i for i, *_ in part], np.diff(ends, prepend=0))
            fresh = np.arange(len(code)) >= np.repeat(ends - np.diff(ends, prepend=0) + skip, np.diff(ends, prepend=0))
            bits = self.code_lengths(code[fresh])
            for language in range(len(self.languages)):
                total[:, language] += np.bincount(text[fresh], bits[:, language], len(texts))
        return total


def _slices(sizes: np.ndarray) -> Iterator[list[tuple[int, int, int]]]:
    """Portions of about ``SLICE`` bytes: (text, start, stop)."""
    part, held = [], 0
    for text, size in enumerate(sizes.tolist()):
        for start in range(0, size, SLICE):
            stop = min(size, start + SLICE)
            part.append((text, start, stop))
            held += stop - start
            if held >= SLICE:
                yield part
                part, held = [], 0
    if part:
        yield part


def _look_up(table: tuple[np.ndarray, np.ndarray], key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``table`` for each key, zeros where it has none; and whether it has one."""
    keys, rows = table
    if not len(keys):
        return np.zeros((len(key), rows.shape[1]), np.float32), np.zeros(len(key), bool)
    at = np.searchsorted(keys, key)
    at[at == len(keys)] = 0
    known = keys[at] == key
    return np.where(known[:, None], rows[at], np.float32(0)), known


def build_trees(counts: pd.DataFrame) -> ContextTrees:
    """Trees from ``counts`` (lang, size, gram, n): how often ``size`` bytes stood together, as a number."""
    languages = sorted(counts["lang"].unique())
    nodes, escapes = [], []
    trees = ContextTrees(languages, nodes, escapes)
    for order in range(ORDER + 1):
        rows = counts[counts["size"] == order + 1]
        keys, at = np.unique(rows["gram"].to_numpy(np.uint32), return_inverse=True)
        language = np.searchsorted(languages, rows["lang"]) if len(rows) else np.zeros(0, np.int64)
        seen = np.zeros((len(keys), len(languages)))
        seen[at, language] = rows["n"]
        contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
        total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(total, of, seen)
        np.add.at(kinds, of, seen > 0)
        total += kinds
        escape = np.zeros(total.shape)  # A language that doesn't know a context goes on without it for free.
        np.log2(total / np.maximum(kinds, 1), out=escape, where=total > 0)
        bits = escape[of] + trees.code_lengths(keys, order - 1)
        np.log2(total[of] / np.maximum(seen, 1), out=bits, where=seen > 0)
        nodes.append((keys, bits.astype(np.float32)))
        escapes.append((contexts, escape.astype(np.float32)))
    return trees


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, rows in batch.groupby("lang"):
            code = grams([letter_bytes(t) for t in rows["text"]])[0]
            for size in range(1, ORDER + 2):
                gram, n = np.unique(code & np.uint32((1 << 8 * size) - 1), return_counts=True)
                yield pd.DataFrame({"lang": str(language), "size": size, "gram": gram.astype(np.int64), "n": n})


def fit_languages(docs: DataFrame, max_rows: int = MAX_ROWS, max_nodes: int = MAX_NODES) -> ContextTrees:
    """Learns from the documents (doc_id, text, lang) that have a language."""
    small_batches()
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    chosen = known.select("lang", "doc_id").withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))).where(F.col("rank") <= max_rows).drop("rank")
    # So few rows are chosen that they can be sent to where the texts are.
    sample = known.join(broadcast_if_small(chosen.distinct()), ["lang", "doc_id"], "left_semi").select("lang", "text")
    counts = materialize(sample.mapInPandas(_count, "lang string, size int, gram long, n long")
                         .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")), "byte-contexts")
    languages = counts.select("lang").distinct().count()
    # What a shorter context has seen is at least as much, so no node is kept without those it rests on.
    largest = Window.partitionBy("lang").orderBy(F.desc("n"), "size", "gram")
    kept = counts.withColumn("rank", F.row_number().over(largest)).where(
        F.col("rank") <= min(max_nodes, MAX_ENTRIES // max(1, languages) ** 2)).drop("rank")
    return build_trees(kept.toPandas())


def language_of(text: Column, trees: ContextTrees) -> Column:
    """(lang, score) of a text column; the score is the language's probability if all are equally likely before."""
    @text_function("lang string, score double")
    def column(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"lang": np.full(len(texts), NO_LANGUAGE, object), "score": np.zeros(len(texts))})
        rows = [i for i, t in enumerate(texts) if trees.languages and t is not None and any(map(str.isalpha, t))]
        if rows:
            bits = trees.text_lengths([letter_bytes(texts.iloc[i]) for i in rows])
            best = bits.argmin(axis=1)
            odds = np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
            found.loc[rows, "lang"] = np.array(trees.languages, object)[best]
            found.loc[rows, "score"] = 1 / odds
        return found
    return column(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all ``documents``; a third of them, by a checksum of the id, is held out from learning."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    trees = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), trees).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
