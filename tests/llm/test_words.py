"""Languages, phrases and spelling variants against plain Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstream.llm import phrases, spelling_variants
from inkstream.llm.language_id import ORDER, document_languages, fit_languages, language_of, letter_bytes
from inkstream.llm.phrases import best_phrases
from inkstream.llm.spelling_variants import count_words, word_runs
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, words string, n long, region string"


def _docs(spark, rows):
    """Documents with further columns, whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "clash", 1, "clash") for row in rows], DOCS)


# --- spelling variants ------------------------------------------------------------------

def _one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("region", [20_000, 40])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, region):
    monkeypatch.setattr(spelling_variants, "REGION", region)
    rng = random.Random(7)
    counts = {"".join(rng.choices("abé", k=rng.randint(6, 8))): rng.choice([5, 6, 30, 31, 200, 1000]) for _ in range(500)}
    counts |= {"ÀÀÀÀÀÀ": 5, "àààààà": 5, "x" * 3000: 25, "x" * 2999: 5, "ÿabcdef": 9}
    found = {r.word: r for r in spelling_variants.spelling_variants(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if abs(len(w) - len(word)) < 2 and _one_edit_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word])
        assert found[word].form_n == counts.get(forms[word])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert len(found) == len(counts) and len({f for f in forms.values() if f}) > 5


def test_words_of_odd_texts(spark):
    docs = _docs(spark, [(1, "Naïveté NAïVETé x1abcdefg abc", None), (2, None, "en"), (None, "", None), (3, "¿ßtraße? " * 3, "de")])
    found = count_words(word_runs(docs), min_count=1).collect()
    assert {r.word: r.n for r in found} == {"naïveté": 2, "abcdefg": 1, "ßtraße": 3}
    assert spelling_variants.spelling_variants(count_words(word_runs(docs))).count() == 0


# --- phrases ------------------------------------------------------------------------------

def _plain_phrases(rows, most, least):
    pieces = defaultdict(list)
    for _, text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        pieces[lang or "und"] += [[w for w in re.split(r"[ \t]+", p) if w] for p in re.split("[.,;:!?\n\x0b\x0c\r]", lowered)]
    result = []
    for lang, parts in pieces.items():
        f = Counter(tuple(p[i:i + k]) for p in parts for k in range(1, 6) for i in range(len(p) - k + 1))
        n = sum(map(len, parts))
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {(q[i:i + k], a) for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)}
        scored = []
        for p, a in frequent.items():
            if (p, a) not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(result)


@pytest.mark.parametrize(("most", "portion"), [(15, 1 << 20), (15, 300), (10_000, 2000)])
def test_phrases_match_a_count_of_all(spark, monkeypatch, most, portion):
    monkeypatch.setattr(phrases, "PORTION", portion)
    rng = random.Random(3)
    words = ["the", "of", "Élan", "été", "x-1", "$", *(f"w{i}" for i in range(60))]
    share = [40, 30, 5, 5, 5, 5, *(60 / (i + 1) for i in range(60))]
    fixed = ["one very SPECIAL\tphrase indeed here", "w1 w2 w3", "only after the rare word", "rare\x85word \x00 stays"]
    rows = [(i, " ".join(rng.choices(words, share, k=40)) + rng.choice([". ", " ", "\n"]) + rng.choice(fixed), rng.choice(["en", "en", "fr", None]))
            for i in range(400)]
    rows += [(900, None, "en"), (901, "", "de"), (902, " .,; \t", "fr"), (903, "again and again " * 500, "fr"), rows[0], rows[0]]
    found = best_phrases(_docs(spark, rows).repartition(3), most=most, least=6)
    assert sorted(map(tuple, found.collect())) == _plain_phrases(rows, most, 6)


def test_phrases_are_handed_over_in_small_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "HANDED", 7)
    words = np.array([b"", *(b"w%d" % i for i in range(40))], object)
    places = np.array(random.Random(5).choices(range(1, 41), k=500), np.int32)
    pieces = list(phrases._count_at(words, places, np.arange(498), 3))
    assert {len(found) for found, _ in pieces[:-1]} == {7} and 0 < len(pieces[-1][0]) <= 7
    text = words[places]
    assert Counter({p: k for found, n in pieces for p, k in zip(found, n.tolist())}) == Counter(
        b" ".join(text[i:i + 3]) for i in range(498))


def test_no_phrases(spark):
    empty = _docs(spark, [(1, None, None), (2, "too rare to count", "en")])
    assert best_phrases(empty).count() == best_phrases(empty.limit(0)).count() == 0


# --- languages -----------------------------------------------------------------------------

def _plain_length(counts, text):
    """Bits of a text under ``counts`` (context, next byte), without any tables."""
    data, bits = b" " * ORDER + text, 0.0
    for i in range(ORDER, len(data)):
        for order in range(ORDER, -2, -1):
            if order < 0:
                bits += 8
                break
            after = counts[data[i - order:i]]
            total = sum(after.values()) + len(after)
            if after[data[i:i + 1]]:
                bits -= np.log2(after[data[i:i + 1]] / total)
                break
            bits -= np.log2(len(after) / total) if after else 0
    return bits


def test_code_lengths_match_plain_trees(spark, monkeypatch):
    learned = {"en": "The cat sat on the mat, the cat sat.", "fr": "L'été, le chat est là; le chat dort."}
    trees = fit_languages(_docs(spark, [(i, t, lang) for i, (lang, t) in enumerate(learned.items())]))
    texts = [letter_bytes(t) for t in ("the chat", "", "été là là", "zzz sat 12 mat")]
    found = trees.text_lengths(texts)
    monkeypatch.setattr("inkstream.llm.language_id.SLICE", 5)
    assert np.allclose(found, trees.text_lengths(texts))
    for column, (_, text) in enumerate(sorted(learned.items())):
        data, counts = b" " * ORDER + letter_bytes(text), defaultdict(Counter)
        for i in range(ORDER, len(data)):
            for order in range(ORDER + 1):
                counts[data[i - order:i]][data[i:i + 1]] += 1
        assert np.allclose(found[:, column], [_plain_length(counts, t) for t in texts], atol=1e-3)


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (4, "12 -- !", "en"),
            (5, "", None), (6, "the cat " * 200_000, None), (7, "le chien", None), (7, "le chien", None), (None, "퟿", None)]
    docs = _docs(spark, rows)
    found = docs.select("doc_id", "text", language_of(F.col("text"), fit_languages(docs)).alias("found")).collect()
    assert [r.found.lang for r in found[:8]] == ["en", "fr", "und", "und", "und", "en", "fr", "fr"]
    assert all(0 <= r.found.score <= 1 for r in found) and found[2].found.score == 0
    nothing = fit_languages(docs.limit(0))
    assert {r.found.lang for r in docs.select(language_of(F.col("text"), nothing).alias("found")).collect()} == {"und"}


def test_languages_on_held_out_texts(spark):
    folder = data_dir("sf0.01")
    found = document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL"), "doc_id")
    right, rows = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert rows > 200 and right / rows > 0.98
