"""Tone jobs against plain Python: level shifts, rewrites, live figures, and the review of labels.

All pages and scores here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstream.operators.versions import explode_versions
from inkstream.plans.model import CLASSES, label_review, review_labels
from inkstream.plans.revisions import body_texts, rewrites, tone_changes
from inkstream.plans.shifts import best_periods, level_shifts
from inkstream.plans.stories import joined
from inkstream.sources.bronze import ENVELOPE_SCHEMA
from tests.conftest import data_dir

LEXICON = [("good", "joy", 1), (" GOOD ", "joy", 1), ("bad", "fear", -1), ("odd", "fear", 1), ("odd", "fear", -1)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, emotion string, polarity int")


def _page(spark, *landings):
    """Pages (time of landing, {article: body or None}) of one publisher."""
    rows = []
    for number, (landed, articles) in enumerate(landings):
        payload = json.dumps({"response": {"results": [
            {"id": key, "sectionId": "world", "fields": {"headline": "good", "body": body}} for key, body in articles.items()]}})
        row = {"source": "theguardian", "ingestion_date": dt.date(2024, 1, 1), "section": "world", "page": number, "ingested_at": landed,
               "source_system": "the_guardian", "url": "u", "request": [], "response_payload": payload}
        rows.append(tuple(row[f.name] for f in ENVELOPE_SCHEMA.fields))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


@pytest.mark.parametrize("seed", range(12))
def test_periods_are_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    days = [rng.integers(-2, 3, rng.integers(1, 5)) / 2 for _ in range(8)]
    penalty = [0.0, 0.3, 1.0][seed % 3]
    everything = np.concatenate(days)
    extra = penalty * everything.var() * np.log(len(days))
    cuts = []
    for count in range(len(days)):
        for starts in itertools.combinations(range(1, len(days)), count):
            edges = [0, *starts, len(days)]
            spread = sum(len(p) * p.var() for p in (np.concatenate(days[a:b]) for a, b in zip(edges, edges[1:])))
            cuts.append((round(spread + count * extra, 8), count, [0, *starts]))
    assert best_periods(*(np.array([f(d) for d in days]) for f in (len, np.sum, lambda d: (d**2).sum())), penalty) == min(cuts)[2]


def test_planted_shifts_are_found_and_noise_gives_none(spark):
    rng, start = np.random.default_rng(5), dt.datetime(2024, 1, 1, 12)
    rows = [(source, start + dt.timedelta(days=day), float(np.clip(rng.normal(level(day), 0.3), -1, 1)))
            for source, level in (("noise", lambda _: 0.1), ("shift", lambda day: 0.4 if 40 <= day < 70 else -0.2))
            for day in range(100) for _ in range(6)]
    rows += [("single", start, 0.5), ("single", None, -1.0)]
    found = defaultdict(list)
    for r in level_shifts(spark.createDataFrame(rows, "source_system string, publication_date timestamp, score double")).orderBy("first_day").collect():
        found[r.source_system].append((r.first_day - start.date()).days)
        assert (r.change is None) == (len(found[r.source_system]) == 1)
    assert found == {"noise": [0], "shift": [0, 40, 70], "single": [0]}


def test_rewrites_and_their_tone(spark, lexicon):
    landings = [("2024-01-01T09:00:00Z", {"a": "<p>good good day</p>", "b": "one two"}), ("2024-01-01T10:00:00Z", {"a": "good good day", "b": ""}),
                ("2024-01-01T11:00:00Z", {"a": "bad day today today"}), ("2024-01-01T11:00:00Z", {"a": "zzz"}),
                ("2024-01-01T12:00:00Z", {"a": "BAD day today today", "b": "odd 3", None: "x"}), ("2024-01-01T12:00:00Z", {"b": "odd 3"})]
    edits = rewrites(body_texts(explode_versions(_page(spark, *landings))))
    found = sorted((r.revised_at.hour, r.score_before, r.score_after, r.change, r.words_added, r.words_removed)
                   for r in tone_changes(edits, lexicon).collect())
    assert found == [(11, 1.0, -1.0, -2.0, 3, 2), (12, -1.0, -1.0, 0.0, 0, 0), (12, 0.0, 0.0, 0.0, 1, 2)]


def test_links_lead_to_the_first_of_their_group():
    links = np.zeros((7, 7), bool)
    for i, j in ((6, 5), (5, 4), (4, 1), (3, 2)):
        links[i, j] = links[j, i] = True
    assert joined(links).tolist() == [0, 1, 2, 2, 1, 1, 1] and joined(links[:0, :0]).tolist() == []


def test_labels_are_reviewed_by_models_that_never_saw_them(spark):
    found = label_review(spark, data_dir("sf0.1"))
    labelled = spark.read.parquet(f"{data_dir('sf0.1')}/labelled_texts.parquet")
    assert found.count() == labelled.select("sample_id").distinct().count()
    agreed, rows = found.agg(F.count_if("agrees"), F.count("label")).first()
    assert rows >= 300 and agreed / rows >= 0.55
    assert found.where((F.col("probability") < 1 / 3) | (F.col("probability") > 1) | ~F.col("suggested_label").isin(*CLASSES)).count() == 0


def test_odd_labels_get_a_suggestion_each(spark):
    rows = [(1, " Positive ", None, "same text"), (1, " Positive ", None, "same text"), (2, "unsure", "h", "same text"), (3, None, "h", "other")]
    found = review_labels(spark.createDataFrame(rows, "sample_id long, label string, headline string, text string")).collect()
    assert {r.sample_id: (r.label, r.agrees is None) for r in found} == {1: ("positive", False), 2: (None, True), 3: (None, True)}
    # No model saw the only label where it judged an equal text.
    assert {r.suggested_label for r in found if r.sample_id < 3} == {"neutral"}
