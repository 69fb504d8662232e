"""Packing, mixing, quality, toxicity and the whole pipeline."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from inkstream.llm.packing import best_fit, cut, pack
from inkstream.llm.quality import quality_scores
from inkstream.llm.source_mix import mix, mix_documents, mixing_plan
from inkstream.llm.toxicity import drop_toxic, fit_severity, toxic_severity
from tests.conftest import data_dir

DOCS = "doc_id long, text string, source string"


def test_packed_pieces_are_whole_and_gapless(spark):
    texts = {1: "Hello, wörld! It's  a\n\ntest.", 2: None, 3: "", 4: "word " * 5000, 5: "x" * 50_000, 6: "a<|endoftext|> 12345",
             7: "a" + "\n" * 2_000_000 + " b",
             **{i: f"text number {i} " * (i % 37) for i in range(10, 200)}}
    rows = pack(spark.createDataFrame([(i, t, "s") for i, t in texts.items()], DOCS)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    total = 0
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        total += len(ids)
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length) for r in pieces] == cut(len(ids), 1024)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 1024
    assert len(sequences) <= total / 1024 + 2
    assert pack(spark.createDataFrame([], DOCS)).count() == 0


def test_cut_and_best_fit():
    assert cut(1024, 1024) == [(0, 1024)] and cut(2050, 1024) == [(0, 2), (2, 1024), (1026, 1024)]
    assert sorted(map(sorted, best_fit(np.array([6, 5, 4, 5]), 10))) == [[0, 2], [1, 3]]


@pytest.mark.parametrize("weights", [None, {"a": 5, "b": 2, None: 1}, {"a": 6000, "b": 3000, "c": 2, None: 998}])
def test_every_prefix_is_within_a_block_of_its_weight(spark, weights):
    sizes = {"a": 900_000, "b": 50_000, "c": 700, None: 300_000}
    plan = mixing_plan(spark.createDataFrame(list(sizes.items()), "source string, size long"), weights, block_size=100).collect()
    if weights is None:
        asked = {s: min(n**0.8, 4 * n * 900_000**-0.2) for s, n in sizes.items()}
    else:
        asked = {s: weights.get(s, sum(weights.values()) / 400) for s in sizes}
    length = max(r.slot for r in plan) + 1
    assert len({r.slot for r in plan}) == len(plan) and length > 9000
    for source, size in sizes.items():
        share, blocks = asked[source] / sum(asked.values()), -(-size // 100)
        slots = sorted(r.slot for r in plan if r.source == source)
        assert [r.block for r in sorted(plan, key=lambda r: r.slot) if r.source == source] == list(range(len(slots)))
        assert blocks <= len(slots) <= 4 * blocks
        through = length if len(slots) < 4 * blocks else slots[-1] + 1
        placed = np.cumsum(np.isin(np.arange(through), slots))
        assert np.abs(placed - share * np.arange(1, through + 1)).max() < 1 + 1e-5


def test_mix_places_every_row_and_repeats_small_sources(spark):
    rows = [(i, "abcd" * (i % 9), "big" if i % 3 else None) for i in range(900)] + [(2000 + i, "abcd" * 5, "small") for i in range(40)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, "big")], DOCS)
    sized = docs.withColumn("size", F.length(F.coalesce("text", F.lit(""))).cast("long"))
    placed = mix(sized, block_size=100, rows_per_bucket=50)
    first = placed.where("epoch = 0")
    assert first.count() == docs.count()
    starts = sorted((r.start, r["size"]) for r in first.where("source = 'big'").collect())
    assert all(b[0] == a[0] + a[1] for a, b in zip(starts, starts[1:]))
    assert placed.where("source = 'small' AND epoch > 0").count() > 0
    assert placed.agg(F.max("epoch")).first()[0] < 4
    again = mix_documents(docs, block_size=100)
    assert again.schema == docs.schema and again.distinct().count() == docs.distinct().count()
    assert mix_documents(docs.limit(0)).count() == 0


def test_documents_follow_the_weights_closely(spark):
    sizes = {"a": 6000, "b": 3000, "c": 90}
    docs = spark.createDataFrame([(i, s, 10) for s, n in sizes.items() for i in range(n)], "doc_id long, source string, size long")
    placed = mix(docs, {"a": 60.0, "b": 30.0, "c": 0.9}, block_size=400).where("epoch = 0").orderBy("frame", "place", "slot")
    order = np.array([r.source for r in placed.select("source").collect()])
    assert len(order) == 9090
    for source, n in sizes.items():
        # Within a block of 40 documents, in whatever order documents of the same place come.
        away = np.cumsum(order == source) - n / 9090 * np.arange(1, 9091)
        assert np.abs(away).max() < 40 + 65
    # Neighbours come from different sources far more often than in blocks of 40.
    assert (order[1:] != order[:-1]).mean() > 0.3


def test_quality_on_held_out_texts(spark):
    folder = data_dir("sf0.01")
    scored = quality_scores(spark, folder)
    found = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, rows = found.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert rows > 30 and right / rows > 0.9
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_toxic_texts_are_found_and_clean_ones_stay(spark):
    # "blarg" and "zonk" stand for insults; texts and labels are made up.
    rows = [(i, f"plain words number {i} " + ("you BLARG!" if i % 4 == 0 else "") + ("*zonk*" if i % 8 == 0 else ""), "s")
            for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "s"), (901, "", None), (902, "a clean text " * 20_000 + "zonk", "s")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(None, 1), (151, None)], "doc_id long, toxic int")
    model = fit_severity(docs, labels)
    kept = {r.doc_id for r in drop_toxic(docs, model).collect()}
    assert kept == {i for i in range(200) if i % 4} | {900, 901}
    assert drop_toxic(docs, fit_severity(docs, labels.limit(0))).count() == docs.count()
    assert drop_toxic(docs.limit(0), model).count() == 0


def test_rare_toxic_words_count_and_copies_do_not(spark):
    # "blarg" and "zonk0" to "zonk39" stand for insults; texts and labels are made up. Each rare one is in 1% of toxic texts.
    rows = [(i, f"plain words number {i} " + ("" if i % 4 else f"zonk{i // 4 % 40}" if i % 20 == 0 else "blarg"), "s")
            for i in range(16_000)]
    copies = [(20_000 + i, "a harmless recipe labelled by mistake", "s") for i in range(60)]
    docs = spark.createDataFrame(rows + copies, DOCS)
    labels = docs.select("doc_id", F.expr("int(doc_id % 4 = 0 OR doc_id >= 20000)").alias("toxic"))
    model = fit_severity(docs, labels)
    kept = {r.doc_id for r in drop_toxic(docs, model).collect()}
    assert kept == {i for i in range(16_000) if i % 4} | {i for i, *_ in copies}


def test_toxicity_spares_texts_labelled_clean(spark):
    folder = data_dir("sf0.01")
    found = toxic_severity(spark, folder).withColumnRenamed("toxic", "found").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert found.where("toxic = 0 AND found").count() <= 2
    assert found.where("toxic = 1 AND found").count() >= 30


@pytest.mark.parametrize("scale", ["odd"])
def test_pipeline_stages_keep_the_columns_of_documents(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        assert result.join(docs, "doc_id", "left_anti").where("doc_id IS NOT NULL").count() == 0
    assert corpus_pipeline.run(spark, folder).where("length > 1024").count() == 0
