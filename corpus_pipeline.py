"""A corpus made ready for training, in stages that are each written before the next begins.

Toxic documents go, then exact copies, then near-duplicates; the rest is mixed
to the sources' target weights and packed into sequences.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")   # folder with documents and labels
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkstream.llm.exact_dedup import drop_copies
from inkstream.llm.packing import pack
from inkstream.llm.simhash_dedup import drop_near_duplicates
from inkstream.llm.source_mix import mix_documents
from inkstream.llm.toxicity import drop_toxic, fit_severity
from inkstream.plans.common import materialize, read


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model learned from the folder's labels finds toxic."""
    return drop_toxic(docs, fit_severity(docs, read(spark, sf_dir, "labels")))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Orders documents by the mix of their sources; small sources come more than once."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs documents into sequences of 1024 tokens, one row per piece."""
    return pack(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each reads what the one before it has written."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
