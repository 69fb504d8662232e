"""Near-duplicate texts: shingles, MinHash signatures and LSH banding.

Similarity is the Jaccard index of two texts' sets of 5-token shingles
(Broder, 1997). Each text's shingle set is summarised by ``num_perm`` MinHash
values; texts sharing all ``rows`` values of some band become candidates
(locality-sensitive hashing, Indyk and Motwani 1998). A pair with similarity
s is a candidate with probability 1 - (1 - s^rows)^bands: with 16 bands of 4
rows, 0.9998 at s = 0.8. Candidates are then verified on their exact shingle
sets, so reported similarities are exact and no pair below the threshold is
reported.

Texts with identical shingle sets are collapsed first: LSH runs on one
representative per set, and each similar pair of sets is expanded to its
members' pairs at the end. All of it is built-in array functions, joins and
aggregations; shingles are 64-bit hashes of the token sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.functions.text import tokens
from inkstream.operators.graph import ensure_checkpoint_dir

SHINGLE_TOKENS = 5
BANDS = 16
ROWS = 4


def shingle_hashes(toks: Column, k: int = SHINGLE_TOKENS) -> Column:
    """Sorted distinct 64-bit hashes of the k-token shingles of a token array.

    The k shifted copies of the array are zipped so the lambda reads only its
    own element: a lambda that referred to the token column would let the
    optimizer inline the tokenizer into it and re-run it once per shingle.
    """
    n = F.size(toks)
    shifted = F.arrays_zip(*[F.slice(toks, j + 1, F.greatest(n - j, F.lit(1))).alias(f"t{j}")
                             for j in range(k)])
    windows = F.slice(shifted, 1, F.greatest(n - k + 1, F.lit(1)))
    shingles = F.transform(windows, lambda z: F.xxhash64(*[z[f"t{j}"] for j in range(k)]))
    return F.when(n >= k, F.array_sort(F.array_distinct(shingles))).otherwise(
        F.array().cast("array<bigint>"))


def _rehash(seed: int):
    # A one-argument lambda: transform() reads a second parameter as the index.
    return lambda h: F.xxhash64(h, F.lit(seed))


def minhash(hashes: Column, num_perm: int = BANDS * ROWS) -> Column:
    """MinHash signature: for each seed, the minimum of the re-hashed shingles."""
    return F.array(*[F.array_min(F.transform(hashes, _rehash(s))) for s in range(num_perm)])


def band_keys(signature: Column, bands: int = BANDS, rows: int = ROWS) -> Column:
    """One key per band: a hash of the band number and its slice of the signature."""
    return F.array(*[F.xxhash64(F.lit(b), F.slice(signature, b * rows + 1, rows))
                     for b in range(bands)])


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two distinct-valued arrays."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs (a < b) of documents whose shingle-set Jaccard index is at least ``threshold``."""
    ensure_checkpoint_dir(docs.sparkSession)
    toks = docs.select(F.col(id_col).alias("doc"), tokens(F.col(text_col)).alias("toks"))
    sets = (toks.select("doc", shingle_hashes(F.col("toks")).alias("sh"))
            .where(F.size("sh") > 0)
            .withColumn("set_key", F.concat_ws(":", F.xxhash64("sh"), F.hash("sh"), F.size("sh")))
            .checkpoint())
    # One representative per distinct shingle set.
    reps = sets.groupBy("set_key").agg(F.min("doc").alias("rep"), F.first("sh").alias("sh"))
    members = sets.select("set_key", "doc")

    # Signatures feed both the banding and the verification; compute them once
    # and cut the lineage there (a checkpoint in the shared folder).
    sig = (reps.repartition("set_key")
           .select("set_key", "sh", minhash(F.col("sh"), bands * rows).alias("sig")).checkpoint())
    banded = sig.select("set_key", F.explode(band_keys(F.col("sig"), bands, rows)).alias("band"))
    a, b = banded.alias("a"), banded.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band"))
                         & (F.col("a.set_key") < F.col("b.set_key")))
                  .select(F.col("a.set_key").alias("ka"), F.col("b.set_key").alias("kb")).distinct())
    sets_a = sig.select(F.col("set_key").alias("ka"), F.col("sh").alias("sha"))
    sets_b = sig.select(F.col("set_key").alias("kb"), F.col("sh").alias("shb"))
    similar_sets = (candidates.join(sets_a, "ka").join(sets_b, "kb")
                    .select("ka", "kb", jaccard(F.col("sha"), F.col("shb")).alias("similarity"))
                    .where(F.col("similarity") >= threshold))

    ma = members.select(F.col("set_key").alias("ka"), F.col("doc").alias("da"))
    mb = members.select(F.col("set_key").alias("kb"), F.col("doc").alias("db"))
    across = (similar_sets.join(ma, "ka").join(mb, "kb")
              .select(F.least("da", "db").alias("article_a"), F.greatest("da", "db").alias("article_b"),
                      "similarity"))
    m1, m2 = members.alias("m1"), members.alias("m2")
    within = (m1.join(m2, (F.col("m1.set_key") == F.col("m2.set_key"))
                      & (F.col("m1.doc") < F.col("m2.doc")))
              .select(F.col("m1.doc").alias("article_a"), F.col("m2.doc").alias("article_b"),
                      F.lit(1.0).alias("similarity")))
    return across.unionByName(within)

