"""Near-duplicate advert descriptions by MinHash locality-sensitive hashing.

Descriptions become sets of three-word shingles. Exact copies (equal shingle
sets) are collapsed to one representative first, so a boilerplate text posted
thousands of times enters the hashing once. Representatives get ``BANDS * ROWS``
MinHash values (a vectorised pandas UDF); two that agree on every value of some band become candidates,
and each candidate pair is then verified with its exact Jaccard similarity.
The shingle table and the signatures are checkpointed, so the several joins
that reuse them do not recompute the text processing. With
20 bands of 5 rows a pair at similarity 0.9 is missed with probability about
2e-8, so every pair at or above the threshold is found, and the reported value
is exact rather than estimated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.session import shared_root, ship_package
from pyspark.sql import types as T

from hirelens.functions.text import WHITESPACE_CLASS

BANDS = 20
ROWS = 5
SHINGLE_WORDS = 3
THRESHOLD = 0.9


def words(text: Column) -> Column:
    """Lower-cased words of a text split on whitespace, empty pieces dropped."""
    return F.filter(F.split(F.lower(text), f"{WHITESPACE_CLASS}+", -1), lambda w: w != F.lit(""))


def shingles(word_col: Column, k: int = SHINGLE_WORDS) -> Column:
    """Distinct k-word shingles of a word array, null with fewer than k words.

    Takes an existing array column so the split is not repeated per shingle.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(word_col) - k + 1, F.lit(1)))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(word_col, i, k), " "))
    return F.when(F.size(word_col) >= k, F.array_distinct(grams))


# Seeds of the multiply-shift hash family used for MinHash (fixed, so signatures
# are reproducible across runs and executors).
_SEED = 20260216
_CHUNK = 50_000


def _family(n: int):
    rng = np.random.default_rng(_SEED)
    a = rng.integers(1, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64)
    return a, b


def _signatures(hashes: pd.Series, n: int) -> pd.Series:
    """MinHash signatures for a batch of shingle-hash arrays, ``n`` values each.

    Arrays are processed in chunks of about ``_CHUNK`` shingles so memory per
    task stays bounded whatever the batch or document size.
    """
    a, b = _family(n)
    out = [None] * len(hashes)
    start = 0
    arrays = [np.asarray(h, dtype=np.int64) if h is not None else None for h in hashes]
    while start < len(arrays):
        stop, total = start, 0
        while stop < len(arrays) and (stop == start or total < _CHUNK):
            total += 0 if arrays[stop] is None else len(arrays[stop])
            stop += 1
        chunk = [x for x in arrays[start:stop] if x is not None and len(x)]
        if chunk:
            flat = np.concatenate(chunk).astype(np.uint64)
            with np.errstate(over="ignore"):
                mixed = (a[:, None] * flat[None, :] + b[:, None]) >> np.uint64(1)
            offsets = np.cumsum([0] + [len(x) for x in chunk[:-1]])
            mins = np.minimum.reduceat(mixed, offsets, axis=1).astype(np.int64)
            k = 0
            for i in range(start, stop):
                if arrays[i] is not None and len(arrays[i]):
                    out[i] = mins[:, k].tolist()
                    k += 1
        start = stop
    return pd.Series(out)


def minhash(sh: Column, n: int) -> Column:
    """``n`` MinHash values of a shingle set.

    Shingles are hashed in the JVM; the n-fold min over a hash family runs as
    one vectorised numpy pass per Arrow batch.
    """
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(hashes: pd.Series) -> pd.Series:
        return _signatures(hashes, n)

    return signature(F.transform(sh, lambda s: F.xxhash64(s)))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_descriptions(adverts: DataFrame, threshold: float = THRESHOLD,
                                bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs ``id_a < id_b`` whose description shingle sets have Jaccard >= ``threshold``."""
    ship_package(adverts.sparkSession)
    shared_root(adverts.sparkSession)
    docs = (adverts.select("id", words(F.col("description")).alias("_w"))
            .select("id", shingles(F.col("_w")).alias("sh"))
            .where(F.col("sh").isNotNull())
            .withColumn("sig", F.sha2(F.array_join(F.array_sort("sh"), "\n"), 256))
            .checkpoint())
    rep_of = (docs.groupBy("sig").agg(F.min("id").alias("rep"))
              .join(docs.select("id", "sig"), "sig").select("id", "rep"))
    hashed = (docs.join(rep_of.where(F.col("id") == F.col("rep")), "id")
              .select("rep", "sh", minhash(F.col("sh"), bands * rows).alias("mh"))
              .checkpoint())
    banded = hashed.select(
        "rep", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                        lambda b: F.xxhash64(F.slice("mh", b * rows + 1, rows))))
        .alias("band", "bucket"))
    cand = (banded.alias("x").join(banded.alias("y"), ["band", "bucket"])
            .where(F.col("x.rep") < F.col("y.rep"))
            .select(F.col("x.rep").alias("ra"), F.col("y.rep").alias("rb")).distinct())
    shs = hashed.select("rep", "sh")
    verified = (cand.join(shs.withColumnRenamed("rep", "ra").withColumnRenamed("sh", "sa"), "ra")
                .join(shs.withColumnRenamed("rep", "rb").withColumnRenamed("sh", "sb"), "rb")
                .select("ra", "rb", jaccard(F.col("sa"), F.col("sb")).alias("sim"))
                .where(F.col("sim") >= threshold))
    copies = (rep_of.alias("p").join(rep_of.alias("q"), "rep")
              .where(F.col("p.id") < F.col("q.id"))
              .select(F.col("p.id").alias("id_a"), F.col("q.id").alias("id_b"),
                      F.lit(1.0).alias("similarity_est")))
    ma = rep_of.select(F.col("rep").alias("ra"), F.col("id").alias("a"))
    mb = rep_of.select(F.col("rep").alias("rb"), F.col("id").alias("b"))
    across = (verified.join(ma, "ra").join(mb, "rb")
              .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"),
                      F.col("sim").alias("similarity_est")))
    return copies.unionByName(across)
