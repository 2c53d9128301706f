"""Removal of passages that repeat across documents, by hashes of lines and clauses.

Texts are cut at line, sentence and clause ends into units of some words. Units are normalised and
hashed; of each digest the earliest occurrence stays. Neighbouring repeated units form a
passage, and passages of enough words are removed, with their original offsets kept.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.frames import id_and_text, stored, with_workers

#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_END = re.compile(rf"[.!?…,;:]+(?=\s)|[。！？，、；：｡]+|(?<=[{_UNSPACED}])[^\S\n]|\n|\Z")
#: Two characters of a script without spaces count as a word.
_WORD = re.compile(rf"[{_UNSPACED}]{{1,2}}|[^\W{_UNSPACED}]+")
_UNITS = "array<struct<start:int,end:int,words:int,digest:binary>>"


def units(text: str, least: int = 5) -> list[tuple[int, int, int, bytes]]:
    """(start, end, words, digest) of each unit: up to the first end that gives ``least`` words.

    The digest ignores case, punctuation and white space.
    """
    out, start, words = [], 0, []
    for end in _END.finditer(text):
        words += _WORD.findall(text, start if not words else at, end.end())
        at = end.end()
        if len(words) >= least or (words and at == len(text)):
            digest = hashlib.blake2b(" ".join(words).lower().encode(), digest_size=16).digest()
            out.append((start, at, len(words), digest))
            start, words = at, []
    return out


def repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Find the passages of ``min_words`` words or more that stand earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one. Returns
    one row per passage to remove: ``doc_id``, ``start``, ``end`` (characters, end exclusive),
    ``n_words`` and ``kept_doc_id``, the document that keeps the passage's first unit. Rows
    that repeat an id count as one document, as do all rows with a null id.
    """
    def cut(frames):
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "units": [
                [dict(zip(("start", "end", "words", "digest"), u)) for u in units(t)] for t in frame["text"]]})

    found = stored(with_workers(id_and_text(docs)).mapInPandas(cut, f"doc_id long, units {_UNITS}")
                   .select("doc_id", F.posexplode("units").alias("at", "unit")).select("doc_id", "at", "unit.*"),
                   "text-units")
    place = F.struct("doc_id", "at")
    first = stored(found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                               F.count(F.lit(1)).alias("n"))
                   .where("first != last").select("digest", "first", "n"), "repeated-units")
    # At most 1,000 digests can have a thousandth of all units each, so these can be sent to every task.
    hot = F.col("n") * 1000 > found.count()
    often, seldom = first.where(hot).drop("n"), first.where(~hot).drop("n")
    rest = found.join(F.broadcast(often.select("digest")), "digest", "left_anti")
    repeats = (found.join(F.broadcast(often), "digest").unionByName(rest.join(seldom, "digest"))
               .where(place != F.col("first")).dropDuplicates(["doc_id", "at"]))
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc_id").orderBy("at"))
    return (repeats.withColumn("run", run).groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("words").alias("n_words"), F.min_by("first.doc_id", "at").alias("kept_doc_id"))
            .where(F.col("n_words") >= min_words).drop("run"))


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut the passages out of their documents.

    Returns ``doc_id``, ``text`` and ``removed``, the passages' ``start`` and ``end`` in the
    original text, in order.
    """
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    cuts = cuts.withColumnRenamed("doc_id", "cut_id")
    rows = id_and_text(docs).join(cuts, F.col("doc_id").eqNullSafe(F.col("cut_id")), "left")
    removed = F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>"))
    text, begin = F.col("text"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    kept = F.aggregate(removed, begin, lambda done, c: F.struct(
        c["end"].alias("at"),
        F.concat(done["out"], F.substring(text, done["at"] + 1, c["start"] - done["at"])).alias("out")))
    return (rows.select("doc_id", "text", removed.alias("removed"), kept.alias("kept"))
            .select("doc_id", F.concat("kept.out", F.substring("text", F.col("kept.at") + 1, F.length("text")))
                    .alias("text"), "removed"))
