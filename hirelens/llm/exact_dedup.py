"""Exact deduplication by recipes of content-defined chunks.

A text becomes its recipe: the ordered list of its chunks' 64-bit digests. Chunks end
where the content says so (the first sentence or line end after a minimal length), so
texts that share passages share chunks, and every distinct chunk moves once per task
that reads it, to verify that its digest stands for one content. From then on only
recipes are compared. Everything is built from native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import id_and_text, stored

#: The shortest run of 513 to 8,192 characters that ends a sentence or a line; else up to 8,192.
CHUNK = r"(?s).{512,8191}?[.!?\n。]|.{1,8192}"


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def exact_duplicates(docs: DataFrame, digest=lambda chunk: F.xxhash64(chunk)) -> DataFrame:
    """Group documents with identical text; the largest ``doc_id`` of a group stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the id that stays),
    ``group_size`` (rows with this text), ``kept``, ``text_sha256``. Empty and null texts
    are one group. Rows that repeat an id and text share their result, so all repeats of
    the id that stays are marked kept. A null id stays only where its group has no other.
    ``digest`` maps a chunk to a long; chunks that share a digest without being equal are
    found, and texts that hold them are compared in full.
    """
    texts = id_and_text(docs)
    recipes = stored(
        texts.select("doc_id", F.transform(chunks(F.col("text")), digest).alias("recipe"),
                     F.sha2("text", 256).alias("text_sha256")), "recipes")
    contents = (texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
                .groupBy(digest(F.col("chunk")).alias("digest"))
                .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")))
    clashes = stored(contents.where("low != high").select("digest"), "chunk-clashes")
    in_doubt = stored(
        recipes.select("recipe", F.explode("recipe").alias("digest"))
        .join(clashes, "digest", "left_semi").select("recipe").distinct(), "recipes-in-doubt")
    spelled = (texts.select("doc_id", "text", F.transform(chunks(F.col("text")), digest).alias("recipe"))
               .join(in_doubt, "recipe", "left_semi"))
    sure = recipes.join(in_doubt, "recipe", "left_anti").withColumn("spelling", F.lit(None).cast("string"))
    rows = sure.unionByName(spelled.select("doc_id", "recipe", F.sha2("text", 256).alias("text_sha256"),
                                           F.col("text").alias("spelling")))
    groups = stored(rows.groupBy("recipe", "spelling")
                    .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                    "recipe-groups")
    same = rows["recipe"].eqNullSafe(groups["recipe"]) & rows["spelling"].eqNullSafe(groups["spelling"])
    return (rows.join(groups, same)
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
