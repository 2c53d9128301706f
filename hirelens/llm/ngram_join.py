"""Similarity join on word n-grams by grouped prefixes, down to connected components.

Documents with the same set of n-grams are one set. Two passes of prefix filtering follow.
The first orders n-grams by their hash and keeps the sets of which enough of the prefix
occurs elsewhere; it needs a fraction of the n-grams. The second takes the whole sets that
are left, orders n-grams by frequency, and collapses sets with identical prefix and size
into a group. Within the groups that share a prefix n-gram, each is first compared with
the most central one. What is then still unconnected is paired by the n-grams in which it
differs from the centre, and by the prefix where it differs much.
Every filter is a bound that no linked pair can miss.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import batch_slices, bit_filter, has_bit, id_and_text, released, stored, with_workers
from hirelens.llm.word_hashes import hash_words, mix, sequences
from hirelens.operators.clusters import connected_labels


def shingle_sets(texts, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    words, begins = hash_words(texts)
    runs = sequences(words, size)
    out = []
    for a, b in zip(begins[:-1], begins[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(sequences(words[a:b], b - a) if b > a else words[:0])
    return out


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _parts(batches):
    """Few texts at a time, as their n-grams take many times their own room."""
    return (part for batch in batches for part in batch_slices(batch))


def _alike(percent: int):
    """SQL: whether 100 * shared >= percent * union of two sets."""
    return F.expr(f"100 * shared >= {percent} * (a_size + b_size - shared)")


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Connect documents whose sets of word n-grams have a Jaccard index of ``percent`` / 100 or more.

    Words are separated by ASCII white space, with A-Z in lower case. A text with fewer than
    ``words`` words is one n-gram, and one without words is linked with nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest ``doc_id`` that can be reached by links, itself included.
    Rows that repeat an id must repeat its text. A row with a null id joins the component of
    an equal set, but finds no other links; name rows first where ids may be null or stand on
    several texts. N-grams are compared by 64-bit hashes.
    """
    @released
    def summarise(batches):
        for part in _parts(batches):
            sets = shingle_sets(part["text"].to_pylist(), words)
            sums = ([len(s) for s in sets], [int(_signed(s).sum()) for s in sets], [int(_signed(mix(s)).sum()) for s in sets])
            yield pa.record_batch([part["doc_id"], *map(pa.array, sums)], ["doc_id", "n", "s1", "s2"])

    texts = with_workers(id_and_text(docs))
    rows = stored(texts.mapInArrow(summarise, "doc_id long, n long, s1 long, s2 long"), "shingle-counts")
    kinds = stored(rows.where("n > 0").groupBy("n", "s1", "s2").agg(F.min("doc_id").alias("set_id")), "shingle-sets")
    sets = stored(_candidates(texts, kinds, words, percent).dropDuplicates(["set_id"]), "shingle-candidates")
    links = _links(sets, percent)
    labels = _labels(links)
    named = stored(kinds.join(labels, "set_id", "left")
                   .select("n", "s1", "s2", F.coalesce("label", "set_id").alias("component_id")), "shingle-components")
    return (rows.select("doc_id", "n", "s1", "s2").join(named, ["n", "s1", "s2"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def _candidates(texts: DataFrame, kinds: DataFrame, words: int, percent: int) -> DataFrame:
    """The whole sets (``set_id``, ``grams``) that may be linked with another.

    With m = ceil(percent * n / 100), two linked sets share l n-grams among their first
    n - m + l, for any l. A set looks at l = 1 + m // 13, and as a partner may be as small
    as m, it needs 1 + ceil(percent * m / 100) // 13 that others hold there too. Bitmaps of
    fixed size tell which documents stand for a set and which n-grams others hold; their
    false hits only let more sets pass.
    """
    spark = texts.sparkSession
    first = spark.sparkContext.broadcast(bit_filter(kinds.where("set_id is not null"), "set_id"))

    def heads(part: pa.RecordBatch):
        part = part.filter(part["doc_id"].is_valid())
        part = part.filter(pa.array(has_bit(first.value, part["doc_id"].to_numpy())))
        for doc_id, grams in zip(part["doc_id"].to_pylist(), shingle_sets(part["text"].to_pylist(), words)):
            least = -(-percent * len(grams) // 100)
            if len(grams):
                yield doc_id, _signed(grams), len(grams) - least + 1 + least // 13, 1 + -(-percent * least // 100) // 13

    @released
    def count(batches):
        for part in _parts(batches):
            found = [grams[:size] for _, grams, size, _ in heads(part)]
            values, n = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.record_batch([pa.array(values), pa.array(n, pa.int64())], ["gram", "n"])

    held = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    common = spark.sparkContext.broadcast(bit_filter(held.where("n > 1"), "gram"))

    @released
    def take(batches):
        for part in _parts(batches):
            rows = [(doc_id, grams) for doc_id, grams, size, needed in heads(part)
                    if has_bit(common.value, grams[:size]).sum() >= needed]
            yield pa.record_batch([pa.array([doc_id for doc_id, _ in rows], pa.int64()),
                                   pa.array([grams for _, grams in rows], pa.list_(pa.int64()))], ["set_id", "grams"])

    return texts.mapInArrow(take, "set_id long, grams array<long>")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of linked sets that connect every component of the join."""
    grams = sets.select("set_id", F.explode("grams").alias("gram"))
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).cast("int").alias("holders")).where("holders > 1")
    # The n - m n-grams of its own come first in a set's order; what is left of its prefix is shared.
    shared = (grams.join(common, "gram").groupBy("set_id")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("order")))
    own = F.expr("n - m")
    prefixes = (shared.join(sets.select("set_id", F.size("grams").alias("n")), "set_id")
                .withColumn("m", F.size("order")).where(f"100 * m >= {percent} * n").withColumn("own", own)
                .withColumn("length", F.expr(f"cast(n - ceil({percent} * n / 100) + 1 - own as int)")).where("length > 0")
                .select("set_id", "n", "m", "own", F.sort_array(F.slice("order.gram", F.lit(1), F.col("length")))
                        .alias("prefix")))
    prefixes = stored(prefixes, "shingle-prefixes")
    groups = stored(prefixes.where("own = 0").groupBy("n", "prefix").agg(F.min("set_id").alias("group_id")),
                    "shingle-groups")
    members = stored(prefixes.join(groups, ["n", "prefix"], "left")
                     .withColumn("group_id", F.when(F.col("own") == 0, F.col("group_id")).otherwise(F.col("set_id"))),
                     "shingle-members")
    # Group pairs: each group with the most central group, the one with the fewest n-grams of its own.
    buckets = stored(members.where("set_id = group_id")
                     .select("group_id", "n", "m", "own", F.explode("prefix").alias("gram")), "shingle-buckets")
    centres = buckets.groupBy("gram").agg(F.min(F.struct("own", "group_id", "n", "m")).alias("centre"))
    first = (buckets.join(centres, "gram").groupBy("group_id").agg(F.min("centre").alias("centre"))
             .select(F.col("group_id").alias("a"), F.col("centre.group_id").alias("b")))
    inside = members.where("set_id != group_id").select(F.col("set_id").alias("a"), F.col("group_id").alias("b"))
    links = stored(_verified(first.where("a != b").unionByName(inside), sets, percent), "shingle-links")
    # The rest: sets that share a prefix n-gram but are not connected yet.
    labels = _labels(links)
    left = (members.select("set_id", "n", "m", "own", F.explode("prefix").alias("gram"))
            .join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")))
    mixed = left.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    left = stored(left.join(mixed.select("gram"), "gram")
                  .join(centres.select("gram", F.col("centre.group_id").alias("centre")), "gram"), "shingle-unconnected")
    near = stored(_differences(left.select("set_id", "label", "centre").distinct(), sets), "shingle-differences")
    direct = near.where(f"set_id != centre and {_close('d', 'n + centre_n', percent)}")
    pairs = _close_pairs(near, percent).unionByName(_far_pairs(left, near, percent)).distinct()
    return (links.unionByName(direct.select(F.col("set_id").alias("a"), F.col("centre").alias("b")))
            .unionByName(_verified(pairs, sets, percent)))


def _close(difference: str, sizes: str, percent: int) -> str:
    """SQL: whether sets of these added sizes that differ in so many n-grams are linked."""
    return f"{100 + percent} * ({difference}) <= {100 - percent} * ({sizes})"


def _sides(rows: DataFrame, *keys: str) -> list[DataFrame]:
    """``rows`` twice, with all columns but ``keys`` named for side a or b."""
    return [rows.select(*keys, *[F.col(c).alias(f"{side}_{c}") for c in rows.columns if c not in keys]) for side in "ab"]


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """In how many n-grams (``d``) each set differs from its centre, and in which if these are few."""
    both = (pairs.join(sets.select(F.col("set_id").alias("centre"), F.col("grams").alias("centre_grams")), "centre")
            .join(sets, "set_id"))
    sized = both.withColumns({"n": F.size("grams"), "centre_n": F.size("centre_grams")}).withColumn(
        "d", F.col("n") + F.col("centre_n") - 2 * F.size(F.array_intersect("grams", "centre_grams")))
    which = F.concat(F.array_except("grams", "centre_grams"), F.array_except("centre_grams", "grams"))
    return sized.select("set_id", "label", "centre", "n", "centre_n", "d", F.when(F.expr("2 * d <= n"), which).alias("which"))


def _close_pairs(near: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be linked, of sets which differ little from the same centre.

    Sets a and b differ in d(a) + d(b) - 2 s n-grams, s being the differences from the centre
    that they share. Where s = 0 is enough, both are linked with the centre. Near copies with
    edits of their own share few differences, so they are told apart without being paired.
    """
    each = near.select("set_id", "label", "centre", "n", "d", F.explode("which").alias("gram"))
    common = each.groupBy("centre", "gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = stored(each.join(common.drop("holders"), ["centre", "gram"]), "shingle-shared-differences")
    most = shared.groupBy("set_id", "centre").agg(F.count(F.lit(1)).alias("s"))
    a, b = _sides(shared.join(most, ["set_id", "centre"]), "centre", "gram")
    return (a.join(b, ["centre", "gram"]).where("a_set_id < b_set_id and a_label != b_label")
            .where(_close("a_d + b_d - 2 * least(a_s, b_s)", "a_n + b_n", percent))
            .select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct())


def _far_pairs(left: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be linked, of which one set or both differ much from the centre."""
    rows = left.join(near.select("set_id", "centre", "d", F.col("which").isNull().alias("far")), ["set_id", "centre"])
    a, b = _sides(rows.drop("centre", "own"), "gram")
    most = "least(a_m, b_m)"
    return (a.join(b.where("b_far"), "gram").where("a_label != b_label and (a_set_id < b_set_id or not a_far)")
            .where(_close("abs(a_d - b_d)", "a_n + b_n", percent))
            .where(f"100 * {most} >= {percent} * (a_n + b_n - {most})")
            .select(F.least("a_set_id", "b_set_id").alias("a"), F.greatest("a_set_id", "b_set_id").alias("b")).distinct())


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    a, b = (sets.select(F.col("set_id").alias(side), F.col("grams").alias(f"{side}_grams")) for side in "ab")
    both = pairs.join(b, "b").join(a, "a")
    return (both.select("a", "b", F.size("a_grams").alias("a_size"), F.size("b_grams").alias("b_size"),
                        F.size(F.array_intersect("a_grams", "b_grams")).alias("shared"))
            .where(_alike(percent)).select("a", "b"))


def _labels(links: DataFrame) -> DataFrame:
    """The smallest set id of each linked set's component."""
    edges = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("b").alias("key")).distinct()
    return connected_labels(edges.select("id").distinct(), edges).withColumnRenamed("id", "set_id")
