"""How the filters of a cleaning step interact: what each removes, alone and after the others.

Every document is reduced to the set of filters it fails, and the sets are counted. Whatever
filters are switched on, the documents that remain follow from these counts. All subsets of
filters are visited in Gray-code order, in which neighbours differ in one filter: switching it
touches only the sets that hold it, each of which knows how many of its filters are on. The
remaining documents of every subset are kept, and any order of filters is a path through the
subsets, so each step is a difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import stored, with_workers

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ["docs", "good", "toxic"]
STEP_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_filters(text: str = "text") -> dict[str, Column]:
    """Whether a text is short (A), repetitive (B), shouting (C) or holds markup signs (D)."""
    t = F.col(text)
    words = F.filter(F.split(t, SPACE), lambda w: w != "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(t, F.lit("[A-Z]")) > 5 * F.length(t),
        "D": t.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None) -> DataFrame:
    """Documents per ``part`` and ``fails``, the set of failed filters as a bit mask.

    ``filters`` gives a condition on ``text`` per name, in the order of the bits; the last bit stands for
    a text that an earlier document has. Of equal texts the smallest id comes first and rows
    without id come last; exactly one is not a copy. The part is the ``source``, null counting as ''.
    ``good`` and ``toxic`` count documents that ``labels`` marks with ``quality`` or ``toxic`` 1; a document with
    several label rows has what any of them says.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source"), F.lit("")).alias("part"),
                      text.alias("text"))
    conditions = (filters or text_filters()).values()
    bits = [F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(conditions)]
    narrow = own.select("doc_id", "part", sum(bits[1:], bits[0]).alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = stored(narrow.join(marks, "doc_id", "left"), "filter-failures")

    def counted(df: DataFrame) -> DataFrame:
        return df.groupBy("part", "fails").agg(F.count(F.lit(1)).alias("docs"), *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS[1:]])

    first = (rows.groupBy("digest")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "fails", "good", "toxic")).alias("d"))
             .select("d.*"))
    # What is not first is a copy, so copies are the difference of two counts and no row is joined.
    copy_bit = 1 << len(bits)
    firsts = counted(first)
    copies = counted(rows).unionByName(firsts.select("part", "fails", *[(-F.col(c)).alias(c) for c in COUNTS])) \
        .withColumn("fails", F.col("fails") + copy_bit)
    return (firsts.unionByName(copies).groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in COUNTS])
            .where("docs > 0"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """The counts that remain under each subset of filters, from counts by set of failed filters.

    Both have subsets as bit masks on their second axis; the first and third are free.
    """
    sets = np.arange(cells.shape[1])
    failing = np.zeros(len(sets), int)
    left = cells.sum(axis=1)
    states = np.empty_like(cells)
    states[:, 0] = left
    on = 0
    for step in range(1, len(sets)):
        bit = step & -step
        on ^= bit
        held = (sets & bit) > 0
        if on & bit:
            left = left - cells[:, held & (failing == 0)].sum(axis=1)
            failing[held] += 1
        else:
            failing[held] -= 1
            left = left + cells[:, held & (failing == 0)].sum(axis=1)
        states[:, on] = left
    return states


def _steps(names: str):
    """A function from the counts of parts to a row per part, order and step."""
    orders = list(permutations(range(len(names))))
    which = np.array(orders).ravel()
    after = np.array([np.cumsum([1 << f for f in order]) for order in orders]).ravel()
    before = after - (1 << which)
    order_names = np.repeat(["".join(names[f] for f in order) for order in orders], len(names))
    step = np.tile(np.arange(1, len(names) + 1), len(orders)).astype(np.int32)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cells = np.zeros((len(frame), 1 << len(names), len(COUNTS)), np.int64)
            for i, sets in enumerate(frame["cells"]):
                for s in sets:
                    cells[i, s["fails"]] = [s[c] for c in COUNTS]
            states = survivors(cells)
            lost = states[:, before] - states[:, after]
            removed = lost[:, :, 0]
            by_filter = np.stack([removed[:, which == f].sum(axis=1) for f in range(len(names))], axis=1)
            fails = np.stack([cells[:, (np.arange(1 << len(names)) >> f) & 1 > 0, 0].sum(axis=1)
                              for f in range(len(names))], axis=1)
            n = len(frame)
            yield pd.DataFrame({
                "part": np.repeat(frame["part"].to_numpy(), len(which)), "filter_order": np.tile(order_names, n),
                "step": np.tile(step, n), "kept": states[:, after, 0].ravel(), "removed": removed.ravel(),
                "redundant": (fails[:, which] - removed).ravel(), "unique_fails": cells[:, 1 << which, 0].ravel(),
                "good_lost": lost[:, :, 1].ravel(), "toxic_lost": lost[:, :, 2].ravel(),
                "shapley": by_filter[:, which].ravel()})
    return run


def filter_interactions(counts: DataFrame, names: str) -> DataFrame:
    """A row for each part, order of the filters and step, from the result of ``failure_counts``.

    ``names`` has a letter for each filter in the order of the bits. ``removed`` is what the filter of the step
    removes, ``redundant`` what fails it but was removed earlier, ``unique_fails`` what fails it
    alone, ``shapley`` what it removes summed over all orders. Rows grow with the factorial of the number of filters.
    A part has at most a count for each set of filters. No documents give no rows.
    """
    parts = with_workers(counts).groupBy("part").agg(F.collect_list(F.struct("fails", *COUNTS)).alias("cells"))
    return parts.mapInPandas(_steps(names), STEP_SCHEMA)


#: The same result by counting the documents of each order and step one by one.
FILTER_INTERACTIONS_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
judged AS (
  SELECT part, [len(w) < 50, 100 * len(list_distinct(w)) < 65 * len(w),
                100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * len(text), regexp_matches(text, '[#$%&*|]'),
                row_number() OVER (PARTITION BY text ORDER BY doc_id) > 1] AS fails,
         coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
  FROM words LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(range(1, 6)) AS i),
orders AS (
  SELECT [a.i, b.i, c.i, d.i, e.i] AS o FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5),
steps AS (SELECT o, i AS step, o[i] AS f, list_slice(o, 1, i - 1) AS earlier FROM orders, letters),
kinds AS (SELECT part, fails, good, toxic, count(*) AS n FROM judged GROUP BY ALL),
counted AS (
  SELECT part, o, step, f,
         sum(n) FILTER (NOT gone AND NOT fails[f]) AS kept, sum(n) FILTER (NOT gone AND fails[f]) AS removed,
         sum(n) FILTER (gone AND fails[f]) AS redundant,
         sum(n) FILTER (fails[f] AND len(list_filter(fails, lambda x: x)) = 1) AS unique_fails,
         sum(n) FILTER (NOT gone AND fails[f] AND good) AS good_lost,
         sum(n) FILTER (NOT gone AND fails[f] AND toxic) AS toxic_lost
  FROM (SELECT *, len(list_filter(earlier, lambda e: fails[e])) > 0 AS gone FROM kinds, steps) GROUP BY ALL)
SELECT part, array_to_string(list_transform(o, lambda x: substr('ABCDE', x, 1)), '') AS filter_order, step::INT AS step,
       coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       sum(coalesce(removed, 0)) OVER (PARTITION BY part, f)::BIGINT AS shapley
FROM counted"""
