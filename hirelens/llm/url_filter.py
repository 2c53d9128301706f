"""Judge URLs by a list of allowed and blocked hosts and paths.

A list entry is a canonical URL: a host, which stands for its subdomains too, and the start
of a path. A URL is looked up as every entry that could fit it. Most look-ups fail, so a
blocked Bloom filter of the list, in which the bits of an entry lie in one block of 256,
drops them where the URLs are read. What passes meets the list in an exact hash join, which
removes false hits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import stored, with_workers

WORDS, WORD_BITS = 4, 6        # a block has 4 words of 2 ** 6 bits; an entry sets one bit in each
BITS_PER_ENTRY = 16
MOST_BLOCKS = 1 << 21          # 64 MB


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without '://'."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _bit(entry_hash, word: int):
    """The place of an entry's bit in a word of its block; the highest bits of the hash choose it."""
    shift = 64 - WORD_BITS * (word + 1)
    if isinstance(entry_hash, np.ndarray):
        return (entry_hash.view(np.uint64) >> np.uint64(shift)) & np.uint64((1 << WORD_BITS) - 1)
    return F.shiftrightunsigned(entry_hash, shift).bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int")


def blocked_bloom_filter(hashes: DataFrame, column: str, entries: int, most_blocks: int = MOST_BLOCKS) -> np.ndarray:
    """A filter of the 64-bit hashes in ``column``, a row of words for each block.

    It has 16 bits for each of ``entries`` up to 64 MB. Beyond that it stays correct and lets more pass.
    """
    blocks = 1
    while blocks < most_blocks and blocks * WORDS << WORD_BITS < entries * BITS_PER_ENTRY:
        blocks *= 2
    h = F.col(column)
    one = F.lit(1).cast("long")
    rows = hashes.groupBy(h.bitwiseAND(F.lit(blocks - 1)).alias("block")).agg(
        *[F.bit_or(F.call_function("shiftleft", one, _bit(h, w))).alias(f"w{w}") for w in range(WORDS)])
    table = np.zeros((blocks, WORDS), np.int64)
    for row in rows.toLocalIterator():
        table[row["block"]] = row[1:]
    return table.view(np.uint64)


def may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in the filter; never false for one that is."""
    words = bloom[hashes & (len(bloom) - 1)]
    found = np.ones(len(hashes), bool)
    for w in range(WORDS):
        found &= (words[:, w] >> _bit(hashes, w)) & np.uint64(1) > 0
    return found


def _passes(spark, bloom: np.ndarray):
    shared = spark.sparkContext.broadcast(bloom)

    @F.arrow_udf("array<boolean>")
    def passes(hashes: pa.Array) -> pa.Array:
        lengths = hashes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        found = may_contain(shared.value, hashes.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(found))
    return passes


def _entries_that_fit(lengths: list[int]) -> Column:
    """Every pair of the host or a domain above it and a start of the path with a listed length."""
    labels = F.split(F.col("host"), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.struct(
        h.alias("host"), F.substring(F.col("path"), F.lit(1), n).alias("path")))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` ('allow' or 'block'). The longest rule that fits decides; of two as
    long, the one with the longer host, and 'block' where a rule has both verdicts. Rules with a null are ignored. A URL that is not
    listed gets ``otherwise`` and a null rule. Repeated rows and null ids stay as they are.
    """
    spark = with_workers(pages).sparkSession
    listed = stored(rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
                    .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
                    .withColumn("entry", F.xxhash64("host", "path")), "listed-urls")
    lengths = sorted(r[0] for r in listed.select(F.length("path")).distinct().collect())
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not lengths:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    passes = _passes(spark, blocked_bloom_filter(listed, "entry", listed.count()))
    possible = (parts.select("host", "path", _entries_that_fit(lengths).alias("fits"))
                .withColumn("passed", passes(F.transform("fits", lambda e: F.xxhash64(e["host"], e["path"]))))
                .select("host", "path", F.explode(F.filter("fits", lambda e, i: F.get("passed", i))).alias("e"))
                .select("host", "path", F.col("e.host").alias("listed_host"), F.col("e.path").alias("listed_path")))
    exact = listed.select(F.col("host").alias("listed_host"), F.col("path").alias("listed_path"), F.col("verdict"))
    rule = F.concat("listed_host", "listed_path")
    decided = (possible.join(exact, ["listed_host", "listed_path"])
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length(rule).alias("length"), F.length("listed_host").alias("host_length"),
                                   rule.alias("rule"), "verdict")).alias("best")))
    return (parts.join(decided, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


#: The same result for the rules of a table ``rules`` by trying every rule on every URL.
JUDGE_URLS_SQL = r"""
WITH cut AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (
  SELECT row_number() OVER () AS n, page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM cut),
fitting AS (
  SELECT n, r.host || r.path AS rule, verdict,
         row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC, length(r.host) DESC, verdict DESC) AS place
  FROM parts p JOIN rules r ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path))
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN (SELECT * FROM fitting WHERE place = 1) USING (n)"""
