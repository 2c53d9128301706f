"""Current-state tables: one advert per board id, one snapshot per employer URL.

Both reduce an append-only log to its latest row per key with a single shuffle
on the key. The merges keep the log and the current rows in bucketed tables: they add only log rows not seen before
and combine them with the current rows of the buckets they touch, so rerunning a merge with
the same input writes nothing and arrival order does not matter.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.timeutil import utc_ts
from hirelens.schemas import JOB_POSTINGS, PAGE_FETCHES
from hirelens.sinks.bucketed import CurrentTable, merge

POSTING_COLUMNS = [f.name for f in JOB_POSTINGS.fields]
SNAPSHOT_COLUMNS = ["url", "fetch_id", "fetched_at", "status_code", "html", "error",
                    "fetch_count", "first_fetched_at"]


def current_postings(scrapes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest scrape per advert id, with ``first_scraped_at`` and ``scrape_count``.

    With ``columns``, only the id and these columns of the latest scrape are read and returned.

    Rows equal in (id, scraped_at) are copies, so any of them may stand for the
    latest scrape. The reduction is an aggregate, so rows of one id are combined
    map-side before the shuffle and a heavily re-scraped id stays cheap.
    """
    if columns is not None:
        return (scrapes.groupBy("id").agg(F.max_by(F.struct(*columns), "scraped_at").alias("_latest"))
                .select("id", "_latest.*"))
    payload = [c for c in POSTING_COLUMNS if c != "id"]
    return (
        scrapes.groupBy("id")
        .agg(F.max_by(F.struct(*payload), "scraped_at").alias("_latest"),
             F.min("scraped_at").alias("first_scraped_at"),
             F.count_distinct("scraped_at").alias("scrape_count"))
        .select("id", *[F.col(f"_latest.{c}").alias(c) for c in payload],
                "first_scraped_at", "scrape_count")
    )


def current_snapshots(fetches: DataFrame, as_of: datetime | None = None,
                      columns: list[str] | None = None) -> DataFrame:
    """Latest fetch per URL (by fetched_at, then fetch_id), exact URL text.

    ``fetch_count`` counts distinct fetch ids and ``first_fetched_at`` is the
    earliest fetch. With ``as_of``, only fetches at or before it are used; with ``columns``, only
    the URL and these columns of the latest fetch are read and returned.
    Repeated log lines share a fetch id and count once.
    """
    if as_of is not None:
        fetches = fetches.where(F.col("fetched_at") <= utc_ts(as_of))
    if columns is not None:
        return (fetches.groupBy("url").agg(F.max_by(F.struct(*columns), F.struct("fetched_at", "fetch_id")).alias("_latest"))
                .select("url", "_latest.*"))
    payload = ["fetch_id", "fetched_at", "status_code", "html", "error"]
    return (
        fetches.groupBy("url")
        .agg(F.max_by(F.struct(*payload), F.struct("fetched_at", "fetch_id")).alias("_latest"),
             F.count_distinct("fetch_id").alias("fetch_count"),
             F.min("fetched_at").alias("first_fetched_at"))
        .select("url", *[F.col(f"_latest.{c}").alias(c) for c in payload],
                "fetch_count", "first_fetched_at")
    )


def _combine(key: str, order: list[str], first: str, count: str):
    """Current rows of disjoint logs to one row per key: the latest row, the earliest time and the sum of the counts."""
    def combine(rows: DataFrame) -> DataFrame:
        payload = [c for c in rows.columns if c not in (key, first, count)]
        return (rows.groupBy(key).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"),
                                      F.min(first).alias(first), F.sum(count).alias(count))
                .select(key, "_latest.*", first, count).select(*rows.columns))
    return combine


CURRENT_POSTINGS = CurrentTable(JOB_POSTINGS, "id", ["id", "scraped_at"], current_postings,
                                _combine("id", ["scraped_at"], "first_scraped_at", "scrape_count"))
PAGE_SNAPSHOTS = CurrentTable(PAGE_FETCHES, "url", ["fetch_id"], current_snapshots,
                              _combine("url", ["fetched_at", "fetch_id"], "first_fetched_at", "fetch_count"))


def merge_postings(spark: SparkSession, root: str, scrapes: DataFrame) -> DataFrame:
    """Merge board scrapes into the current advert table stored under ``root``."""
    return merge(spark, root, scrapes, CURRENT_POSTINGS)


def merge_snapshots(spark: SparkSession, root: str, fetches: DataFrame) -> DataFrame:
    """Merge fetch-log rows into the current snapshot table stored under ``root``."""
    return merge(spark, root, fetches, PAGE_SNAPSHOTS)
