"""Audit: published posts to a verdict per post and a list of posts to retire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.audit import (INVALID_THRESHOLD, audit_posts, flag_invalid, retirement_outcomes, score_of,
                                      select_expired)
from hirelens.operators.inference import soft_404_prompts
from hirelens.operators.upsert import current_snapshots
from hirelens.sinks.publish import SiteFactory, retire_once
from hirelens.sources.posts import blank_links_to_null, listing_quarantine, read_site_posts
from hirelens.sources.recorded import Ask, Fetch

AUDIT_COLUMNS = ["post_id", "footnote", "response_code", "prob_soft_404", "is_invalid"]


def audit_published_posts(pages: DataFrame, fetches: DataFrame, calls: DataFrame,
                          threshold: float = INVALID_THRESHOLD) -> DataFrame:
    """Verdict per post published on the latest listing date."""
    posts = read_site_posts(pages, "publish")
    return audit_posts(posts, current_snapshots(fetches, columns=["status_code"]), calls, threshold).select(*AUDIT_COLUMNS)


def run_audit(spark: SparkSession, out_dir: str, pages: DataFrame, fetches: DataFrame,
              calls: DataFrame, threshold: float = INVALID_THRESHOLD) -> DataFrame:
    """Write the quarantined listings and the audit table; return the audit as written."""
    listing_quarantine(pages).write.parquet(f"{out_dir}/quarantine")
    audit_published_posts(pages, fetches, calls, threshold) \
        .write.parquet(f"{out_dir}/audit")
    return spark.read.parquet(f"{out_dir}/audit")


def audit_refetched_links(spark: SparkSession, out_dir: str, pages: DataFrame, fetch: Fetch, ask: Ask,
                          make_site: SiteFactory, threshold: float = INVALID_THRESHOLD, pause: float = 0.2) -> DataFrame:
    """Fetch every published post's link again, have the model score each page, and hide dead and soft-404 posts.

    Writes under ``out_dir``: the answers (``fetches``), the model's replies (``scores``), the verdicts (``audit``), and an ``outbox`` with one
    change to private per invalid post and the responses. Each distinct link is fetched once and each page scored once. A
    failed request or an unknown score alone hides no post.
    """
    posts = blank_links_to_null(read_site_posts(pages, "publish")).select("post_id", "footnote")
    links = posts.select(F.col("footnote").alias("url")).where(F.col("url").isNotNull()).distinct()
    fetch(links).write.parquet(f"{out_dir}/fetches")
    answers = spark.read.parquet(f"{out_dir}/fetches")
    ask(soft_404_prompts(answers)).write.parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores").where(F.col("error").isNull()) \
        .select(F.col("subject").alias("footnote"), score_of(F.col("reply")).alias("prob_soft_404"))
    codes = answers.select(F.col("url").alias("footnote"), F.col("status_code").alias("response_code"))
    audited = flag_invalid(posts.join(codes, "footnote", "left").join(scores, "footnote", "left"), threshold)
    audited.select(*AUDIT_COLUMNS).write.parquet(f"{out_dir}/audit")
    stored = spark.read.parquet(f"{out_dir}/audit")
    retire_once(spark, f"{out_dir}/outbox", select_expired(stored), make_site, pause)
    return stored


def retire_expired_posts(audited: DataFrame, updates: DataFrame) -> DataFrame:
    """Outcome of retiring each post the audit marks invalid."""
    return retirement_outcomes(audited.where("is_invalid = 1"), updates)
