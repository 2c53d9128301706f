"""Auditing published posts: dead links, soft 404s and retirement outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import strip_ws
from hirelens.sources.posts import blank_links_to_null

SOFT_404_TASK = "soft_404"
INVALID_THRESHOLD = 0.5
# A probability reply: an optionally signed decimal number with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DETAIL_CHARS = 200


def score_of(reply: Column) -> Column:
    """Probability in a model reply: a plain number from 0 to 1, else null."""
    text = strip_ws(reply)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (value >= 0) & (value <= 1), value)


def parse_scores(calls: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Soft-404 calls with ``prob_soft_404`` parsed from the reply."""
    return (calls.where(F.col("task") == SOFT_404_TASK)
            .withColumn("prob_soft_404", score_of(F.col(reply_col))))


def latest_scores(calls: DataFrame) -> DataFrame:
    """Per URL, the score of its latest successful soft-404 call (by called_at, call_id)."""
    ok = calls.where((F.col("task") == SOFT_404_TASK) & F.col("error").isNull())
    return (ok.groupBy(F.col("subject").alias("url"))
            .agg(F.max_by("reply", F.struct("called_at", "call_id")).alias("_reply"))
            .select("url", score_of(F.col("_reply")).alias("prob_soft_404")))


def invalid_verdict(response_code: Column, prob: Column,
                    threshold: float = INVALID_THRESHOLD) -> Column:
    """1 when the link is dead or likely a soft 404, 0 when fine, null when unknown.

    Three-valued OR: a non-200 code decides alone, as does a high score.
    """
    return ((response_code != 200) | (prob > threshold)).cast("tinyint")


def flag_invalid(df: DataFrame, threshold: float = INVALID_THRESHOLD) -> DataFrame:
    """Add ``is_invalid`` from ``response_code`` and ``prob_soft_404``."""
    return df.withColumn("is_invalid", invalid_verdict(F.col("response_code"),
                                                       F.col("prob_soft_404"), threshold))


def select_expired(audited: DataFrame) -> DataFrame:
    """Post ids with ``is_invalid`` = 1; null and 0 verdicts are left alone."""
    return audited.where(F.col("is_invalid") == 1).select("post_id").distinct()


def audit_posts(posts: DataFrame, snapshots: DataFrame, calls: DataFrame,
                threshold: float = INVALID_THRESHOLD) -> DataFrame:
    """Audit each listed post's employer link.

    ``response_code`` comes from the latest fetch of exactly the footnote URL,
    ``prob_soft_404`` from the latest successful model score of that URL.
    Both lookups are left joins on one-row-per-URL tables.
    """
    p = blank_links_to_null(posts).select("post_id", "footnote")
    codes = snapshots.select(F.col("url").alias("_u1"), F.col("status_code").alias("response_code"))
    scores = latest_scores(calls).select(F.col("url").alias("_u2"), "prob_soft_404")
    return flag_invalid(
        p.join(codes, F.col("footnote") == F.col("_u1"), "left")
        .join(scores, F.col("footnote") == F.col("_u2"), "left")
        .select("post_id", "footnote", "response_code", "prob_soft_404"), threshold)


def retirement_outcomes(invalid_posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Outcome of setting each invalid post private, from the update log.

    The latest update per post (by sent_at, update_id) decides: 200 is OK,
    anything else FAIL with the first 200 characters of the body; a post
    without updates is PENDING.
    """
    last = (updates.groupBy("post_id")
            .agg(F.max_by(F.struct("http_status", "body"), F.struct("sent_at", "update_id"))
                 .alias("_u")))
    joined = invalid_posts.select("post_id").distinct().join(last, "post_id", "left")
    status = F.col("_u.http_status")
    outcome = (F.when(F.col("_u").isNull(), F.lit("PENDING"))
               .when(F.coalesce(status == 200, F.lit(False)), F.lit("OK"))
               .otherwise(F.lit("FAIL")))
    detail = F.when(outcome == "FAIL", F.substring(F.col("_u.body"), 1, DETAIL_CHARS))
    return joined.select("post_id", outcome.alias("outcome"), status.alias("http_status"),
                         detail.alias("detail"))
