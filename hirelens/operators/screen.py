"""Screening adverts against their employer pages.

An advert qualifies when its employer page answered below 400 and the page's
visible text names a qualifications section. Pages are screened once per URL,
on the narrow snapshot table, before anything is joined back to adverts, so
the HTML is never carried through a join it does not need.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import visible_text

# Screening phrases, in the order the first match is reported.
KEYWORDS = [
    "what you'll need",
    "qualifications",
    "what you'll bring",
    "experience and attributes",
    "basic qualifications",
    "years of",
    "what you have",
]


def with_direct_link(postings: DataFrame) -> DataFrame:
    """Rows with a non-null ``job_url_direct``; empty strings pass."""
    return postings.where(F.col("job_url_direct").isNotNull())


def extract_text(fetches: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the lower-cased visible text of ``html_col``."""
    return fetches.withColumn("text", visible_text(F.col(html_col)))


def first_keyword(text: Column, keywords: list[str] = KEYWORDS) -> Column:
    """The first keyword of the list contained in ``text``, else null."""
    expr = F.lit(None).cast("string")
    for kw in reversed(keywords):
        expr = F.when(text.contains(kw), F.lit(kw)).otherwise(expr)
    return expr


def readable(status: Column, html: Column) -> Column:
    """A fetch whose body can be screened: status known, below 400, HTML present."""
    return status.isNotNull() & (status < 400) & html.isNotNull()


def flag_keywords(snapshots: DataFrame, keywords: list[str] = KEYWORDS) -> DataFrame:
    """Per snapshot URL: ``qualifications`` (1/0, never null) and ``matched``."""
    text = F.when(readable(F.col("status_code"), F.col("html")), visible_text(F.col("html")))
    return (
        snapshots.select("url", text.alias("text"))
        .select("url", first_keyword(F.col("text"), keywords).alias("matched"))
        .select("url", F.when(F.col("matched").isNotNull(), 1).otherwise(0)
                .cast("int").alias("qualifications"), "matched")
    )


def attach_pages(adverts: DataFrame, snapshots: DataFrame, url_col: str = "job_url_direct") -> DataFrame:
    """Give each advert its page's ``fetch_id, status_code, html, error``.

    A left join on the exact URL text against a table with one row per URL, so
    every advert stays exactly once; a null or unmatched link gets nulls. A URL
    shared by many adverts is a skewed join key, which adaptive execution splits.
    """
    pages = snapshots.select(F.col("url").alias("_url"), "fetch_id", "status_code", "html", "error")
    return (adverts.join(pages, F.col(url_col) == F.col("_url"), "left").drop("_url"))


def linked_fetches(fetches: DataFrame, adverts: DataFrame, url_col: str = "job_url_direct") -> DataFrame:
    """The part of the fetch log whose URL some advert links to, so that no other page is reduced or screened."""
    links = adverts.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    return fetches.join(links, "url", "left_semi")


def keep_qualified(adverts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Adverts whose page passes the screen, with that page as ``original_html``.

    The screen runs once per URL on the snapshot table, and only qualified
    URLs carry their HTML into the join with adverts.
    """
    any_keyword = "|".join(re.escape(k) for k in KEYWORDS)
    qualifies = readable(F.col("status_code"), F.col("html")) & visible_text(F.col("html")).rlike(any_keyword)
    pages = (snapshots.where(qualifies)
             .select(F.col("url").alias("_url"), F.col("html").alias("original_html")))
    return (
        adverts.where(F.col("job_url_direct").isNotNull())
        .join(pages, F.col("job_url_direct") == F.col("_url"), "inner")
        .drop("_url")
        .withColumn("qualifications", F.lit(1).cast("int"))
    )


def count_qualified(adverts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row: ``qualified`` adverts and adverts ``with_link``; 0 on empty input."""
    flags = flag_keywords(snapshots).select(F.col("url").alias("_url"), "qualifications")
    return (
        adverts.select("job_url_direct")
        .join(flags, F.col("job_url_direct") == F.col("_url"), "left")
        .agg(F.coalesce(F.sum("qualifications"), F.lit(0)).cast("bigint").alias("qualified"),
             F.count("job_url_direct").alias("with_link"))
    )


def screen_failures(adverts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Adverts with a link that did not qualify, and why.

    ``no_snapshot`` (never fetched), ``failed`` (no status), ``http_error``
    (400 or more), ``empty`` (no body) or ``no_keyword``.
    """
    flags = flag_keywords(snapshots).select(F.col("url").alias("_furl"), "qualifications")
    attached = attach_pages(adverts.where(F.col("job_url_direct").isNotNull())
                            .select("id", "job_url_direct"), snapshots)
    reason = (
        F.when(F.col("fetch_id").isNull(), "no_snapshot")
        .when(F.col("status_code").isNull(), "failed")
        .when(F.col("status_code") >= 400, "http_error")
        .when(F.col("html").isNull() | (F.col("html") == ""), "empty")
        .otherwise("no_keyword")
    )
    return (
        attached.join(flags, F.col("job_url_direct") == F.col("_furl"), "left")
        .where(F.coalesce(F.col("qualifications"), F.lit(0)) == 0)
        .select("id", "job_url_direct", "status_code", "error", reason.alias("reason"))
    )


def keyword_hit_breakdown(snapshots: DataFrame, keywords: list[str] = KEYWORDS) -> DataFrame:
    """Per keyword: readable pages containing it, and pages where it hits first.

    One pass over the pages computes all counts as sums; ``stack`` then turns
    the single result row into one row per keyword, zeros included.
    """
    text = visible_text(F.col("html"))
    pages = snapshots.where(readable(F.col("status_code"), F.col("html"))) \
        .select(text.alias("text")).select("text", first_keyword(F.col("text"), keywords).alias("first"))
    sums = []
    for i, kw in enumerate(keywords):
        sums.append(F.sum(F.col("text").contains(kw).cast("long")).alias(f"p{i}"))
        sums.append(F.sum((F.col("first") == kw).cast("long")).alias(f"f{i}"))
    agg = pages.agg(*sums)
    args = ", ".join(f"'{kw.replace(chr(39), chr(92) + chr(39))}', coalesce(p{i}, 0L), coalesce(f{i}, 0L)"
                     for i, kw in enumerate(keywords))
    return agg.selectExpr(f"stack({len(keywords)}, {args}) as (keyword, pages, first_hits)")
