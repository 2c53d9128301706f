"""Post listings landed from the publishing site's REST API.

Each landed request holds one page of up to ``per_page`` posts as a JSON
array. Bodies are parsed once into Spark's variant type; error objects, cut-off
bodies and failed requests are kept aside with a reason instead of failing the
read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.jsontext import allow_repeated_keys, json_value, kind_of
from hirelens.functions.timeutil import utc_date

POST_COLUMNS = ["post_id", "status", "link", "title", "footnote", "posted_at"]


def _parsed(pages: DataFrame) -> DataFrame:
    """``pages`` with the parsed ``value`` of their body and the ``reason`` why it yields no posts, if any."""
    allow_repeated_keys(pages.sparkSession)
    answered = F.coalesce(F.col("http_status") == 200, F.lit(False))
    return (pages.withColumn("value", F.when(answered, json_value(F.col("body"))))
            .withColumn("reason", F.when(~answered, "http_status").when(F.col("value").isNull(), "not_json")
                        .when(~kind_of(F.col("value")).startswith("ARRAY"), "not_array")))


def listing_quarantine(pages: DataFrame) -> DataFrame:
    """Listing responses that are not a usable JSON array, with the reason.

    A body with text after its JSON value does not parse; one that repeats a key does.
    """
    return (_parsed(pages).where(F.col("reason").isNotNull())
            .select("request_id", "status_param", "page", "http_status", "reason"))


def listed_posts(pages: DataFrame) -> DataFrame:
    """Every post object of every usable listing response, one row per element.

    Adds ``listed_on`` (UTC date of the request) to the request columns. The
    post's ``date`` is local text without an offset and is read as UTC.
    """
    usable = _parsed(pages).where(F.col("reason").isNull())
    elements = F.try_variant_get("value", "$", "array<variant>")
    exploded = usable.select("request_id", "requested_at", "status_param", "page",
                             utc_date(F.col("requested_at")).alias("listed_on"),
                             F.explode(elements).alias("_e"))
    e = F.col("_e")
    return (exploded.select(
        "request_id", "requested_at", "status_param", "page", "listed_on",
        F.try_variant_get(e, "$.id", "bigint").alias("post_id"),
        F.try_variant_get(e, "$.status", "string").alias("status"),
        F.try_variant_get(e, "$.link", "string").alias("link"),
        F.try_variant_get(e, "$.title.rendered", "string").alias("title"),
        F.try_variant_get(e, "$.meta.footnotes", "string").alias("footnote"),
        F.try_to_timestamp(F.concat(F.try_variant_get(e, "$.date", "string"), F.lit("+00:00")),
                           F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")).alias("posted_at"))
        .where(F.col("post_id").isNotNull()))


def latest_listing_date(pages: DataFrame, status: str) -> Column:
    """Scalar: the latest UTC request date among listings for ``status``."""
    return (pages.where(F.col("status_param") == status)
            .select(F.max(utc_date(F.col("requested_at")))).scalar())


def read_site_posts(pages: DataFrame, status: str = "publish",
                    listing_date: dt.date | None = None) -> DataFrame:
    """One row per post listed for ``status`` on one listing date.

    The date defaults to the latest one requested for that status. All pages
    of that listing are read; a post repeated across neighbouring pages appears
    once, taken from its latest response.
    """
    day = F.lit(listing_date) if listing_date is not None else latest_listing_date(pages, status)
    posts = listed_posts(pages.where(F.col("status_param") == status)) \
        .where(F.col("listed_on") == day)
    payload = [c for c in POST_COLUMNS if c != "post_id"]
    return (posts.groupBy("post_id")
            .agg(F.max_by(F.struct(*payload), F.struct("requested_at", "request_id", "page"))
                 .alias("_p"))
            .select("post_id", *[F.col(f"_p.{c}").alias(c) for c in payload]))


def blank_links_to_null(posts: DataFrame, col: str = "footnote") -> DataFrame:
    """Turn an exactly empty footnote into null; no trimming."""
    return posts.withColumn(col, F.nullif(F.col(col), F.lit("")))
