"""Reports over page-view beacons: timing, hot addresses, pages and sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.timeutil import MICROS_PER_HOUR, utc_date
from hirelens.functions.urls import canonical_page, url_host
from hirelens.operators.experiment import DEFAULT_SEED, dedupe_views, sticky_arms
from hirelens.sources.posts import listed_posts

HOT_SHARE = 0.01
VISITOR_RSD = 0.01


def late_view_report(views: DataFrame) -> DataFrame:
    """Per UTC day of ``ts``: views, late arrivals, clocks ahead, largest delay."""
    v = dedupe_views(views)
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    return (v.groupBy(utc_date(F.col("ts")).alias("day"))
            .agg(F.count("*").alias("views"),
                 F.count_if(delay > MICROS_PER_HOUR).alias("late"),
                 F.count_if(F.col("ts") > F.col("received_at")).alias("ahead"),
                 (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_s")))


def hot_visitor_report(views: DataFrame, min_share: float = HOT_SHARE) -> DataFrame:
    """Addresses holding more than ``min_share`` of all views."""
    v = dedupe_views(views)
    total = v.select(F.count("*")).scalar()
    bot = F.coalesce(F.lower(F.col("user_agent")).contains("bot"), F.lit(False))
    return (v.groupBy("visitor_ip")
            .agg(F.count("*").alias("views"),
                 F.count_distinct("page_url").alias("pages"),
                 F.count_if(bot).alias("bot_views"))
            .where(F.col("views") > total * F.lit(min_share))
            .select("visitor_ip", "views", (F.col("views") / total).alias("share"),
                    "pages", "bot_views"))


def views_by_post_and_arm(views: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Views, visitors and first/last view time per canonical page and sticky arm."""
    s = sticky_arms(views, seed).withColumn("page", canonical_page(F.col("page_url")))
    return (s.groupBy("page", "treatment_group")
            .agg(F.count("*").alias("views"),
                 F.count_distinct("visitor_ip").alias("visitors"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def referrer_source(referrer) -> F.Column:
    """'unknown' for no referrer, 'direct' for an empty one, else its host."""
    return (F.when(referrer.isNull(), F.lit("unknown"))
            .when(referrer == "", F.lit("direct"))
            .otherwise(F.coalesce(url_host(referrer), F.lit(""))))


def referrer_board_breakdown(views: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Views and visitors per referring source and sticky arm."""
    s = sticky_arms(views, seed).withColumn("source", referrer_source(F.col("referrer")))
    return (s.groupBy("source", "treatment_group")
            .agg(F.count("*").alias("views"), F.count_distinct("visitor_ip").alias("visitors")))


def approx_distinct_visitors_per_post(views: DataFrame, rsd: float = VISITOR_RSD) -> DataFrame:
    """Exact views and HyperLogLog visitor estimates per canonical page.

    A page's sketch grows with its visitors up to a fixed size, so many pages with
    few visitors need little memory, and one with millions no more than its sketch.
    """
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    # Sketches leave out empty text, so each address gets a letter in front.
    visitors = F.hll_sketch_agg(F.concat(F.lit("v"), F.col("visitor_ip")), size)
    return (dedupe_views(views).select(canonical_page(F.col("page_url")).alias("page"), "visitor_ip")
            .groupBy("page")
            .agg(F.count("*").alias("views"), F.hll_sketch_estimate(visitors).alias("visitors_est")))


def orphan_views(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Viewed canonical pages that match no post link in any listing."""
    known = (listed_posts(pages).select(canonical_page(F.col("link")).alias("page"))
             .where(F.col("page").isNotNull()).distinct())
    v = dedupe_views(views).withColumn("page", canonical_page(F.col("page_url")))
    return (v.join(known, "page", "left_anti")
            .groupBy("page")
            .agg(F.count("*").alias("views"), F.count_distinct("visitor_ip").alias("visitors")))
