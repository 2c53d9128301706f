"""Status history of site posts from repeated listings (type-2 history).

Each listing run observes a post with a status on a date. Consecutive
observations with the same status merge into one stretch; a change closes the
stretch and opens the next. Windows are per post, whose observations number
one per listing date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.schemas import STATUS_HISTORY, STATUS_OBSERVATIONS
from hirelens.sinks.batches import read_batch, read_batches, write_batch
from hirelens.functions.urls import canonical_page
from hirelens.sources.posts import listed_posts

HISTORY_COLUMNS = ["post_id", "status", "valid_from", "last_seen", "valid_to"]


def status_observations(pages: DataFrame) -> DataFrame:
    """One (post_id, day, status) per post and listing date; the later request wins."""
    posts = listed_posts(pages)
    return (posts.groupBy("post_id", F.col("listed_on").alias("day"))
            .agg(F.max_by("status", F.struct("requested_at", "request_id")).alias("status")))


def stretches(observations: DataFrame) -> DataFrame:
    """Merge consecutive same-status observations per post into stretches."""
    w = Window.partitionBy("post_id").orderBy("day")
    changed = ~F.lag("status").over(w).eqNullSafe(F.col("status"))
    runs = (observations
            .withColumn("_new", F.when(F.lag("day").over(w).isNull() | changed, 1).otherwise(0))
            .withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    merged = (runs.groupBy("post_id", "_run")
              .agg(F.first("status").alias("status"), F.min("day").alias("valid_from"),
                   F.max("day").alias("last_seen")))
    nxt = Window.partitionBy("post_id").orderBy("valid_from")
    return (merged.withColumn("valid_to", F.lead("valid_from").over(nxt))
            .select(*HISTORY_COLUMNS))


def post_status_history(pages: DataFrame) -> DataFrame:
    """Stretches of unchanged status per post over all listings."""
    return stretches(status_observations(pages))


def _latest_observations(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("post_id", "day")
            .agg(F.max_by("status", F.struct("requested_at", "request_id")).alias("status")))


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The history stored under ``root``: the latest version of each row that is not removed."""
    payload = [f.name for f in STATUS_HISTORY if f.name not in ("post_id", "valid_from", "version")]
    return (read_batches(spark, f"{root}/stretches", STATUS_HISTORY).groupBy("post_id", "valid_from")
            .agg(F.max_by(F.struct(*payload), "version").alias("r")).where("NOT r.removed")
            .select("post_id", "r.status", "valid_from", "r.last_seen", "r.valid_to"))


def merge_history(spark: SparkSession, root: str, pages: DataFrame) -> DataFrame:
    """Merge listings into the history stored under ``root`` and return it.

    Listings may come in any order, and a late one may split or join closed stretches. Its observations are added to a
    log, and only posts they say something new about are looked at again. Rows are never rewritten: those that changed
    are appended with a new version, all others stay as they are.
    """
    seen = (listed_posts(pages).select("post_id", F.col("listed_on").alias("day"), "status", "requested_at", "request_id")
            .groupBy("post_id", "day").agg(F.max_by(F.struct("status", "requested_at", "request_id"),
                                                    F.struct("requested_at", "request_id")).alias("o"))
            .select("post_id", "day", "o.*"))
    known = read_batches(spark, f"{root}/observations", STATUS_OBSERVATIONS)
    fresh = read_batch(spark, write_batch(seen.join(known, STATUS_OBSERVATIONS.fieldNames(), "left_anti"), f"{root}/observations"))
    touched = fresh.select("post_id").distinct()
    stored = read_batches(spark, f"{root}/stretches", STATUS_HISTORY)
    version = (stored.agg(F.max("version")).first()[0] or 0) + 1
    old = read_history(spark, root).join(touched, "post_id", "left_semi")
    new = stretches(_latest_observations(known.join(touched, "post_id", "left_semi").unionByName(fresh)))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in HISTORY_COLUMNS]
    changed = new.alias("a").join(old.alias("b"), same, "left_anti").withColumn("removed", F.lit(False))
    gone = old.join(new, ["post_id", "valid_from"], "left_anti").withColumn("removed", F.lit(True))
    write_batch(changed.unionByName(gone).withColumn("version", F.lit(version).cast("long")), f"{root}/stretches")
    return read_history(spark, root)


def post_lifetimes(history: DataFrame) -> DataFrame:
    """Per post with a 'publish' stretch: when it went live and when it turned private."""
    pub = (history.where(F.col("status") == "publish")
           .groupBy("post_id").agg(F.min("valid_from").alias("published_from")))
    priv = (history.where(F.col("status") == "private")
            .select("post_id", F.col("valid_from").alias("_pf")))
    after = (pub.join(priv, "post_id", "left")
             .where(F.col("_pf").isNull() | (F.col("_pf") > F.col("published_from")))
             .groupBy("post_id", "published_from").agg(F.min("_pf").alias("private_from")))
    return (pub.join(after.drop("published_from"), "post_id", "left")
            .select("post_id", "published_from", "private_from",
                    F.datediff("private_from", "published_from").alias("days_live")))


def post_funnel(receipts: DataFrame, adverts: DataFrame, pages: DataFrame, views: DataFrame, clicks: DataFrame) -> DataFrame:
    """Each created post from its advert through publication, views and apply clicks to retirement.

    ``adverts`` has ``id, site``. Views and clicks are counted per canonical page before they meet the posts; posts that share a page each get
    its full counts, and zeros stand for none.
    """
    created = (receipts.where((F.col("http_status") == 201) & F.col("post_id").isNotNull()).groupBy("post_id")
               .agg(F.min_by(F.struct("posting_id", "sent_at"), F.struct("sent_at", "receipt_id")).alias("r"))
               .select("post_id", "r.posting_id", F.col("r.sent_at").alias("created_at")))
    links = (listed_posts(pages).groupBy("post_id").agg(F.max_by(F.struct("link"), F.struct("requested_at", "request_id")).alias("l"))
             .select("post_id", canonical_page(F.col("l.link")).alias("page")))
    lifetimes = post_lifetimes(post_status_history(pages)).select("post_id", "published_from", "private_from")

    def per_page(beacons: DataFrame) -> DataFrame:
        return beacons.withColumn("page", canonical_page(F.col("page_url"))).groupBy("page")

    viewed = per_page(views).agg(F.count_distinct("view_id").alias("views"), F.count_distinct("visitor_ip").alias("visitors"))
    clicked = per_page(clicks).agg(F.count_distinct("click_id").alias("clicks"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "visitors", "clicks")]
    return (created.join(adverts.select(F.col("id").alias("posting_id"), "site"), "posting_id", "left")
            .join(lifetimes, "post_id", "left").join(links, "post_id", "left")
            .join(viewed, "page", "left").join(clicked, "page", "left")
            .select("post_id", "posting_id", "site", "created_at", "published_from", "private_from", "page", *counts))
