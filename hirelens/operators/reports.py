"""Operational reports over adverts, fetches, model calls and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.urls import url_host
from hirelens.operators.audit import SOFT_404_TASK, latest_scores, score_of

TOP_COMPANIES = 20
PERCENTILE_ACCURACY = 10_000
REWRITE_TASK = "rewrite"
TREATMENT_IDS = list(range(5))


def top_companies(adverts: DataFrame, n: int = TOP_COMPANIES) -> DataFrame:
    """The ``n`` companies with the most current adverts, ties by name.

    ``share`` divides by all current adverts, those without a company
    included. Ordering plus a limit plans as a top-k, not a global sort.
    """
    total = adverts.select(F.count("*")).scalar()
    counts = (adverts.where(F.col("company").isNotNull())
              .groupBy("company").agg(F.count("*").alias("adverts"))
              .orderBy(F.col("adverts").desc(), F.col("company")).limit(n))
    ranked = counts.withColumn(
        "rank", F.row_number().over(
            Window.orderBy(F.col("adverts").desc(), F.col("company"))).cast("int"))
    return ranked.select("rank", "company", "adverts", (F.col("adverts") / total).alias("share"))


def cross_board_duplicates(adverts: DataFrame) -> DataFrame:
    """Groups of (employer page, title, company) listed on two or more boards."""
    a = adverts.where((F.col("job_url_direct") != "") & F.col("title").isNotNull()
                      & F.col("company").isNotNull())
    return (a.groupBy("job_url_direct", "title", "company")
            .agg(F.array_sort(F.collect_set("site")).alias("sites"),
                 F.array_sort(F.collect_set("id")).alias("ids"),
                 F.count_distinct("id").alias("adverts"))
            .where(F.size("sites") >= 2))


def link_health_by_host(snapshots: DataFrame, calls: DataFrame) -> DataFrame:
    """Per hiring host: snapshot counts by health class and the share dead."""
    scores = latest_scores(calls).select(F.col("url").alias("_u"), "prob_soft_404")
    s = snapshots.join(scores, F.col("url") == F.col("_u"), "left")
    code = F.col("status_code")
    return (s.groupBy(url_host(F.col("url")).alias("host"))
            .agg(F.count("*").alias("urls"),
                 F.count_if(code == 200).alias("ok"),
                 F.count_if(code.isin(404, 410)).alias("gone"),
                 F.count_if((code >= 400) & ~code.isin(404, 410)).alias("other_error"),
                 F.count_if(code.isNull()).alias("failed"),
                 F.count_if((code == 200) & (F.col("prob_soft_404") > 0.5)).alias("soft_404"))
            .withColumn("share_dead",
                        (F.col("gone") + F.col("failed") + F.col("soft_404")) / F.col("urls")))


def fetch_outcome(status, error):
    """The error text for a failed request, else the status class such as '4xx'."""
    return F.when(status.isNull(), error).otherwise(
        F.concat(F.floor(status / 100).cast("string"), F.lit("xx")))


def fetch_error_summary(fetches: DataFrame) -> DataFrame:
    """Fetch outcomes per hiring host and outcome class."""
    f = fetches.dropDuplicates(["fetch_id"])
    return (f.groupBy(url_host(F.col("url")).alias("host"),
                      fetch_outcome(F.col("status_code"), F.col("error")).alias("outcome"))
            .agg(F.count("*").alias("fetches"), F.count_distinct("url").alias("urls"),
                 F.avg("elapsed_ms").alias("mean_ms"), F.max("fetched_at").alias("last_at")))


def page_size_percentiles(snapshots: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 95th percentile of page length per host (approximate), exact max."""
    s = snapshots.where(F.col("html").isNotNull()).select(
        url_host(F.col("url")).alias("host"), F.length("html").cast("bigint").alias("chars"))
    return (s.groupBy("host")
            .agg(F.count("*").alias("pages"),
                 F.percentile_approx("chars", [0.5, 0.95], accuracy).alias("_p"),
                 F.max("chars").alias("max_chars"))
            .select("host", "pages", F.col("_p")[0].cast("bigint").alias("p50_chars"),
                    F.col("_p")[1].cast("bigint").alias("p95_chars"), "max_chars"))


def model_call_stats(calls: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Usage, failures, unusable replies and latency percentiles per task and model."""
    unusable = ((F.col("task") == SOFT_404_TASK) & F.col("error").isNull()
                & score_of(F.col("reply")).isNull())
    return (calls.groupBy("task", "model")
            .agg(F.count("*").alias("calls"),
                 F.count("error").alias("errors"),
                 F.count_if(unusable).alias("unusable"),
                 F.count_distinct("subject").alias("subjects"),
                 F.percentile_approx("latency_ms", [0.5, 0.95], accuracy).alias("_p"))
            .select("task", "model", "calls", "errors", "unusable", "subjects",
                    F.col("_p")[0].cast("double").alias("p50_ms"),
                    F.col("_p")[1].cast("double").alias("p95_ms")))


def rewrite_treatment_check(calls: DataFrame) -> DataFrame:
    """Whether each advert's latest model rewrite holds all five treatment elements."""
    ok = calls.where((F.col("task") == REWRITE_TASK) & F.col("error").isNull())
    latest = (ok.groupBy("subject")
              .agg(F.max_by(F.struct("call_id", "reply"), F.struct("called_at", "call_id"))
                   .alias("_c"))
              .select("subject", F.col("_c.call_id").alias("call_id"),
                      F.coalesce(F.col("_c.reply"), F.lit("")).alias("_reply")))
    ids = F.array(*[F.lit(i) for i in TREATMENT_IDS])

    def has(n):
        return F.col("_reply").contains(F.concat(F.lit('id="treat'), n.cast("string"), F.lit('"')))

    return (latest
            .withColumn("present", F.filter(ids, has))
            .withColumn("missing", F.filter(ids, lambda n: ~has(n)))
            .withColumn("fenced", F.col("_reply").rlike(r"^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*```"))
            .withColumn("ok", (F.size("missing") == 0) & ~F.col("fenced"))
            .select("subject", "call_id", "present", "missing", "fenced", "ok"))


def repeated_footnotes(posts: DataFrame) -> DataFrame:
    """Employer links carried by two or more distinct posts."""
    p = posts.where(F.col("footnote").isNotNull())
    return (p.groupBy("footnote")
            .agg(F.count_distinct("post_id").alias("posts"),
                 F.array_sort(F.collect_set("post_id")).alias("post_ids"))
            .where(F.col("posts") >= 2))


def draft_receipt_ledger(receipts: DataFrame) -> DataFrame:
    """One status per advert from draft-creation receipts; flags double posts."""
    created = F.col("http_status") == 201
    return (receipts.groupBy("posting_id")
            .agg(F.count("*").alias("attempts"),
                 F.count_if(created).alias("created"),
                 F.array_sort(F.collect_set(F.when(created, F.col("post_id")))).alias("post_ids"),
                 F.max_by("http_status", F.struct("sent_at", "receipt_id")).alias("last_status"),
                 F.min(F.when(created, F.col("sent_at"))).alias("first_created_at"))
            .withColumn("duplicate", F.col("created") > 1))
