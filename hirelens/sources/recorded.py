"""Recorded answers in place of the web and the hosted model, to replay a run.

Jobs that call out take a function from requests to log rows. ``web`` and ``model`` make one that sends the
requests; ``recorded_pages`` and ``recorded_replies`` make one that looks them up in tables.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.timeutil import utc_ts
from hirelens.operators.inference import ClientFactory, call_model
from hirelens.schemas import PAGE_FETCHES
from hirelens.sources.fetch import TransportFactory, fetch_pages

#: From distinct ``url`` to one row each, shaped like the fetch log.
Fetch = Callable[[DataFrame], DataFrame]
#: From prompts (``subject, system, user``) to one row each with ``subject, reply, error``.
Ask = Callable[[DataFrame], DataFrame]


def web(make_transport: TransportFactory, **options) -> Fetch:
    """Requests sent through a transport; see ``fetch_pages`` for the options."""
    return lambda urls: fetch_pages(urls, make_transport, "url", **options)


def model(make_client: ClientFactory, task: str, name: str, **options) -> Ask:
    """Prompts sent to a hosted model; see ``call_model`` for the options."""
    return lambda prompts: call_model(prompts, make_client, task, name, **options).select("subject", "reply", "error")


def recorded_pages(responses: DataFrame, run_ts: datetime) -> Fetch:
    """Answers from a table with one row per ``url``; a URL without a row is a failed request."""
    def fetch(urls: DataFrame) -> DataFrame:
        known = responses.select("url", "status_code", "html", "error", F.lit(True).alias("known"))
        answers = (urls.select("url").join(known, "url", "left")
                   .withColumn("error", F.when(F.col("known"), F.col("error")).otherwise("no recorded answer"))
                   .withColumn("fetched_at", utc_ts(run_ts))
                   .withColumn("fetch_id", F.shiftrightunsigned(F.xxhash64("url", "fetched_at"), 1)))
        return answers.select(*[(F.col(f.name) if f.name in answers.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                for f in PAGE_FETCHES])
    return fetch


def recorded_replies(replies: DataFrame, task: str) -> Ask:
    """Replies from a table; of several to one subject, that with the smallest ``reply_id`` counts."""
    def ask(prompts: DataFrame) -> DataFrame:
        first = (replies.where(F.col("task") == task).groupBy("subject")
                 .agg(F.min_by(F.struct("reply", "error"), "reply_id").alias("r")).select("subject", "r.*"))
        return prompts.select("subject").join(first, "subject")
    return ask
