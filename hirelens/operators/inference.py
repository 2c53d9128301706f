"""Batch calls to a hosted chat model through a caller-supplied client.

Prompts are built with native expressions; only the call itself runs in
Python, one client per partition, with a bounded retry. A failed call gives a
null reply and an ``error`` instead of failing the job. Calls are made once per
distinct input, and the caller should write the results before reusing them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.text import strip_ws
from hirelens.session import ship_package
from hirelens.operators.audit import score_of
from hirelens.operators.enrich import DEFAULT_REPLACEMENT
from hirelens.sources.fetch import stable_id

# A client factory returns ``chat(system, user) -> reply``; it is called once per partition.
ClientFactory = Callable[[], Callable[[str, str], str]]

CALL_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()), T.StructField("task", T.StringType()),
    T.StructField("subject", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("called_at", T.TimestampType()), T.StructField("latency_ms", T.IntegerType()),
    T.StructField("reply", T.StringType()), T.StructField("error", T.StringType())])

SOFT_404_SYSTEM = (
    "You review the HTML of a web page that once showed a job advert. Decide how likely it "
    "is that the page now says the job is gone: a 'not found' page, a 'position filled' or "
    "'no longer available' notice, or a redirect to a generic careers or home page. Answer "
    "with one number between 0 and 1 and nothing else.")

REWRITE_SYSTEM = (
    "You edit job adverts for publication. Return only an HTML fragment for use inside a "
    "page body: an <h2> header 'job title - location' (the location without the country), "
    "headings as <h3>, lists as <ul><li>, other text as <p>. Correct spelling and grammar "
    "without adding or removing any facts, requirements or benefits. Refer to the employer "
    f"only as '{DEFAULT_REPLACEMENT}', capitalised at the start of a sentence. Directly after "
    "the list of qualifications, insert this block unchanged:\n")


def _call_partitions(make_client: ClientFactory, task: str, model: str, retries: int,
                     backoff: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chat = make_client()
        for batch in batches:
            rows = []
            for subject, system, user in zip(batch["subject"], batch["system"], batch["user"]):
                called_at = datetime.now(timezone.utc)
                started = time.monotonic()
                reply = error = None
                for attempt in range(retries + 1):
                    try:
                        reply, error = chat(system, user), None
                        break
                    except Exception as exc:  # recorded; the row keeps a null reply
                        error = f"{type(exc).__name__}: {exc}"
                        if attempt < retries:
                            time.sleep(backoff * (2 ** attempt))
                rows.append({
                    "call_id": stable_id(task, subject, called_at.isoformat()), "task": task,
                    "subject": subject, "model": model, "called_at": pd.Timestamp(called_at),
                    "latency_ms": int((time.monotonic() - started) * 1000),
                    "reply": reply, "error": error})
            out = pd.DataFrame(rows, columns=[f.name for f in CALL_SCHEMA.fields])
            out["latency_ms"] = out["latency_ms"].astype("Int32")
            yield out
    return run


def call_model(prompts: DataFrame, make_client: ClientFactory, task: str, model: str,
               retries: int = 2, backoff: float = 1.0, partitions: int | None = None) -> DataFrame:
    """Send ``subject, system, user`` prompts; rows shaped like the model-call log."""
    ship_package(prompts.sparkSession)
    if partitions:
        prompts = prompts.repartition(partitions, "subject")
    return prompts.mapInPandas(_call_partitions(make_client, task, model, retries, backoff),
                               CALL_SCHEMA)


def soft_404_prompts(pages: DataFrame) -> DataFrame:
    """A prompt for each distinct page (``url, html``) that has HTML."""
    distinct = pages.where(F.col("html").isNotNull()).dropDuplicates(["url"])
    return distinct.select(F.col("url").alias("subject"), F.lit(SOFT_404_SYSTEM).alias("system"),
                           F.concat(F.lit("Page HTML:\n"), F.col("html")).alias("user"))


def score_soft_404(pages: DataFrame, make_client: ClientFactory, model: str,
                   retries: int = 2, partitions: int | None = None) -> DataFrame:
    """Score each distinct page (``url, html``) for looking like a soft 404.

    Pages without HTML are not sent and get a null score. Returns the call
    columns plus ``prob_soft_404`` parsed from the reply.
    """
    calls = call_model(soft_404_prompts(pages), make_client, "soft_404", model, retries, partitions=partitions)
    unsent = (pages.groupBy("url").agg(F.count("html").alias("_n")).where("_n = 0")
              .select(F.col("url").alias("subject"), F.lit("soft_404").alias("task"), F.lit(model).alias("model")))
    return (calls.unionByName(unsent, allowMissingColumns=True)
            .withColumn("prob_soft_404", score_of(F.col("reply"))))


def rewrite_prompt() -> Column:
    """User prompt for one advert: title, location and the raw description."""
    return F.concat(F.lit("Job title: "), F.coalesce(F.col("title"), F.lit("")),
                    F.lit("\nLocation: "), F.coalesce(F.col("location"), F.lit("")),
                    F.lit("\nDescription:\n"), F.coalesce(F.col("description"), F.lit("")))


def rewrite_prompts(adverts: DataFrame, treatments: DataFrame) -> DataFrame:
    """A prompt for each distinct advert, with the treatment block that the model must place."""
    from hirelens.operators.enrich import treatment_block
    return adverts.dropDuplicates(["id"]).select(
        F.col("id").alias("subject"), F.concat(F.lit(REWRITE_SYSTEM), treatment_block(treatments)).alias("system"),
        rewrite_prompt().alias("user"))


def check_rewrites(adverts: DataFrame, replies: DataFrame, element_ids: list[str]) -> DataFrame:
    """``adverts`` with the model's ``body`` and the ``reason`` why it cannot be used, null if it can.

    Surrounding whitespace and a code fence are removed. A usable body has each element once and does not name the company,
    whatever the case. Reasons: no_answer, failed, elements, names_company.
    """
    text = strip_ws(F.col("reply"))
    inner = F.regexp_replace(F.regexp_replace(text, r"^```[^\n]*(\n|\z)", ""), r"```\z", "")
    body = F.when(text.startswith("```"), strip_ws(inner)).otherwise(text)
    answered = (adverts.join(replies.select(F.col("subject").alias("id"), "reply", F.col("error").alias("reply_error"),
                                            F.lit(True).alias("answered")), "id", "left").withColumn("body", body))

    def times(element_id: str) -> Column:
        mark = f'id="{element_id}"'
        return (F.length("body") - F.length(F.replace("body", F.lit(mark), F.lit("")))) / len(mark)

    complete = reduce(lambda a, b: a & b, [times(e) == 1 for e in element_ids])
    named = (F.col("company") != "") & F.lower("body").contains(F.lower("company"))
    return (answered.withColumn("reason", F.when(F.col("answered").isNull(), "no_answer")
                                .when(F.col("reply_error").isNotNull() | F.col("body").isNull(), "failed")
                                .when(~complete, "elements").when(named, "names_company"))
            .drop("answered"))


def rewrite_descriptions(adverts: DataFrame, treatments: DataFrame, make_client: ClientFactory,
                         model: str, retries: int = 2, partitions: int | None = None) -> DataFrame:
    """Have the model rewrite each advert; ``job_html`` is its first reply.

    The treatment block the model must place is rendered from ``treatments``.
    Returns the call columns plus ``id`` and ``job_html``.
    """
    calls = call_model(rewrite_prompts(adverts, treatments), make_client, "rewrite", model, retries, partitions=partitions)
    return calls.withColumn("id", F.col("subject")).withColumn("job_html", F.col("reply"))
