"""Creating draft posts and retiring expired posts on the publishing site.

Both send requests through a caller-supplied transport and return one row per
response, shaped like the receipt and update logs, so reruns can skip what
already succeeded. Draft creation sends the advert id as an idempotency key,
which a site can use to drop a repeat caused by a task retry; speculation
should stay off for these stages.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import shared_root, ship_package
from hirelens.schemas import DRAFT_RECEIPTS, STATUS_UPDATES
from hirelens.sinks.batches import read_batches, write_batch
from hirelens.sources.fetch import stable_id

# ``post(path, payload_json, idempotency_key) -> (http_status, body)``; one per partition.
SiteFactory = Callable[[], Callable[[str, str, str], tuple[Any, Any]]]
RETIRE_PARTITIONS = 4


def _post_id_of(status, body) -> int | None:
    import json
    if status != 201 or not body:
        return None
    try:
        value = json.loads(body).get("id")
        return int(value) if value is not None else None
    except (ValueError, AttributeError, TypeError):
        return None


def _publish_partitions(make_site: SiteFactory):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        post = make_site()
        for batch in batches:
            rows = []
            for posting_id, payload in zip(batch["id"], batch["payload"]):
                sent_at = datetime.now(timezone.utc)
                try:
                    status, body = post("posts", payload, posting_id)
                except Exception as exc:  # recorded as a receipt without a status
                    status, body = None, f"{type(exc).__name__}: {exc}"
                rows.append({"receipt_id": stable_id("draft", posting_id, sent_at.isoformat()),
                             "posting_id": posting_id, "sent_at": pd.Timestamp(sent_at),
                             "http_status": status, "post_id": _post_id_of(status, body),
                             "body": body})
            out = pd.DataFrame(rows, columns=[f.name for f in DRAFT_RECEIPTS.fields])
            out["http_status"] = out["http_status"].astype("Int32")
            out["post_id"] = out["post_id"].astype("Int64")
            yield out
    return run


def publish_drafts(drafts: DataFrame, receipts: DataFrame, make_site: SiteFactory,
                   partitions: int | None = None) -> DataFrame:
    """Create one draft per advert not yet created (no 201 receipt); return receipts."""
    ship_package(drafts.sparkSession)
    done = receipts.where(F.col("http_status") == 201).select(F.col("posting_id").alias("id"))
    todo = drafts.dropDuplicates(["id"]).join(done, "id", "left_anti").select("id", "payload")
    if partitions:
        todo = todo.repartition(partitions, "id")
    return todo.mapInPandas(_publish_partitions(make_site), DRAFT_RECEIPTS)


def _retire_partitions(make_site: SiteFactory, pause: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        post = make_site()
        if TaskContext.get().attemptNumber():
            # The first attempt may have sent any of these; its answers are lost with it.
            def post(path, payload, key):
                raise InterruptedError("not sent again after a failed attempt")
        for batch in batches:
            rows = []
            for post_id in batch["post_id"]:
                sent_at = datetime.now(timezone.utc)
                try:
                    status, body = post(f"posts/{int(post_id)}", '{"status": "private"}',
                                        f"retire-{int(post_id)}")
                except Exception as exc:  # recorded as an update without a status
                    status, body = None, f"{type(exc).__name__}: {exc}"
                rows.append({"update_id": stable_id("retire", post_id, sent_at.isoformat()),
                             "post_id": int(post_id), "sent_at": pd.Timestamp(sent_at),
                             "http_status": status, "body": body})
                if pause:
                    time.sleep(pause)
            out = pd.DataFrame(rows, columns=[f.name for f in STATUS_UPDATES.fields])
            out["http_status"] = out["http_status"].astype("Int32")
            yield out
    return run


def retire_posts(post_ids: DataFrame, make_site: SiteFactory, pause: float = 0.2,
                 partitions: int = RETIRE_PARTITIONS) -> DataFrame:
    """Set each distinct post to private, at most once per post; rows shaped like the update log.

    The tasks together send at most one request each ``pause`` seconds. A task that is repeated sends nothing and reports its posts as
    failed. Write the result once: every action over it sends again.
    """
    ship_package(post_ids.sparkSession)
    shared_root(post_ids.sparkSession)
    # Read from files instead of a shuffle, whose loss would start the whole stage anew.
    todo = post_ids.select("post_id").distinct().repartition(partitions, "post_id").checkpoint()
    return todo.mapInPandas(_retire_partitions(make_site, pause * partitions), STATUS_UPDATES)


def retire_once(spark: SparkSession, outbox: str, post_ids: DataFrame, make_site: SiteFactory,
                pause: float = 0.2, partitions: int = RETIRE_PARTITIONS) -> DataFrame:
    """Retire posts through an outbox, so that a rerun after a failure sends nothing twice.

    A post is written to ``<outbox>/intents`` before its request is sent, and every response to ``<outbox>/responses``. Posts with
    an intent are skipped, also where the run ended before their response was stored. Returns one row per
    intent, shaped like the update log; without a stored response it has a null status. Use a new outbox for each audit: a post that is
    still published then gets another request.
    """
    wanted = post_ids.select("post_id").where(F.col("post_id").isNotNull()).distinct()
    before = read_batches(spark, f"{outbox}/intents", wanted.schema)
    batch = write_batch(wanted.join(before, "post_id", "left_anti"), f"{outbox}/intents")
    fresh = spark.read.schema(wanted.schema).parquet(batch)
    if not fresh.isEmpty():
        write_batch(retire_posts(fresh, make_site, pause, partitions), f"{outbox}/responses")
    intents = read_batches(spark, f"{outbox}/intents", wanted.schema)
    return intents.join(read_batches(spark, f"{outbox}/responses", STATUS_UPDATES), "post_id", "left").select(STATUS_UPDATES.fieldNames())
