"""Fetching employer pages through a caller-supplied HTTP transport.

Every distinct URL is fetched once. A host with few URLs is served by one task and a large
host by several, which share its request rate. A failure becomes a row with an error; it
never fails the job. Results should be written once and read back, because
every action over a ``mapInPandas`` stage would fetch again.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import ship_package
from hirelens.functions.urls import url_host
from hirelens.schemas import PAGE_FETCHES

# A transport factory returns ``get(url, timeout) -> (status_code, content_type, body)``;
# it is called once per partition so each task holds one client.
TransportFactory = Callable[[], Callable[[str, float], tuple[Any, Any, Any]]]


def stable_id(*parts: object) -> int:
    """A positive 63-bit id from the given parts, equal on every machine."""
    digest = hashlib.blake2b("\x1f".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _fetch_partitions(make_transport: TransportFactory, timeout: float, frame_rows: int = 64,
                      frame_chars: int = 16_000_000):
    """Requests of one task. Bodies leave in small frames, so memory does not grow with the task's URLs."""
    columns = [f.name for f in PAGE_FETCHES.fields]

    def frame(rows: list[dict]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns)
        return out.astype({"status_code": "Int32", "elapsed_ms": "Int32"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = make_transport()
        ready: dict[str, float] = {}
        rows, chars = [], 0
        for batch in batches:
            for url, host, pause in zip(batch["url"], batch["host"], batch["pause"]):
                started = time.monotonic()
                if ready.get(host, 0) > started:
                    time.sleep(ready[host] - started)
                    started = time.monotonic()
                ready[host] = started + pause
                fetched_at = datetime.now(timezone.utc)
                status = ctype = body = error = None
                try:
                    status, ctype, body = get(url, timeout)
                except Exception as exc:  # any failure is recorded on its own row
                    error = f"{type(exc).__name__}: {exc}"
                rows.append({
                    "fetch_id": stable_id(url, fetched_at.isoformat()), "url": url,
                    "fetched_at": pd.Timestamp(fetched_at), "status_code": status,
                    "content_type": ctype, "html": body, "error": error,
                    "elapsed_ms": int((time.monotonic() - started) * 1000)})
                chars += len(body or "")
                if len(rows) >= frame_rows or chars >= frame_chars:
                    yield frame(rows)
                    rows, chars = [], 0
        yield frame(rows)
    return run


def schedule_requests(df: DataFrame, url_col: str, per_task: int, rate: float | None,
                      partitions: int | None = None) -> DataFrame:
    """Distinct non-null URLs as ``url, host, slot, pause``, dealt to tasks by host and slot.

    A host has one slot for each ``per_task`` of its URLs, so a large host is spread over many tasks. ``pause`` is the time in
    seconds between two requests of one slot at which all slots of the host together keep to ``rate`` requests per second.
    """
    urls = (df.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
            .withColumn("host", F.coalesce(url_host(F.col("url")), F.lit(""))))
    slots = urls.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / per_task).alias("slots"))
    if partitions is None:
        needed = slots.agg(F.sum("slots")).first()[0] or 1
        partitions = max(df.sparkSession.sparkContext.defaultParallelism, min(needed, urls.count() // per_task + 1))
    pause = F.col("slots") / F.lit(float(rate)) if rate else F.lit(0.0)
    return (urls.join(slots, "host")
            .select("url", "host", F.pmod(F.xxhash64("url"), "slots").alias("slot"), pause.cast("double").alias("pause"))
            .repartition(partitions, "host", "slot"))


def fetch_pages(df: DataFrame, make_transport: TransportFactory, url_col: str = "job_url_direct",
                timeout: float = 10.0, partitions: int | None = None, per_task: int = 1000,
                rate: float | None = None) -> DataFrame:
    """GET every distinct non-null URL of ``url_col`` once; rows shaped like the fetch log.

    ``rate`` bounds the requests per second that a host gets from all tasks together.
    """
    ship_package(df.sparkSession)
    requests = schedule_requests(df, url_col, per_task, rate, partitions)
    return requests.mapInPandas(_fetch_partitions(make_transport, timeout), PAGE_FETCHES)
