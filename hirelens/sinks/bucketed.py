"""Current-state tables over an append-only log, cut into buckets by key.

Under its root a table has ``log`` (every row once), ``current`` (one row per key) and ``manifest``. All files are written once. A
manifest version names the folders that make up the table, and it is written last, so readers see whole merges and a
failed merge leaves nothing that counts. A merge reads and rewrites only buckets with rows that are new; one
without new rows writes no data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.sinks.batches import path_exists

BUCKET = T.StructField("bucket", T.IntegerType())
MANIFEST = "version long, buckets int, kind string, bucket int, folder string"


@dataclass(frozen=True)
class CurrentTable:
    """What a table holds: its log's schema, the ``key`` of a current row, the columns that name a log row, and how to reduce rows.

    ``reduce`` turns log rows into current rows; ``combine`` turns current rows of disjoint logs into one row per key.
    """
    log_schema: T.StructType
    key: str
    log_key: list[str]
    reduce: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def _manifest(spark: SparkSession, root: str) -> list:
    """The rows of the latest version."""
    if not path_exists(spark, f"{root}/manifest"):
        return []
    rows = spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
    return rows.where(F.col("version") == rows.select(F.max("version")).scalar()).collect()


def _read(spark: SparkSession, schema: T.StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", folders[0].partition("/run=")[0])
    return reader.parquet(*folders).select(*schema.fieldNames())


def _write(df: DataFrame, folder: str) -> None:
    """Write rows with a ``bucket`` to a folder for each; large buckets are split over tasks."""
    df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)


def read_current(spark: SparkSession, root: str, table: CurrentTable) -> DataFrame:
    """The current rows, one per key."""
    schema = table.reduce(spark.createDataFrame([], table.log_schema)).schema
    return _read(spark, schema, [r.folder for r in _manifest(spark, root) if r.kind == "current"])


def merge(spark: SparkSession, root: str, incoming: DataFrame, table: CurrentTable, buckets: int = 32) -> DataFrame:
    """Add the log rows of ``incoming`` that the table does not have yet and return the current rows.

    ``buckets`` counts when the table is new. Merges into one table must run one after another.
    """
    manifest = _manifest(spark, root)
    buckets = manifest[0].buckets if manifest else buckets
    bucket = F.pmod(F.xxhash64(table.key), F.lit(buckets)).cast("int")
    logs = [r.folder for r in manifest if r.kind == "log"]
    rows = incoming.select(*table.log_schema.fieldNames()).dropDuplicates(table.log_key).withColumn("bucket", bucket)
    if logs:
        touched = [r[0] for r in rows.select("bucket").distinct().collect()]
        known = _read(spark, T.StructType([*table.log_schema, BUCKET]), logs).where(F.col("bucket").isin(touched))
        rows = rows.join(known.select("bucket", *table.log_key), ["bucket", *table.log_key], "left_anti")
    run = uuid.uuid4().hex
    _write(rows, f"{root}/log/run={run}")
    written = _read(spark, T.StructType([BUCKET]), [f"{root}/log/run={run}"])
    changed = [r[0] for r in written.distinct().collect()]
    if not changed:
        return read_current(spark, root, table)
    reduced = table.reduce(_read(spark, table.log_schema, [f"{root}/log/run={run}"]))
    current = {r.bucket: r.folder for r in manifest if r.kind == "current"}
    earlier = _read(spark, reduced.schema, [current[b] for b in changed if b in current])
    _write(table.combine(earlier.unionByName(reduced)).withColumn("bucket", bucket), f"{root}/current/run={run}")
    current |= {b: f"{root}/current/run={run}/bucket={b}" for b in changed}
    version = (manifest[0].version if manifest else 0) + 1
    entries = [(version, buckets, "log", None, folder) for folder in [*logs, f"{root}/log/run={run}"]] \
        + [(version, buckets, "current", b, folder) for b, folder in current.items()]
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.mode("append").parquet(f"{root}/manifest")
    return read_current(spark, root, table)
