"""Hourly view counts per canonical page, kept in the streaming state store.

Repeated beacons are dropped by view id, then counts per (UTC hour, page) are
kept as streaming aggregation state. There is no watermark, so late views are
counted however late they arrive. Each micro-batch emits the groups it changed
(update mode); ``foreachBatch`` appends them with the number of the batch to a change log. A batch
that is run again appends the same counts. The current count of a group is its row
in the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hirelens.functions.urls import canonical_page
from hirelens.sinks.batches import write_batch

BATCH = "batch_id"


def hourly_counts(views: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct views per one-hour window and page."""
    return (views.dropDuplicates(["view_id"])
            .withColumn("page", canonical_page(F.col("page_url")))
            .groupBy(F.window("ts", "1 hour").alias("w"), "page")
            .agg(F.count("*").alias("views"))
            .select(F.col("w.start").alias("window_start"), "page", "views"))


def _append_changes(df: DataFrame, batch_id: int, out_dir: str) -> None:
    write_batch(df.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{out_dir}/changes")


def start_hourly_counts(views: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the hourly count stream; changed counts go to ``out_dir/changes``."""
    writer = (hourly_counts(views).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _append_changes(df, bid, out_dir))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count per (window_start, page): its row from the latest batch."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    return (changes.groupBy("window_start", "page")
            .agg(F.max_by("views", F.col(BATCH)).alias("views")))
