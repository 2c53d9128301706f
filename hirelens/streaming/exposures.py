"""Exposure logging as page views arrive, sticky per visitor across restarts.

A visitor keeps the arm drawn for their first-arriving view. Files may land in any order, so
a view that arrived earlier can be read later and change the arm of views already logged. Two streams read the same
views:

- the **view stream** drops repeated beacons and appends each view once to the exposure log;
- the **arm stream** keeps each visitor's first view in Spark's state store, as the minimum of
  (arrival, view id), and appends the visitors of each micro-batch whose first view it has just learned or corrected.

A minimum does not depend on the order of its input and is combined before the shuffle, so an
address with a third of all views is one row per task. Readers join the log with the latest first views, which corrects
earlier exposures without rewriting them. Both streams continue from their checkpoints. The view log is an
exactly-once file sink, and a repeated minimum changes nothing, so a restart neither loses nor repeats views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hirelens.functions.timeutil import utc_date
from hirelens.operators.experiment import DEFAULT_SEED, exposures_of
from hirelens.schemas import PAGE_VIEWS
from hirelens.sinks.batches import write_batch

VIEW_COLUMNS = ["view_id", "ts", "visitor_ip", "referrer", "page_url"]
EXPOSURE_COLUMNS = ["view_id", "visitor_ip", "ts", "survey_id", "treatment_group",
                    "post_url", "job_ad_url"]


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(availableNow=True) if available_now or not processing_time \
        else writer.trigger(processingTime=processing_time)


def start_view_stream(views: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append each distinct view to the log under ``out_dir``."""
    writer = (views.dropDuplicates(["view_id"]).select(*VIEW_COLUMNS).writeStream.format("parquet")
              .option("path", f"{out_dir}/views").option("checkpointLocation", f"{checkpoint}/views"))
    return _trigger(writer, available_now, processing_time).start()


def start_arm_stream(views: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Keep each visitor's first view in the state store and log it whenever a batch has views of the visitor."""
    firsts = views.groupBy("visitor_ip").agg(F.min(F.struct("received_at", "view_id")).alias("first"))

    def log(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/first_views")

    writer = (firsts.writeStream.outputMode("update").foreachBatch(log)
              .option("checkpointLocation", f"{checkpoint}/first_views"))
    return _trigger(writer, available_now, processing_time).start()


def run_exposure_streams(views: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run both streams over all views landed so far and wait until they are done."""
    for query in [start(views, out_dir, checkpoint) for start in (start_view_stream, start_arm_stream)]:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _exposures(spark: SparkSession, out_dir: str, seed: int) -> DataFrame:
    first = "struct<received_at: timestamp, view_id: bigint>"
    firsts = (spark.read.schema(f"visitor_ip string, first {first}").parquet(f"{out_dir}/first_views")
              .groupBy("visitor_ip").agg(F.min("first").alias("first"))
              .select("visitor_ip", F.col("first.view_id").alias("first_view_id")))
    logged = spark.read.schema(StructType([PAGE_VIEWS[c] for c in VIEW_COLUMNS])).parquet(f"{out_dir}/views")
    return exposures_of(logged, firsts, seed)


def read_exposures(spark: SparkSession, out_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exposures logged so far, one row per view, in the arms known by now."""
    return _exposures(spark, out_dir, seed).select(*EXPOSURE_COLUMNS)


def read_daily_counts(spark: SparkSession, out_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Daily views and new visitors per arm so far."""
    return (_exposures(spark, out_dir, seed).groupBy(utc_date(F.col("ts")).alias("day"), "treatment_group")
            .agg(F.count(F.lit(1)).alias("views"), F.count_if("is_first").alias("new_visitors")))
