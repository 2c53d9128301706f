"""As-of join: for each event, the latest fact about its key at or before the event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.timeutil import MICROS_PER_HOUR


def latest_before(events: DataFrame, facts: DataFrame, key: str, event_time: str, fact_time: str,
                  tie: str, fact: Column, span: int = 6 * MICROS_PER_HOUR) -> DataFrame:
    """``events`` with ``fact``, a struct of columns of ``facts``; null where no fact is early enough.

    Of facts with the same time the one with the largest ``tie`` counts. Events with a null key or time get null. Time is cut into spans, and
    events meet the facts of their own span in a window per key and span, so a key with a large share of all rows is
    spread over many tasks. For the rest, each span has one row with its last fact, which is carried forward.
    """
    def span_of(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(span))

    known = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull()).select(
        F.col(key).alias("k"), span_of(fact_time).alias("s"), F.col(fact_time).alias("t"), F.col(tie).alias("tie"), fact.alias("fact"))
    asked = events.select(F.struct("*").alias("event"), F.col(key).alias("k"), span_of(event_time).alias("s"),
                          F.col(event_time).alias("t"))
    both = known.withColumn("is_event", F.lit(False)).unionByName(
        asked.withColumn("is_event", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy("k", "s").orderBy("t", "is_event", "tie").rowsBetween(Window.unboundedPreceding, 0)
    near = both.withColumn("near", F.last("fact", ignorenulls=True).over(order)).where("is_event").select("event", "k", "s", "near")

    # The last fact of each span, and the spans that hold it until the next one.
    last = known.groupBy("k", "s").agg(F.max_by("fact", F.struct("t", "tie")).alias("fact"))
    spans = last.unionByName(asked.select("k", "s").distinct().withColumn("fact", F.lit(None).cast(last.schema["fact"].dataType))) \
        .groupBy("k", "s").agg(F.first("fact", ignorenulls=True).alias("fact"))
    before = Window.partitionBy("k").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("k", "s", F.last("fact", ignorenulls=True).over(before).alias("carried")).where("carried IS NOT NULL")
    return near.join(carried, ["k", "s"], "left").select("event.*", F.coalesce("near", "carried").alias("fact"))
