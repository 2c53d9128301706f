"""The streams give the batch result, also after a stop and a restart with new files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff, duck_connection
from hirelens.operators.experiment import logged_exposures
from hirelens.plans.reference_sql import BY_QUERY
from hirelens.sources.tables import read_table, stream_table
from hirelens.streaming import counts, exposures


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_exposure_streams_do_not_depend_on_the_order_of_files(spark, sf_small, tmp_path):
    """The latest arrivals land first; each landing is followed by a restart and repeats some rows."""
    views = read_table(spark, sf_small, "page_views")
    cuts = [None, *views.select(F.percentile_approx("received_at", [0.3, 0.6])).first()[0], None]
    source, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    arms = []
    for low, high in reversed(list(zip(cuts, cuts[1:]))):
        part = views.where((F.lit(low).isNull() | (F.col("received_at") > low)) & (F.lit(high).isNull() | (F.col("received_at") <= high)))
        part.unionByName(views.limit(20)).write.mode("append").parquet(f"{source}/page_views.parquet")
        exposures.run_exposure_streams(stream_table(spark, source, "page_views"), out, checkpoint)
        arms.append({r.view_id: r.treatment_group for r in exposures.read_exposures(spark, out).collect()})
    exposures.run_exposure_streams(stream_table(spark, source, "page_views"), out, checkpoint)
    assert any(arms[-1][v] != a for v, a in arms[0].items()), "no earlier view was corrected"
    got = exposures.read_exposures(spark, out)
    assert _sorted(got) == _sorted(logged_exposures(views).select(*exposures.EXPOSURE_COLUMNS))
    con = duck_connection(sf_small)
    assert diff(got, con, BY_QUERY["stream_exposures"]) is None
    assert diff(exposures.read_daily_counts(spark, out), con, BY_QUERY["daily_exposures_stream"]) is None


def test_hourly_stream_counts_late_rows_once(spark, sf_small, tmp_path):
    views = read_table(spark, sf_small, "page_views")
    src = tmp_path / "landing"
    views.write.mode("append").parquet(str(src / "page_views.parquet"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    counts.start_hourly_counts(stream_table(spark, str(src), "page_views"), out, ck).awaitTermination()
    views.limit(50).write.mode("append").parquet(str(src / "page_views.parquet"))
    counts.start_hourly_counts(stream_table(spark, str(src), "page_views"), out, ck).awaitTermination()
    got = counts.read_hourly_counts(spark, out)
    batch = (views.dropDuplicates(["view_id"])
             .groupBy(F.window("ts", "1 hour").start.alias("w"), "page_url").count())
    assert got.agg(F.sum("views")).first()[0] == batch.agg(F.sum("count")).first()[0]
    assert len(os.listdir(out + "/changes")) >= 1
