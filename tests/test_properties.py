"""Properties of the jobs on rows built here, including odd ones."""

from __future__ import annotations

import itertools
import json
import os
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hirelens.operators import experiment, history, screen
from hirelens.operators.clusters import posting_clusters
from hirelens.operators.similarity import near_duplicate_descriptions
from hirelens.operators.upsert import current_postings, merge_postings, merge_snapshots, current_snapshots
from hirelens.schemas import JOB_POSTINGS, POST_PAGES
from hirelens.sinks.files import export_csv, read_export
from hirelens.sources.tables import read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_arms_ignore_partitioning(spark, sf_small):
    views = read_table(spark, sf_small, "page_views")
    one = _sorted(experiment.assign_arms(views.repartition(1)))
    many = _sorted(experiment.assign_arms(views.repartition(7, "visitor_ip")))
    assert one == many
    assert {r[2] for r in one} <= {0, 1, 2, 3, 4}


def test_sticky_gives_one_arm_per_visitor(spark, sf_small):
    s = experiment.sticky_arms(read_table(spark, sf_small, "page_views"))
    per = s.groupBy("visitor_ip").agg(F.count_distinct("treatment_group").alias("n"))
    assert per.where("n <> 1").count() == 0
    assert s.count() == read_table(spark, sf_small, "page_views").select("view_id").distinct().count()


def test_attach_pages_keeps_every_advert_once(spark, sf_small):
    adverts = current_postings(read_table(spark, sf_small, "job_postings"))
    attached = screen.attach_pages(adverts, current_snapshots(read_table(spark, sf_small, "page_fetches")))
    assert attached.count() == adverts.count() == attached.select("id").distinct().count()


def test_merge_is_idempotent_and_order_free(spark, sf_small, tmp_path):
    scrapes = read_table(spark, sf_small, "job_postings")
    cut = scrapes.select(F.percentile_approx("scraped_at", 0.5)).first()[0]
    early, late = scrapes.where(F.col("scraped_at") <= cut), scrapes.where(F.col("scraped_at") > cut)
    expected = _sorted(current_postings(scrapes))
    a = str(tmp_path / "a")
    merge_postings(spark, a, early)
    assert _sorted(merge_postings(spark, a, late)) == expected
    assert _sorted(merge_postings(spark, a, scrapes)) == expected
    b = str(tmp_path / "b")
    merge_postings(spark, b, late)
    assert _sorted(merge_postings(spark, b, early)) == expected
    fetches = read_table(spark, sf_small, "page_fetches")
    c = str(tmp_path / "c")
    merge_snapshots(spark, c, fetches)
    assert _sorted(merge_snapshots(spark, c, fetches)) == _sorted(current_snapshots(fetches))


def _files(folder) -> set[str]:
    return {str(f) for f in folder.rglob("*.parquet")}


def test_merges_rewrite_only_buckets_with_new_rows(spark, sf_small, tmp_path):
    scrapes = read_table(spark, sf_small, "job_postings")
    merge_postings(spark, str(tmp_path), scrapes)
    before = _files(tmp_path)
    merge_postings(spark, str(tmp_path), scrapes)
    merge_postings(spark, str(tmp_path), scrapes.limit(0))
    assert _files(tmp_path) == before
    one = scrapes.limit(1).withColumn("scraped_at", F.lit(datetime(2027, 1, 1))).withColumn("id", F.lit("in-new"))
    merged = merge_postings(spark, str(tmp_path), one)
    added = _files(tmp_path) - before
    assert before <= _files(tmp_path) and len({f.split("/bucket=")[1].split("/")[0] for f in added if "/bucket=" in f}) == 1
    assert _sorted(merged) == _sorted(current_postings(scrapes.unionByName(one)))


def test_a_merge_without_earlier_rows_gives_no_rows(spark, sf_small, tmp_path):
    assert merge_postings(spark, str(tmp_path), read_table(spark, sf_small, "job_postings").limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_listings_merged_one_by_one_in_any_order_equal_a_rebuild(spark, tmp_path, seed):
    """Made-up listings: several on a day, posts that come and go, and status changes that a late listing splits or joins."""
    rng = random.Random(seed)
    rows = []
    for i in range(10):
        at = datetime(2026, 1, 1 + rng.randrange(6), rng.randrange(24))
        posts = [{"id": p, "status": rng.choice(["publish", "private"])} for p in range(4) if rng.random() < 0.8]
        rows.append((i, at, "publish", 1, 100, 200, None, json.dumps(posts)))
    pages = spark.createDataFrame(rows, POST_PAGES)
    order = rng.sample(range(10), 10)
    closed = set()
    for n, i in enumerate(order):
        merged = history.merge_history(spark, str(tmp_path), pages.where(F.col("request_id") == i))
        if n % 4 == 3:
            so_far = pages.where(F.col("request_id").isin(order[:n + 1]))
            assert _sorted(merged) == _sorted(history.post_status_history(so_far))
            assert closed <= (closed := _files(tmp_path)), "files were rewritten"
    rows = spark.read.parquet(f"{tmp_path}/stretches").count()
    assert _sorted(history.merge_history(spark, str(tmp_path), pages)) == _sorted(history.post_status_history(pages))
    assert spark.read.parquet(f"{tmp_path}/stretches").count() == rows


def _jaccard(a, b):
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y)


def test_near_duplicates_match_brute_force(spark):
    base = " ".join(f"word{i}" for i in range(60))
    texts = {
        "a": base, "b": base, "c": base + " extra", "d": base.replace("word30", "other"),
        "e": " ".join(f"term{i}" for i in range(60)), "f": "two words", "g": None,
        "h": base.upper(), "i": "\t".join(base.split()), "j": base[:200],
    }
    df = spark.createDataFrame(list(texts.items()), "id string, description string")
    got = {(r.id_a, r.id_b): r.similarity_est for r in near_duplicate_descriptions(df).collect()}
    expected = {}
    for (x, tx), (y, ty) in itertools.combinations(sorted(texts.items()), 2):
        if tx and ty and len(tx.split()) >= 3 and len(ty.split()) >= 3:
            s = _jaccard(tx, ty)
            if s >= 0.9:
                expected[(x, y)] = s
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9


def test_clusters_match_union_find(spark):
    rows = [("1", "indeed", "u1", "Cook", "A", "X"), ("2", "google", "u1", "Chef", "B", "Y"),
            ("3", "indeed", "u2", " cook ", "a", "x"), ("4", "glassdoor", "", "Solo", "C", "Z"),
            ("5", "indeed", "", "Solo", None, "Z"), ("6", "linkedin", "u3", "Baker", "D", "W"),
            ("7", "google", "u3", None, None, None), ("8", "indeed", None, "Chef", "b", "y ")]
    df = spark.createDataFrame(rows, "id string, site string, job_url_direct string, title string, "
                                     "company string, location string")
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    keys = {}
    for rid, _, url, t, c, l in rows:
        ks = []
        if url:
            ks.append("u" + url)
        if t is not None and c is not None and l is not None:
            ks.append("t" + "|".join(v.strip().lower() for v in (t, c, l)))
        for k in ks:
            if k in keys:
                a, b = find(keys[k]), find(rid)
                parent[max(a, b)] = min(a, b)
            else:
                keys[k] = rid
    comp = {r[0]: find(r[0]) for r in rows}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in posting_clusters(df).collect()}
    for rid, root in comp.items():
        members = [k for k, v in comp.items() if v == root]
        assert got[rid] == (min(members), len(members))


def test_csv_export_round_trips(spark, tmp_path):
    text = ['a "quoted", comma', " lead and trail ", "line1\nline2\r\nline3", "<p>html</p>\n<ul>", "é ✓"]
    rows = [("n1", f"id{i}", t) for i, t in enumerate(text)] + [("n,2 x", "idx", "y")]
    df = spark.createDataFrame(rows, "export_name string, id string, body string")
    export_csv(df, str(tmp_path / "csv"), "export_name")
    back = read_export(spark, str(tmp_path / "csv"), df.schema, "export_name")
    assert _sorted(back) == _sorted(df)
    names = sorted(os.listdir(tmp_path / "csv"))
    assert any(n.startswith("export_name=n1") for n in names)


def test_native_jobs_stay_in_the_jvm(spark, sf_small):
    adverts = current_postings(read_table(spark, sf_small, "job_postings"))
    snaps = current_snapshots(read_table(spark, sf_small, "page_fetches"))
    plans = [screen.keep_qualified(adverts, snaps), experiment.sticky_arms(read_table(spark, sf_small, "page_views"))]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("EvalPython|PythonUDF|MapInPandas", plan)


def test_visitor_estimates_within_five_percent(spark, data_root):
    from hirelens.functions.urls import canonical_page
    from hirelens.operators.views import approx_distinct_visitors_per_post
    for folder in ("sf0.01", "odd"):
        views = read_table(spark, os.path.join(data_root, folder), "page_views")
        exact = (views.withColumn("page", canonical_page(F.col("page_url"))).groupBy("page")
                 .agg(F.count_distinct("view_id").alias("v"), F.count_distinct("visitor_ip").alias("n")))
        est = approx_distinct_visitors_per_post(views)
        joined = exact.join(est, "page", "full")
        assert joined.where(F.col("views").isNull() | F.col("v").isNull()).count() == 0
        assert joined.where(F.col("views") != F.col("v")).count() == 0
        assert joined.where(F.abs(F.col("visitors_est") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_visitor_estimates_of_small_pages_move_few_bytes(spark):
    from hirelens.operators.views import approx_distinct_visitors_per_post
    views = spark.range(6000).selectExpr("id view_id", "concat('https://a.example/', id % 2000, '/') page_url",
                                         "if(id < 2000, '', concat('10.0.0.', id div 4000)) visitor_ip")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan keeps its figures
    try:
        est = approx_distinct_visitors_per_post(views)
        assert {(r.views, r.visitors_est) for r in est.collect()} == {(3, 3)}
        nodes, moved = [est._jdf.queryExecution().executedPlan()], []
        while nodes:
            node = nodes.pop()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.metrics().contains("dataSize"):
                moved.append(node.metrics().apply("dataSize").value())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert 0 < sum(moved) < 6000 * 1000


def _rank_ok(values, got, q):
    """``got`` is a value whose rank among ``values`` is within 1% of the target rank."""
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    return got in values and lo - 0.01 * n <= target <= hi + 0.01 * n + 1


def test_percentiles_within_one_percent_rank(spark, data_root):
    from hirelens.functions.urls import url_host
    from hirelens.operators.reports import model_call_stats, page_size_percentiles
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        snaps = current_snapshots(read_table(spark, base, "page_fetches"))
        lengths = {}
        for r in snaps.where("html is not null").select(url_host(F.col("url")).alias("h"),
                                                          F.length("html").alias("n")).collect():
            lengths.setdefault(r.h, []).append(r.n)
        for r in page_size_percentiles(snaps).collect():
            vals = lengths[r.host]
            assert r.pages == len(vals) and r.max_chars == max(vals)
            assert _rank_ok(vals, r.p50_chars, 0.5) and _rank_ok(vals, r.p95_chars, 0.95)
        calls = read_table(spark, base, "model_calls")
        lat = {}
        for r in calls.where("latency_ms is not null").collect():
            lat.setdefault((r.task, r.model), []).append(r.latency_ms)
        for r in model_call_stats(calls).collect():
            vals = lat.get((r.task, r.model))
            if vals:
                assert _rank_ok(vals, r.p50_ms, 0.5) and _rank_ok(vals, r.p95_ms, 0.95)


def test_clusters_follow_a_long_chain(spark):
    n = 64
    rows = [(f"{i:03d}", "indeed", f"u{i // 2}", f"T{(i + 1) // 2}", "C", "L") for i in range(n)]
    df = spark.createDataFrame(rows, "id string, site string, job_url_direct string, title string, "
                                     "company string, location string")
    got = {(r.cluster_id, r.cluster_size) for r in posting_clusters(df).collect()}
    assert got == {("000", n)}
