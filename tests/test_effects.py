"""Treatment effects against a dense least-squares solution."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.functions.urls import canonical_page
from hirelens.operators.effects import treatment_effects
from hirelens.operators.experiment import logged_exposures
from hirelens.sources.tables import read_table


def dense(rows):
    """Coefficients and clustered errors from one column per arm and page; rows are (page, arm, visitor, clicked)."""
    pages, visitors = sorted({r[0] for r in rows}), sorted({r[2] for r in rows})
    x = np.zeros((len(rows), 4 + len(pages)))
    for i, (page, arm, _, _) in enumerate(rows):
        x[i, 4 + pages.index(page)] = 1
        if arm:
            x[i, arm - 1] = 1
    y = np.array([r[3] for r in rows], float)
    bread = np.linalg.inv(x.T @ x)
    beta = bread @ x.T @ y
    scores = np.zeros((len(visitors), x.shape[1]))
    np.add.at(scores, [visitors.index(r[2]) for r in rows], x * (y - x @ beta)[:, None])
    return beta[:4], np.sqrt(np.diag(bread @ scores.T @ scores @ bread))[:4]


def check(got, rows):
    beta, error = dense(rows)
    got = {r.treatment_group: r for r in got.collect()}
    assert sorted(got) == [1, 2, 3, 4]
    for a in range(4):
        r = got[a + 1]
        assert r.exposures == sum(x[1] == a + 1 for x in rows)
        assert (r.effect, r.std_error) == pytest.approx((beta[a], error[a]), abs=1e-9)
        assert (r.ci_low, r.ci_high) == pytest.approx((beta[a] - 1.96 * error[a], beta[a] + 1.96 * error[a]), abs=1e-9)


def frames(spark, rows):
    """Exposures, each logged once, and clicks, each logged twice."""
    exposures = [(i, f"v{v}", a, f"http://x.example/{p}") for i, (p, a, v, _) in enumerate(rows)]
    clicks = [(i, i) for i, r in enumerate(rows) if r[3]] * 2 + [(10_000, None), (10_001, 99_999)]
    return (spark.createDataFrame(exposures, "view_id long, visitor_ip string, treatment_group int, job_ad_url string"),
            spark.createDataFrame(clicks, "click_id long, view_id long"))


def random_rows(n=600):
    rng = random.Random(2)
    arm = [rng.randrange(5) for _ in range(60)]
    rows = []
    for _ in range(n):
        v = 0 if rng.random() < 0.3 else rng.randrange(60)
        rows.append((rng.randrange(12), arm[v], v, int(rng.random() < 0.2 + 0.1 * arm[v])))
    return rows


def test_equals_a_dense_solution_and_ignores_pages_with_one_arm(spark):
    rows = random_rows()
    check(treatment_effects(*frames(spark, rows)), rows)
    effects = [r.effect for r in treatment_effects(*frames(spark, rows)).orderBy("treatment_group").collect()]
    more = rows + [(100 + i % 3, 2, 70 + i % 3, i % 2) for i in range(50)]
    again = [r.effect for r in treatment_effects(*frames(spark, more)).orderBy("treatment_group").collect()]
    assert again == pytest.approx(effects, abs=1e-9)


def test_effects_that_nothing_determines_are_null(spark):
    # Arms 3 and 4 share pages with each other only.
    rows = [(p, a, a, 0) for p, a in [(1, 0), (1, 1), (2, 1), (2, 2), (3, 3), (3, 4)]]
    got = treatment_effects(*frames(spark, rows)).collect()
    assert [(r.treatment_group, r.exposures, r.effect, r.std_error) for r in got] == [(a, n, None, None) for a, n in ((1, 2), (2, 1), (3, 1), (4, 1))]
    exposures, clicks = frames(spark, rows)
    assert [r.exposures for r in treatment_effects(exposures.limit(0), clicks).collect()] == [0, 0, 0, 0]
    linked = rows + [(4, 2, 9, 1), (4, 3, 9, 0)]
    assert all(r.effect is not None for r in treatment_effects(*frames(spark, linked)).collect())


def test_landed_views_equal_a_dense_solution(spark, sf_small):
    views, clicks = read_table(spark, sf_small, "page_views"), read_table(spark, sf_small, "apply_clicks")
    exposures = logged_exposures(views)
    hit = clicks.select("view_id").where("view_id IS NOT NULL").distinct().withColumn("hit", F.lit(1))
    rows = [tuple(r) for r in exposures.join(hit, "view_id", "left").select(
        canonical_page(F.col("job_ad_url")), "treatment_group", "visitor_ip", F.coalesce("hit", F.lit(0))).collect()]
    check(treatment_effects(exposures, clicks), rows)
