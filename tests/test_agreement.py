"""The as-of join against brute force, and the classifier's comparison with later scores."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from hirelens.operators.asof import latest_before
from hirelens.operators.classifier import soft_404_agreement

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
CUT = START + timedelta(days=10)
CALLS = ("call_id long, task string, subject string, called_at timestamp, reply string, error string")
FETCHES = "fetch_id long, url string, fetched_at timestamp, html string"


def test_latest_before_equals_brute_force_with_ties_and_a_hot_key(spark):
    rng = random.Random(1)

    def rows(n):
        return [(i, rng.choice([None, "a", "b"]) if rng.random() < 0.5 else "hot", START + timedelta(hours=rng.randrange(200)))
                for i in range(n)]
    events, facts = rows(400), rows(150)
    e = spark.createDataFrame([*events, (999, "a", None)], "n long, url string, at timestamp")
    f = spark.createDataFrame(facts + facts[:20], "m long, url string, seen timestamp")
    got = {r.n: r.fact and r.fact.m for r in latest_before(e, f, "url", "at", "seen", "m", F.struct("m")).collect()}

    def brute(url, at):
        return max(((t, m) for m, u, t in facts if u == url and u is not None and t <= at), default=(None, None))[1]
    assert got == {n: brute(url, at) for n, url, at in events} | {999: None}


def test_agreement_learns_before_the_cut_only(spark):
    """Words change their meaning at the cut, so a classifier that saw later scores would agree."""
    fetches, calls = [], []
    for i in range(60):
        url, gone = f"http://h{i % 2}.example/{i}", i % 3 == 0
        words = "this position is closed" if gone else "apply now to join"
        fetches.append((i, url, START, f"<p>{words} {i}</p>"))
        calls.append((i, "soft_404", url, START + timedelta(days=1), "0.9" if gone else "0.1", None))
        flipped = gone != (i % 2 == 1)
        calls += [(100 + i, "soft_404", url, CUT, "0.9" if flipped else "0.1", None),
                  (300 + i, "soft_404", url, CUT + timedelta(days=1), "0.5", "failed")]
    fetches += [(900, "http://h0.example/0", CUT + timedelta(days=9), None), (901, "http://h9.example/", START, None)]
    calls += [(900, "soft_404", "http://h9.example/", CUT, "0.9", None), (901, "soft_404", "http://never.example/", CUT, "0.9", None)]
    frames = spark.createDataFrame(fetches, FETCHES), spark.createDataFrame(calls, CALLS)
    got = {r.host: r for r in soft_404_agreement(*frames, CUT).collect()}
    assert {h: (r.pages, r.predicted_soft_404, r.agree, r.agreement) for h, r in got.items()} == {
        "h0.example": (30, 10, 30, 1.0), "h1.example": (30, 10, 0, 0.0)}
    untrained = soft_404_agreement(*frames, START).collect()
    assert sum(r.predicted_soft_404 for r in untrained) == 0 and sum(r.pages for r in untrained) == 60
