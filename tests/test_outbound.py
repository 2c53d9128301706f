"""Outbound jobs through in-process stand-ins: one call per input, failures become rows.

The transports, model and site below are made up for the tests; no request
leaves the process.
"""

from __future__ import annotations

import json

import pytest
from pyspark import cloudpickle
import sys

from pyspark.sql import functions as F

from hirelens.operators.classifier import labelled_pages, predict_soft_404, train_soft_404_classifier
from hirelens.operators.inference import check_rewrites, score_soft_404
from hirelens.sinks.publish import publish_drafts, retire_once, retire_posts
from hirelens.sources.fetch import fetch_pages, schedule_requests

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def made_up_web():
    def get(url, timeout):
        if "down" in url:
            raise ConnectionError("refused")
        return (404 if "gone" in url else 200), "text/html", f"<p>{url}</p>"
    return get


def made_up_model():
    def chat(system, user):
        if "explode" in user:
            raise RuntimeError("model overloaded")
        return "0.9" if "closed" in user else "0.1"
    return chat


def made_up_site():
    def post(path, payload, key):
        if path == "posts":
            return 201, json.dumps({"id": len(key) + 1000})
        return (503, "<html>" + "x" * 500) if path.endswith("/13") else (200, "{}")
    return post


def test_fetch_pages_once_per_url_with_failures_as_rows(spark):
    urls = ["https://a/1", "https://a/1", "https://a/gone", "https://b/down", None, ""]
    df = spark.createDataFrame([(u,) for u in urls], "job_url_direct string")
    got = {r.url: r for r in fetch_pages(df, made_up_web, partitions=3).collect()}
    assert set(got) == {"https://a/1", "https://a/gone", "https://b/down", ""}
    assert got["https://a/1"].status_code == 200 and got["https://a/gone"].status_code == 404
    assert got["https://b/down"].status_code is None and "refused" in got["https://b/down"].error


def test_score_keeps_pages_without_html_and_records_errors(spark):
    pages = spark.createDataFrame([("u1", "<p>closed</p>"), ("u1", "<p>closed</p>"), ("u2", None),
                                   ("u3", "<p>open</p>"), ("u4", "explode")], "url string, html string")
    got = {r.subject: r for r in score_soft_404(pages, made_up_model, "m", retries=1).collect()}
    assert set(got) == {"u1", "u2", "u3", "u4"}
    assert got["u1"].prob_soft_404 == 0.9 and got["u3"].prob_soft_404 == 0.1
    assert got["u4"].reply is None and "overloaded" in got["u4"].error


def test_publish_skips_created_and_retire_truncates_nothing(spark):
    drafts = spark.createDataFrame([("a", "{}"), ("b", "{}"), ("b", "{}")], "id string, payload string")
    receipts = spark.createDataFrame([(1, "a", None, 201, 5, "{}"), (2, "b", None, 500, None, "err")],
                                     "receipt_id long, posting_id string, sent_at timestamp, "
                                     "http_status int, post_id long, body string")
    sent = publish_drafts(drafts, receipts, made_up_site).collect()
    assert [(r.posting_id, r.http_status, r.post_id) for r in sent] == [("b", 201, 1001)]
    ids = spark.createDataFrame([(12,), (13,), (12,)], "post_id long")
    updates = {r.post_id: r for r in retire_posts(ids, made_up_site, pause=0.0).collect()}
    assert set(updates) == {12, 13} and updates[13].http_status == 503


def counting_site(log: str, fail_at: int | None = None):
    """A site that writes each request to a file and kills its task at one post."""
    def make():
        def post(path, payload, key):
            with open(log, "a") as f:
                f.write(path + "\n")
            if path == f"posts/{fail_at}":
                raise SystemExit("the worker is lost")
            return 200, "{}"
        return post
    return make


def test_an_outbox_sends_each_post_once_also_after_a_failure(spark, tmp_path):
    log, outbox = str(tmp_path / "sent"), str(tmp_path / "outbox")
    posts = spark.range(1, 21).select(F.col("id").alias("post_id"))
    retire_posts_first = posts.where("post_id <= 12")
    with pytest.raises(Exception, match="lost|SystemExit|exit"):
        retire_once(spark, outbox, retire_posts_first, counting_site(log, fail_at=7), pause=0.0)
    first = open(log).read().split()
    assert "posts/7" in first and len(first) == len(set(first)) <= 12
    rows = retire_once(spark, outbox, posts.unionByName(posts), counting_site(log), pause=0.0).collect()
    sent = open(log).read().split()
    assert len(sent) == len(set(sent)) and set(sent) - set(first) == {f"posts/{i}" for i in range(13, 21)}
    assert sorted(r.post_id for r in rows) == list(range(1, 21))
    assert {r.post_id for r in rows if r.http_status == 200} == set(range(13, 21))
    assert len(retire_once(spark, outbox, posts, counting_site(log), pause=0.0).collect()) == 20
    assert open(log).read().split() == sent


def test_a_large_host_is_spread_over_tasks_within_one_rate(spark):
    urls = [f"https://large.example/{i}" for i in range(400)] + [f"https://h{i}.example/" for i in range(30)]
    requests = schedule_requests(spark.createDataFrame([(u,) for u in urls * 2], "url string"), "url", per_task=50, rate=4.0)
    rows = requests.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.url for r in rows) == sorted(urls)
    large = [r for r in rows if r.host == "large.example"]
    assert {r.pause for r in large} == {8 / 4.0} and {r.pause for r in rows if r not in large} == {1 / 4.0}
    assert max(sum(r.task == t for r in large) for t in {r.task for r in large}) <= 200
    assert len({r.task for r in large}) >= 3


def test_rewrites_are_used_only_if_complete_and_anonymous(spark):
    """The replies are made up for the test."""
    whole = "".join(f'<i id="t{i}"></i>' for i in range(2))
    replies = {"plain": (f" {whole}\n", None), "fenced": (f"```html\n{whole}\n```", None), "open fence": (f"```\n{whole}", None),
               "failed": (whole, "timeout"), "null": (None, None), "twice": (whole + whole, None), "missing": ('<i id="t1">', None),
               "names": (whole + "Join ACME now", None), "fence only": ("```" + whole, None)}
    adverts = spark.createDataFrame([(k, "Acme") for k in [*replies, "absent"]] + [("no company", None)], "id string, company string")
    table = spark.createDataFrame([(k, *v) for k, v in replies.items()] + [("no company", whole, None)],
                                  "subject string, reply string, error string")
    got = {r.id: (r.body if r.reason is None else None, r.reason) for r in check_rewrites(adverts, table, ["t0", "t1"]).collect()}
    assert got == {"plain": (whole, None), "fenced": (whole, None), "open fence": (whole, None), "no company": (whole, None),
                   "failed": (None, "failed"), "null": (None, "failed"), "twice": (None, "elements"), "missing": (None, "elements"),
                   "names": (None, "names_company"), "fence only": (None, "elements"), "absent": (None, "no_answer")}


def test_classifier_held_out_accuracy(spark):
    closed = ["This job is no longer available", "Position filled, thank you", "Page not found",
              "Sorry, this posting has expired"]
    open_ = ["Apply now for this role", "Requirements: three years of experience",
             "Benefits include health cover", "Join our nursing team today"]
    rows = []
    for i in range(200):
        bad = i % 2 == 0
        text = (closed if bad else open_)[i % 4] + f" ref {i}"
        rows.append((f"u{i}", 200, f"<html><body><p>{text}</p></body></html>"))
    snaps = spark.createDataFrame(rows, "url string, status_code int, html string")
    calls = spark.createDataFrame(
        [(i, "soft_404", f"u{i}", "m", None, 1, "0.95" if i % 2 == 0 else "0.05", None) for i in range(200)],
        "call_id long, task string, subject string, model string, called_at timestamp, "
        "latency_ms int, reply string, error string")
    labelled = labelled_pages(snaps, calls)
    train = labelled.where(F.substring("url", -1, 1) != "7")
    test = labelled.where(F.substring("url", -1, 1) == "7")
    model = train_soft_404_classifier(train)
    pred = predict_soft_404(model, test.select("url", "text")).join(test, "url")
    acc = pred.select(F.avg((F.col("is_soft_404").cast("double") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.9
