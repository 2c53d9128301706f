"""Listings and export records: strict JSON, typed keys and what is set apart."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from hirelens.functions.jsontext import allow_repeated_keys, json_value, kind_of
from hirelens.sources.boards import read_postings, unreadable_records
from hirelens.sources.posts import listed_posts, listing_quarantine


def parses(text):
    def refuse(name):
        raise ValueError(name)
    try:
        json.loads(text, parse_constant=refuse)
    except ValueError:
        return False
    return True


def test_json_is_exactly_one_value(spark):
    rng = random.Random(8)
    whole = ['[{"id": 1, "a": [true, null]}, 2.5e3]', '{"a": {"b": "}] \\\\\\" x"}, "a": 1}', '"[\\u00e9"', "null", " [ ] "]
    texts = ["", "[1] x", "[] <html>", "1],[2", '1},{"value":2', "1,2", "['a']", "[NaN]", '"a\tb"', "01", *whole]
    for _ in range(500):
        t = list(rng.choice(whole))
        for _ in range(rng.randint(1, 3)):
            t[rng.randrange(len(t))] = rng.choice(['', '"', "]", "}", "[", "{", ",", ":", "1", "'", " ", "]]", "\\"])
        texts.append("".join(t))
    allow_repeated_keys(spark)
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = frame.select("t", json_value(F.col("t")).isNotNull().alias("ok")).collect()
    assert [(r.t, r.ok) for r in got if r.ok != parses(r.t)] == []


def page(i, body, status=200):
    return (i, None, "publish", 1, 100, status, None, body)


def test_listings_with_trailing_text_are_set_apart_and_repeated_keys_are_not(spark):
    bodies = ['[{"id": 1, "status": "draft", "status": "publish"}]', "[1] x", "[] <html>", '{"code": "x", "code": "y"}', "[]", "[{"]
    rows = [page(i, b) for i, b in enumerate(bodies)] + [page(10, "[]", 500), page(11, "[]", None)]
    pages = spark.createDataFrame(rows, "request_id long, requested_at timestamp, status_param string, page int, per_page int, "
                                        "http_status int, total_header long, body string")
    reasons = {r.request_id: r.reason for r in listing_quarantine(pages).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "not_array", 5: "not_json", 10: "http_status", 11: "http_status"}
    assert [(r.post_id, r.status) for r in listed_posts(pages).collect()] == [(1, "publish")]


@pytest.fixture()
def exports(spark):
    def row(i, **record):
        return i, "indeed", None, json.dumps({"id": "a"} | record)
    rows = [row(1, company="", title=5, date_posted="2026-02-30", is_remote="yes", min_amount="52000.5", max_amount=7),
            row(2, date_posted="2026-02-28", is_remote=False, min_amount="$5", max_amount="1.", Company="x"),
            row(3, date_posted="2026-2-8", min_amount=1.5, max_amount=True, interval="year\n"),
            (4, "google", None, '["id"]'), (5, "google", None, '{"id": "a"'), (6, "google", None, None), row(7, id=""), row(8, id=7),
            row(9, id=None), (10, "google", None, '{"id": "x", "id": "y"}'), (11, "google", None, '{"id": "x"} {}')]
    return spark.createDataFrame(rows, "record_id long, site string, exported_at timestamp, record string")


def test_records_are_typed_by_key(exports):
    rows = {r.record_id: r for r in read_postings(exports).collect()}
    assert sorted(rows) == [1, 2, 3, 10] and rows[10].id == "y"
    values = [(r.company, r.title, str(r.date_posted), r.is_remote, r.min_amount, r.max_amount) for r in (rows[1], rows[2], rows[3])]
    assert values == [("", None, "None", None, 52000.5, 7.0), (None, None, "2026-02-28", False, None, None),
                      (None, None, "None", None, 1.5, None)]
    assert rows[3].interval == "year\n"


def test_unreadable_records_keep_their_reason(exports):
    got = {r.record_id: r.reason for r in unreadable_records(exports).collect()}
    assert got == {4: "not_object", 5: "not_json", 6: "not_json", 7: "no_id", 8: "no_id", 9: "no_id", 11: "not_json"}
