"""The listing data source reads every page, keeps failed attempts, and feeds the post reader.

The site below is made up for the test: 250 posts, page 2 fails once.
"""

from __future__ import annotations

import json
import sys

import pytest
from pyspark import cloudpickle

from hirelens.sources.listing_api import listing_source
from hirelens.sources.posts import listing_quarantine, read_site_posts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSTS = 250


def made_up_site():
    calls = {"page2": 0}

    def get(status, page, per_page):
        pages = -(-POSTS // per_page)
        if page == 2 and calls["page2"] == 0:
            calls["page2"] += 1
            return 500, None, None, "<html>busy</html>"
        if page > pages:
            return 400, None, None, json.dumps({"code": "rest_post_invalid_page_number"})
        ids = range((page - 1) * per_page, min(page * per_page, POSTS))
        body = [{"id": i, "status": status, "date": "2026-01-10T09:00:00",
                 "link": f"https://site.example/p/{i}/", "title": {"rendered": f"Job {i}"},
                 "meta": {"footnotes": f"https://emp.example/{i}" if i % 3 else ""}} for i in ids]
        return 200, POSTS, pages, json.dumps(body)
    return get


def test_reads_every_page(spark):
    spark.dataSource.register(listing_source(made_up_site, name="made_up_listing"))
    pages = (spark.read.format("made_up_listing").option("status", "publish")
             .option("backoff", "0").load())
    rows = pages.collect()
    assert sorted({r.page for r in rows}) == [1, 2, 3]
    assert any(r.http_status == 500 for r in rows)
    posts = read_site_posts(pages, "publish")
    assert posts.count() == POSTS
    assert listing_quarantine(pages).where("reason = 'http_status'").count() >= 1


def busy_site():
    return lambda status, page, per_page: (429, None, None, "slow down")


def test_an_unknown_number_of_pages_is_an_error(spark):
    spark.dataSource.register(listing_source(busy_site, name="busy_listing"))
    with pytest.raises(Exception, match="number of pages is unknown"):
        spark.read.format("busy_listing").option("backoff", "0").load().collect()
