"""Hand-derived cases for the row-level rules, run through the real expressions."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from hirelens.functions.text import clean_description, visible_text
from hirelens.functions.urls import canonical_page, url_host
from hirelens.operators import audit, enrich, screen

RUN = datetime(2026, 2, 16, 10, 30, tzinfo=timezone.utc)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


CLEAN = [
    (None, ""),
    ("A --- B", "A B"),
    ("a--b", "a--b"),
    ("a-*--b", "a---b"),
    ("C++ / C#, 5+ years", "C / C, 5 years"),
    ("$20.50/hr (100%)", "20.50/hr (100)"),
    (" Don't\n\tstop ", "Dont stop"),
    ("café_1 R&D", "café_1 R&D"),
    ("", ""),
]


def test_clean_description(spark):
    got = _one_col(spark, [c[0] for c in CLEAN], clean_description)
    assert got == [c[1] for c in CLEAN]


LOCATIONS = [
    ("Seattle, WA, US", "Seattle", "WA"),
    ("Provo, UT", "Provo", "UT"),
    ("Remote", None, None),
    ("WA, US", "WA", "US"),
    (" Austin ,, TX ", "Austin", "TX"),
    ("", None, None),
    (None, None, None),
]


def test_parse_locations(spark):
    df = spark.createDataFrame([(i, l[0]) for i, l in enumerate(LOCATIONS)], "i int, location string")
    rows = enrich.parse_locations(df).orderBy("i").select("city", "region", "country").collect()
    assert [(r.city, r.region) for r in rows] == [(l[1], l[2]) for l in LOCATIONS]
    assert {r.country for r in rows} == {"US"}


SCORES = [
    (200, "0.5", 0.5, 0), (200, " 0.51\n", 0.51, 1), (200, "1e-1", 0.1, 0), (200, ".5", 0.5, 0),
    (200, "unsure", None, None), (200, "0.9d", None, None), (200, "85", None, None),
    (200, "nan", None, None), (200, "-0.1", None, None), (200, "", None, None),
    (200, "Probability: 0.8", None, None), (203, "0.05", 0.05, 1), (404, "unsure", None, 1),
    (None, None, None, None), (None, "0.9", 0.9, 1),
]


def test_scores_and_verdicts(spark):
    df = spark.createDataFrame([(i, s[0], s[1]) for i, s in enumerate(SCORES)],
                               "i int, response_code int, reply string")
    out = audit.flag_invalid(df.withColumn("prob_soft_404", audit.score_of(F.col("reply"))))
    rows = out.orderBy("i").collect()
    assert [(r.prob_soft_404, r.is_invalid) for r in rows] == [(s[2], s[3]) for s in SCORES]


def test_visible_text_rules(spark):
    pages = [
        "<h2>Basic Qualifications</h2><ul><li>One</li></ul>",
        "<p>3 YEARS OF practice</p>",
        "<h2>What you&#39;ll need</h2>",
        '<script>var k="qualifications";</script><!-- qualifications -->',
        "<h2>What you’ll bring</h2>",
        "<p>years <b>of</b> work</p>",
        "<p>Fish &amp chips &lt;b&gt; &amp;lt;</p>",
        "",
        None,
    ]
    texts = _one_col(spark, pages, visible_text)
    assert texts[2] == "what you'll need"
    assert texts[5] == "years  of  work"
    assert texts[6] == "fish & chips <b> &lt;"
    assert texts[7] == "" and texts[8] is None
    df = spark.createDataFrame([(f"u{i}", 200, p) for i, p in enumerate(pages)],
                               "url string, status_code int, html string")
    flags = {r.url: (r.qualifications, r.matched) for r in screen.flag_keywords(df).collect()}
    assert flags["u0"] == (1, "qualifications")
    assert flags["u1"] == (1, "years of")
    assert flags["u2"] == (1, "what you'll need")
    assert [flags[f"u{i}"][0] for i in (3, 4, 5, 6, 7, 8)] == [0] * 6


def test_unreadable_pages_never_qualify(spark):
    html = "<p>Qualifications</p>"
    df = spark.createDataFrame([("a", 404, html), ("b", None, html), ("c", 203, html), ("d", 500, None)],
                               "url string, status_code int, html string")
    flags = {r.url: r.qualifications for r in screen.flag_keywords(df).collect()}
    assert flags == {"a": 0, "b": 0, "c": 1, "d": 0}


def test_canonical_page_and_host(spark):
    urls = ["https://WWW.Site.example/a/b?x=1#y", "https://site.example/a/b", "https://site.example",
            "http://www.www.site.example/p/", "no-scheme/path", None]
    assert _one_col(spark, urls, canonical_page) == [
        "https://site.example/a/b/", "https://site.example/a/b/", "https://site.example/",
        "http://www.site.example/p/", "no-scheme/path/", None]
    assert _one_col(spark, urls, url_host) == [
        "www.site.example", "site.example", "site.example", "www.www.site.example", None, None]


def _adverts(spark, rows):
    return spark.createDataFrame(rows, "id string, title string, company string, location string, "
                                       "description string, job_url_direct string")


def test_anonymize_employer(spark):
    rows = [
        ("a", "T", "Acme", "X", "Acme is hiring. acme pays. ACMEACME!\nAcme too", "u"),
        ("b", "T", None, "X", "Acme is hiring", "u"),
        ("c", "T", "", "X", "Acme is hiring", "u"),
        ("d", "T", "A.c (m) e$1", "X", "We are A.C (M) E$1. a.c (m) e$1 rocks", "u"),
        ("e", "T", "Acme", "X", None, "u"),
        ("f", "T", "hiring", "X", "Hiring now. We are hiring!", "u"),
    ]
    got = {r.id: r.description_anon for r in enrich.anonymize_employer(_adverts(spark, rows)).collect()}
    assert got["a"] == ("The hiring company is hiring. The hiring company pays. "
                        "The hiring companythe hiring company!\nThe hiring company too")
    assert got["b"] == "Acme is hiring" and got["c"] == "Acme is hiring"
    assert got["d"] == "We are the hiring company. The hiring company rocks"
    assert got["e"] is None
    assert got["f"] == "The hiring company now. We are the hiring company!"


def test_format_and_treatments(spark):
    text = ("Intro & <b>stuff</b>\r\n\r\n## Basic Qualifications\n- 5+ years\n* Teamwork\n\n"
            "- After blank\n-not a bullet\n# Perks\n- Pay")
    rows = [("a", "Baker \"Lead\"", "Acme", "Seattle, WA, US", text, "u"),
            ("b", None, "Acme", None, None, "u"),
            ("c", "T", "Acme", "Remote", "No list here", "u")]
    df = enrich.anonymize_employer(_adverts(spark, rows))
    formatted = {r.id: r.job_html for r in enrich.format_descriptions(df).collect()}
    assert formatted["a"] == (
        "<h2>Baker \"Lead\" - Seattle, WA</h2><p>Intro &amp; &lt;b&gt;stuff&lt;/b&gt;</p>"
        "<h3>Basic Qualifications</h3><ul><li>5+ years</li><li>Teamwork</li><li>After blank</li></ul>"
        "<p>-not a bullet</p><h3>Perks</h3><ul><li>Pay</li></ul>")
    assert formatted["b"] == "<h2> - </h2>"
    treatments = spark.createDataFrame(
        [(0, "treat0", "", False), (1, "treat1", "Apply <now>", False), (4, "treat4", "Boxed", True),
         (2, "treat2", "Two", False), (3, "treat3", "Three", False)],
        "treatment_group int, element_id string, text string, boxed boolean")
    treated = {r.id: r for r in enrich.insert_treatments(enrich.format_descriptions(df), treatments).collect()}
    a = treated["a"]
    assert a.anchor_found
    start = a.job_html.index('<div class="treatments">')
    assert a.job_html[:start].endswith("<li>After blank</li></ul>")
    block_end = a.job_html.index("</div></div>", start) + len("</div></div>")
    assert a.job_html[:start] + a.job_html[block_end:] == formatted["a"]
    for n in range(5):
        assert a.job_html.count(f'id="treat{n}"') == 1
    assert "Apply &lt;now&gt;" in a.job_html and 'class="treatment boxed"' in a.job_html
    assert a.job_html.count("<div") == a.job_html.count("</div>")
    assert not treated["c"].anchor_found and treated["c"].job_html.startswith(formatted.get("c", "<h2>T"))


def test_jsonld_and_drafts(spark):
    rows = [("a", 'Chef "Lead" </script>', "Acme", "Seattle, WA, US", "Cook --- things", "https://x/1"),
            ("b", "Baker", None, None, None, "https://x/2")]
    treatments = spark.createDataFrame([(0, "treat0", "", False)],
                                       "treatment_group int, element_id string, text string, boxed boolean")
    out = enrich.build_drafts(enrich.enrich_adverts(_adverts(spark, rows), treatments, RUN), "<p>pre</p>")
    got = {r.id: r for r in out.collect()}
    script = got["a"].content.split("<!-- wp:html -->", 1)[1].split("<!-- /wp:html -->")[0]
    assert script.startswith('<script type="application/ld+json">') and script.endswith("</script>")
    body = script[len('<script type="application/ld+json">'):-len("</script>")]
    assert "</" not in body
    doc = json.loads(body)
    assert doc["title"] == 'Chef "Lead" </script>' and doc["description"] == "Cook things"
    assert doc["datePosted"] == "2026-02-16" and doc["validThrough"] == "2026-04-17"
    assert doc["jobLocation"]["address"] == {"@type": "PostalAddress", "addressCountry": "US",
                                             "addressLocality": "Seattle", "addressRegion": "WA"}
    assert doc["identifier"]["value"] == "a"
    doc_b = json.loads(got["b"].content.split('ld+json">', 1)[1].split("</script>")[0])
    assert "name" not in doc_b["hiringOrganization"] and "addressLocality" not in doc_b["jobLocation"]["address"]
    payload = json.loads(got["a"].payload)
    assert payload == {"title": 'Chef "Lead" </script> - Seattle, WA, US', "content": got["a"].content,
                       "status": "draft", "meta": {"footnotes": "https://x/1"}}
    assert got["b"].title == "Baker - " and "<p>pre</p>" in got["b"].content
