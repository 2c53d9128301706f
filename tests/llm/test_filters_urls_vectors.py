"""Filter interactions, URL rules and hard negatives against brute force, on made-up rows."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import diff
from hirelens.llm import filter_audit, hard_negatives, url_filter


def duck(**tables: pd.DataFrame) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(f"{name}_rows", frame)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    return con


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "SHOUT", "a|b", "word " * 60, " ".join(f"w{i}" for i in range(70)), "x" * 200_000,
             " ".join(f"w{i % 40}" for i in range(60)), "É ÀÉ" * 20, " ".join(f"C{i}" for i in range(80)) + " $5"]
    rows = [(i, rng.choice(texts), rng.choice([None, "", "a", "b b"]), "clash") for i in range(150)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part string")


@pytest.fixture(scope="module")
def labels(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, 0, 1]), rng.choice([None, 0, 1])) for i in range(0, 160, 2)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_filter_interactions_equal_counting_every_order(documents, labels):
    counts = filter_audit.failure_counts(documents, labels)
    got = filter_audit.filter_interactions(counts, "ABCDE")
    con = duck(documents=documents.toPandas(), labels=labels.toPandas())
    assert got.count() == 3 * 120 * 5
    assert diff(got, con, filter_audit.FILTER_INTERACTIONS_SQL) is None


def test_exactly_one_of_equal_texts_is_no_copy(spark, labels):
    rows = [(None, "t"), (None, "t"), (4, "t"), (4, "t"), (7, "u"), (None, "v"), (None, "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    repeated = labels.unionByName(labels)
    cells = {r.fails: r.docs for r in filter_audit.failure_counts(docs, repeated, {"A": F.lit(False)}).collect()}
    assert cells == {0: 3, 2: 4}


def test_no_documents_give_no_steps(documents, labels):
    counts = filter_audit.failure_counts(documents.limit(0), labels.limit(0))
    assert filter_audit.filter_interactions(counts, "ABCDE").collect() == []


def test_every_subset_of_filters_leaves_what_fails_none_of_it():
    cells = np.random.default_rng(1).integers(0, 9, (3, 16, 2))
    states = filter_audit.survivors(cells)
    for on in range(16):
        assert (states[:, on] == cells[:, [s for s in range(16) if not s & on]].sum(axis=1)).all()


URLS = [None, "", "no scheme", "http://", "http://NET", "http://a.NET/x?q=/y#z", "https://example.net/en/1", "x://example.net/en",
        "http://xexample.net/en/", "http://www.example.net/en/a/b", "http://example.net?/en/", "http://example.com/de/#a",
        "http://é.example.com/de/ä", "http://org/fr/", "http://a..org/fr/", "http://net:80/", "a://b://net/", "http://net/\nx",
        "http://example.com/" + "long/" * 20_000]


def test_urls_are_judged_by_the_longest_rule(spark):
    rng = random.Random(5)
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
             ("a.net", "", "allow"), ("", "", "block"), ("example.com", "/long/long/l", "block"), ("net", "/x/", "allow")]
    urls = URLS + [f"http://{rng.choice(['a.', 'b.a.', ''])}{rng.choice(['net', 'example.net', 'org', 'com'])}{rng.choice(['', '/', '/x/', '/en/', '/fr/y'])}"
                   for _ in range(200)]
    pages = pd.DataFrame({"page_id": [None, *range(1, len(urls))], "url": urls}).astype({"page_id": "Int64"})
    con = duck(pages=pages, rules=pd.DataFrame(rules, columns=["host", "path", "verdict"]))
    frame = spark.createDataFrame([(None if i == 0 else i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([*rules, rules[0], (None, "/", "block")], "host string, path string, verdict string")
    assert diff(url_filter.judge_urls(frame, listed), con, url_filter.JUDGE_URLS_SQL) is None
    unlisted = url_filter.judge_urls(frame, listed.limit(0), "block").collect()
    assert len(unlisted) == len(urls) and all(r.rule is None and r.verdict == "block" for r in unlisted)
    assert url_filter.judge_urls(frame.limit(0), listed).collect() == []


@pytest.mark.parametrize("most_blocks", [1, 1 << 21])
def test_the_filter_never_misses_an_entry(spark, most_blocks):
    listed = spark.range(3000).select(F.xxhash64("id").alias("h"))
    bloom = url_filter.blocked_bloom_filter(listed, "h", 3000, most_blocks)
    assert url_filter.may_contain(bloom, np.array([r.h for r in listed.collect()])).all()
    others = np.array([r.h for r in spark.range(10_000, 30_000).select(F.xxhash64("id").alias("h")).collect()])
    assert url_filter.may_contain(bloom, others).mean() < 0.02 or most_blocks == 1


def clusters(n: int, width: int = 6) -> pd.DataFrame:
    """Tight groups far apart, with equal vectors, ties and rows that take no part."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, width))
    v = centres[rng.integers(0, 8, n)] + rng.normal(scale=0.05, size=(n, width))
    v[10:200] = v[9]
    rows = pd.DataFrame({"vec_id": np.arange(n), "embedding": list(v.astype(np.float32)), "label": rng.integers(0, 4, n)})
    rows["embedding"] = [[float(x) for x in e] for e in rows["embedding"]]
    for i, bad in enumerate([None, [float("nan")] * width, [float("inf")] * width, [None] * width]):
        rows.at[300 * (i + 1), "embedding"] = bad
    rows["label"] = rows["label"].astype("Int64")
    rows.loc[50, "label"] = pd.NA
    return rows


SCHEMA = "vec_id long, embedding array<double>, label int"


def as_frame(spark, rows: pd.DataFrame):
    return spark.createDataFrame([(int(i), e, None if pd.isna(x) else int(x)) for i, e, x in rows.itertuples(index=False)], SCHEMA)


@pytest.mark.parametrize("leaf_rows", [40, 5000])
def test_hard_negatives_equal_comparing_all_rows(spark, leaf_rows):
    rows = clusters(2500)
    frame = as_frame(spark, rows)
    odd = spark.createDataFrame([(None, [1.0] * 6, 1)], SCHEMA).unionByName(frame.limit(30)).unionByName(frame)
    got = hard_negatives.hard_negatives(odd.withColumn("v", F.lit(1)), F.col("vec_id") % 100 == 0, leaf_rows=leaf_rows)
    con = duckdb.connect()
    con.register("vectors", frame.toArrow())
    assert got.count() > 100
    assert diff(got, con, hard_negatives.HARD_NEGATIVES_SQL) is None


def test_searches_skip_leaves_outside_their_ring(spark):
    vectors = hard_negatives.usable_vectors(as_frame(spark, clusters(2500)))
    tree = hard_negatives.build_index(vectors, leaf_rows=100).tree
    q = np.array([r.v for r in vectors.limit(20).collect()])
    own = (q * q).sum(1)
    visits = sum(len(at) for _, at in tree.reached(q, 0.95 * own, own))
    assert tree.leaves > 8 and visits < 0.5 * tree.leaves * len(q)


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.5, 0.5], 2), (3, [], 2), (4, [0.1, 9.0], None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") == 0).collect() == []
