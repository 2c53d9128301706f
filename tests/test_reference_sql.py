"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck_connection
from hirelens.plans import queries as Q
from hirelens.plans.reference_sql import BY_QUERY

SLOW = {"near_duplicate_descriptions"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, folder, con, name):
    result = getattr(Q, name)(spark, folder)
    problem = diff(result, con, BY_QUERY[name])
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", ["keep_qualified", "audit_published_posts", "sticky_arms",
                                  "post_status_history"])
def test_matches_reference_sql_mid_scale(spark, sf_mid, name):
    con = duck_connection(sf_mid)
    problem = diff(getattr(Q, name)(spark, sf_mid), con, BY_QUERY[name])
    assert problem is None, f"{name}: {problem}"
