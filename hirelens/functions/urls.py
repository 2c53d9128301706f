"""URL expressions: host extraction and canonical page keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-cased text between '://' and the next '/', '?', '#' or the end.

    Null when the URL has no '://'.
    """
    return F.when(url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)))


# Scheme (optional), host and path of the part of a URL before '?' or '#'.
_URL_PARTS = r"^([^?#]*?://)?([^/?#]*)([^?#]*)"


def canonical_page(url: Column) -> Column:
    """Canonical key of a viewed page.

    The URL is cut before its first '?' or '#', the host is lower-cased with
    one leading 'www.' removed, and '/' is appended unless it already ends in
    '/'. Scheme and path keep their case; text without a scheme is only cut
    and given its trailing '/'.
    """
    scheme = F.regexp_extract(url, _URL_PARTS, 1)
    host = F.regexp_extract(url, _URL_PARTS, 2)
    path = F.regexp_extract(url, _URL_PARTS, 3)
    joined = F.when(scheme != "", F.concat(scheme, F.regexp_replace(F.lower(host), r"^www\.", ""), path)) \
        .otherwise(F.concat(host, path))
    return F.regexp_replace(joined, r"(?<!/)\z", "/")
