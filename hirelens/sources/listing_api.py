"""A Spark data source for the publishing site's post-listing API.

The reader asks for page 1 once to learn how many pages a listing has, then
reads every page in its own input partition, so a listing of any length is
read in parallel and completely. Each request becomes one row shaped like the
landed ``post_pages`` table, failed attempts included; a page answering 429 or 5xx
is retried a bounded number of times. Reading fails if the number of pages cannot be
learned. ``sources.posts`` parses the rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from hirelens.schemas import POST_PAGES

# ``get(status, page, per_page) -> (http_status, total_posts, total_pages, body)``.
ListingClientFactory = Callable[[], Callable[[str, int, int], tuple]]

PER_PAGE = 100
RETRIES = 2


class _Page(InputPartition):
    def __init__(self, page: int):
        self.page = page


def listing_source(make_client: ListingClientFactory, name: str = "post_listing"):
    """A data source class, registered under ``name``, that reads through ``make_client``.

    Options: ``status`` (default 'publish'), ``per_page`` (100), ``retries`` (2),
    ``backoff`` seconds (1.0).
    """

    class PostListingReader(DataSourceReader):
        def __init__(self, options):
            self.status = options.get("status", "publish")
            self.per_page = int(options.get("per_page", PER_PAGE))
            self.retries = int(options.get("retries", RETRIES))
            self.backoff = float(options.get("backoff", 1.0))

        def partitions(self):
            get = make_client()
            for attempt in range(self.retries + 1):
                http_status, _, total_pages, _ = get(self.status, 1, self.per_page)
                if http_status == 200:
                    return [_Page(p) for p in range(1, max(int(total_pages or 1), 1) + 1)]
                time.sleep(self.backoff * (2 ** attempt))
            raise ConnectionError(f"the number of pages is unknown: page 1 answered {http_status}")

        def read(self, partition):
            from hirelens.sources.fetch import stable_id
            get = make_client()
            for attempt in range(self.retries + 1):
                at = datetime.now(timezone.utc)
                try:
                    http_status, total, _, body = get(self.status, partition.page, self.per_page)
                except Exception as exc:  # a failed request is kept as a row with no body
                    http_status, total, body = None, None, f"{type(exc).__name__}: {exc}"
                yield (stable_id("listing", self.status, partition.page, at.isoformat()), at,
                       self.status, partition.page, self.per_page, http_status,
                       int(total) if total is not None else None, body or "")
                if http_status is not None and http_status < 500 and http_status != 429:
                    return
                time.sleep(self.backoff * (2 ** attempt))

    class PostListingSource(DataSource):
        @classmethod
        def name(cls):
            return name

        def schema(self):
            return POST_PAGES

        def reader(self, schema):
            return PostListingReader(self.options)

    return PostListingSource
