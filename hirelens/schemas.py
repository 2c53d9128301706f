"""Declared schemas of the landed tables.

Every source reads with one of these, so empty or all-null inputs keep their
types and a changed export fails loudly instead of shifting columns.
"""

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE, _B = T.TimestampType(), T.DateType(), T.BooleanType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


JOB_SEARCHES = _schema(("search_id", _L), ("occupation", _S), ("location", _S),
                       ("earliest_date_text", _S), ("requested_at", _TS))

JOB_POSTINGS = _schema(
    ("id", _S), ("site", _S), ("job_url", _S), ("job_url_direct", _S), ("title", _S),
    ("company", _S), ("location", _S), ("date_posted", _DATE), ("job_type", _S),
    ("is_remote", _B), ("min_amount", _D), ("max_amount", _D), ("interval", _S),
    ("currency", _S), ("description", _S), ("company_url", _S), ("scraped_at", _TS))

PAGE_FETCHES = _schema(("fetch_id", _L), ("url", _S), ("fetched_at", _TS), ("status_code", _I),
                       ("content_type", _S), ("html", _S), ("error", _S), ("elapsed_ms", _I))

POST_PAGES = _schema(("request_id", _L), ("requested_at", _TS), ("status_param", _S),
                     ("page", _I), ("per_page", _I), ("http_status", _I),
                     ("total_header", _L), ("body", _S))

MODEL_CALLS = _schema(("call_id", _L), ("task", _S), ("subject", _S), ("model", _S),
                      ("called_at", _TS), ("latency_ms", _I), ("reply", _S), ("error", _S))

PAGE_VIEWS = _schema(("view_id", _L), ("ts", _TS), ("received_at", _TS), ("visitor_ip", _S),
                     ("user_agent", _S), ("referrer", _S), ("page_url", _S))

ARM_REQUESTS = _schema(("request_id", _L), ("created_at", _TS), ("ip", _S), ("survey_id", _L),
                       ("treatment_group", _I), ("post_url", _S), ("job_ad_url", _S),
                       ("response", _S))

TREATMENTS = _schema(("treatment_group", _I), ("element_id", _S), ("text", _S), ("boxed", _B))

DRAFT_RECEIPTS = _schema(("receipt_id", _L), ("posting_id", _S), ("sent_at", _TS),
                         ("http_status", _I), ("post_id", _L), ("body", _S))

STATUS_UPDATES = _schema(("update_id", _L), ("post_id", _L), ("sent_at", _TS),
                         ("http_status", _I), ("body", _S))

APPLY_CLICKS = _schema(("click_id", _L), ("view_id", _L), ("clicked_at", _TS), ("visitor_ip", _S),
                       ("page_url", _S))

BOARD_EXPORTS = _schema(("record_id", _L), ("site", _S), ("exported_at", _TS), ("record", _S))

PAGE_RESPONSES = _schema(("url", _S), ("status_code", _I), ("html", _S), ("error", _S))

MODEL_REPLIES = _schema(("reply_id", _L), ("task", _S), ("subject", _S), ("reply", _S), ("error", _S))

# Tables that jobs keep for themselves.
STATUS_OBSERVATIONS = _schema(("post_id", _L), ("day", _DATE), ("status", _S), ("requested_at", _TS), ("request_id", _L))

STATUS_HISTORY = _schema(("post_id", _L), ("status", _S), ("valid_from", _DATE), ("last_seen", _DATE), ("valid_to", _DATE),
                         ("version", _L), ("removed", _B))

TABLES = {
    "job_searches": JOB_SEARCHES,
    "job_postings": JOB_POSTINGS,
    "page_fetches": PAGE_FETCHES,
    "post_pages": POST_PAGES,
    "model_calls": MODEL_CALLS,
    "page_views": PAGE_VIEWS,
    "arm_requests": ARM_REQUESTS,
    "treatments": TREATMENTS,
    "draft_receipts": DRAFT_RECEIPTS,
    "status_updates": STATUS_UPDATES,
    "apply_clicks": APPLY_CLICKS,
    "board_exports": BOARD_EXPORTS,
    "page_responses": PAGE_RESPONSES,
    "model_replies": MODEL_REPLIES,
}
