"""One function per named query: ``fn(spark, base_dir) -> DataFrame``.

``base_dir`` holds the landed tables as ``<name>.parquet``. Each function reads
the whole tables it needs and returns the query's columns. Functions that
write (merges, exports, streams) put their tables in a fresh folder under the
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.timeutil import utc_date
from hirelens.operators import audit as audit_ops
from hirelens.operators import effects, enrich, experiment, history, reports, screen, views
from hirelens.operators.upsert import (POSTING_COLUMNS, SNAPSHOT_COLUMNS, current_postings,
                                       current_snapshots, merge_postings, merge_snapshots)
from hirelens.plans import audit as audit_plan
from hirelens.session import new_run_dir
from hirelens.sources import boards
from hirelens.sources.posts import blank_links_to_null as blank_footnotes
from hirelens.sources.posts import listing_quarantine as quarantine
from hirelens.sources.posts import read_site_posts as site_posts
from hirelens.sources.recorded import recorded_pages, recorded_replies
from hirelens.sources.tables import read_table


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _adverts(spark, base):
    return current_postings(_t(spark, base, "job_postings"))


def _snapshots(spark, base):
    return current_snapshots(_t(spark, base, "page_fetches"))


def _qualified(spark, base):
    adverts, fetches = _adverts(spark, base), _t(spark, base, "page_fetches")
    links = current_postings(_t(spark, base, "job_postings"), ["job_url_direct"])
    return screen.keep_qualified(adverts, current_snapshots(screen.linked_fetches(fetches, links)))


# Adverts and snapshots -------------------------------------------------------

def read_postings(spark: SparkSession, base: str) -> DataFrame:
    """Typed adverts of the boards' latest export files; unreadable lines are stored apart with the reason."""
    exports = _t(spark, base, "board_exports")
    boards.unreadable_records(exports).write.parquet(new_run_dir(spark, "unreadable_records"))
    return boards.read_postings(exports)


def upsert_postings(spark: SparkSession, base: str) -> DataFrame:
    """Merge all scrapes into a fresh current-advert table, rerun the merge, return it."""
    root = new_run_dir(spark, "current_postings")
    scrapes = _t(spark, base, "job_postings")
    merge_postings(spark, root, scrapes)
    return merge_postings(spark, root, scrapes).select(
        *POSTING_COLUMNS, "first_scraped_at", "scrape_count")


def upsert_page_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Merge the fetch log into a fresh snapshot table, rerun the merge, return it."""
    root = new_run_dir(spark, "page_snapshots")
    fetches = _t(spark, base, "page_fetches")
    merge_snapshots(spark, root, fetches)
    return merge_snapshots(spark, root, fetches).select(*SNAPSHOT_COLUMNS)


def with_direct_link(spark, base):
    """Landed advert rows whose employer link is not null (empty strings pass), repeats kept."""
    return screen.with_direct_link(_t(spark, base, "job_postings")).select(
        "id", "site", "job_url_direct", "title", "company", "location", "scraped_at")


def attach_pages(spark, base):
    """Each current advert once, with the status, HTML and error of its link's latest snapshot."""
    return screen.attach_pages(_adverts(spark, base).select("id", "job_url_direct"),
                               _snapshots(spark, base)) \
        .select("id", "job_url_direct", "fetch_id", "status_code", "html", "error")


def extract_text(spark, base):
    """Lower-cased visible text of every distinct fetch that has HTML."""
    f = _t(spark, base, "page_fetches").where(F.col("html").isNotNull()) \
        .dropDuplicates(["fetch_id"])
    return screen.extract_text(f).select("fetch_id", "url", "text")


def flag_keywords(spark, base):
    """Per snapshot URL: whether the readable page names a qualifications phrase, and which first."""
    return screen.flag_keywords(_snapshots(spark, base))


def keep_qualified(spark, base):
    """Current adverts whose page passes the screen, with that page as original_html."""
    return _qualified(spark, base).select("id", "job_url_direct", "qualifications", "original_html")


def count_qualified(spark, base):
    """One row: qualified adverts and current adverts with a link."""
    return screen.count_qualified(_adverts(spark, base), _snapshots(spark, base))


def screen_failures(spark, base):
    """Adverts with a link that did not qualify, and why.

    The reason is no snapshot, failed, HTTP error, empty page or no keyword.
    """
    return screen.screen_failures(_adverts(spark, base), _snapshots(spark, base))


def keyword_hit_breakdown(spark, base):
    """Per screening phrase: readable pages containing it and pages where it is the first hit."""
    return screen.keyword_hit_breakdown(_snapshots(spark, base))


# Searches --------------------------------------------------------------------


# Enrichment ------------------------------------------------------------------

def clean_descriptions(spark, base):
    """Per current advert: the description cleaned for structured data."""
    return enrich.clean_descriptions(_adverts(spark, base)).select("id", "description_clean")


def parse_locations(spark, base):
    """Per current advert: city and region from the location, country US."""
    return enrich.parse_locations(_adverts(spark, base)).select("id", "city", "region", "country")


def anonymize_employer(spark, base):
    """Per current advert: the description with the company named neutrally."""
    return enrich.anonymize_employer(_adverts(spark, base)).select("id", "description_anon")


def format_descriptions(spark, base):
    """Per qualified advert: the anonymised text as an HTML fragment under a title header."""
    return enrich.format_descriptions(enrich.anonymize_employer(_qualified(spark, base))) \
        .select("id", "job_html")


def insert_treatments(spark, base):
    """Per qualified advert: the HTML with the hidden treatment block after the qualifications list."""
    formatted = enrich.format_descriptions(enrich.anonymize_employer(_qualified(spark, base)))
    return enrich.insert_treatments(formatted, _t(spark, base, "treatments")) \
        .select("id", "job_html", "anchor_found")


# Audit -----------------------------------------------------------------------

def read_site_posts(spark, base):
    """Posts listed as published on the latest listing date, one per post id."""
    return site_posts(_t(spark, base, "post_pages"), "publish")


def listing_quarantine(spark, base):
    """Listing responses that yield no posts, with the reason."""
    return quarantine(_t(spark, base, "post_pages"))


def blank_links_to_null(spark, base):
    """Published posts with an exactly empty footnote turned into null."""
    return blank_footnotes(site_posts(_t(spark, base, "post_pages"), "publish")) \
        .select("post_id", "footnote")


def parse_scores(spark, base):
    """Soft-404 model calls with the reply parsed into a probability or null."""
    return audit_ops.parse_scores(_t(spark, base, "model_calls")).select(
        "call_id", "subject", "called_at", "prob_soft_404")


def _audit(spark, base):
    return audit_plan.audit_published_posts(_t(spark, base, "post_pages"),
                                            _t(spark, base, "page_fetches"),
                                            _t(spark, base, "model_calls"))


def audit_published_posts(spark, base):
    """Run the audit into a fresh folder and return each published post's verdict."""
    out = new_run_dir(spark, "audit")
    return audit_plan.run_audit(spark, out, _t(spark, base, "post_pages"),
                                _t(spark, base, "page_fetches"), _t(spark, base, "model_calls"))


def flag_invalid(spark, base):
    """Per published post: response code, soft-404 probability and the three-valued verdict."""
    return _audit(spark, base).select("post_id", "response_code", "prob_soft_404", "is_invalid")


def select_expired(spark, base):
    """Ids of published posts whose verdict is invalid."""
    return audit_ops.select_expired(_audit(spark, base))


def retire_expired_posts(spark, base):
    """Per post that the stored audit marks invalid: whether setting it private succeeded, failed or is pending."""
    return audit_plan.retire_expired_posts(audit_published_posts(spark, base), _t(spark, base, "status_updates"))


def repeated_footnotes(spark, base):
    """Employer links carried by two or more published posts."""
    posts = blank_footnotes(site_posts(_t(spark, base, "post_pages"), "publish"))
    return reports.repeated_footnotes(posts)


def post_status_history(spark, base):
    """Stretches of unchanged status per post: all earlier listings merged first, then the latest day's."""
    root, pages = new_run_dir(spark, "post_history"), _t(spark, base, "post_pages")
    day = utc_date(F.col("requested_at"))
    latest = pages.select(F.max(day)).scalar()
    history.merge_history(spark, root, pages.where(day < latest))
    return history.merge_history(spark, root, pages.where(day == latest))


def post_lifetimes(spark, base):
    """Per post that was published: when it went live, when it turned private, days live."""
    return history.post_lifetimes(history.post_status_history(_t(spark, base, "post_pages")))


def post_funnel(spark, base):
    """Per created post: its advert, publication, views, apply clicks and retirement."""
    return history.post_funnel(
        _t(spark, base, "draft_receipts"), current_postings(_t(spark, base, "job_postings"), ["site"]),
        _t(spark, base, "post_pages"), _t(spark, base, "page_views"), _t(spark, base, "apply_clicks"))


def link_health_by_host(spark, base):
    """Per hiring host: snapshot counts by health class and the share of dead links."""
    return reports.link_health_by_host(_snapshots(spark, base), _t(spark, base, "model_calls"))


def fetch_error_summary(spark, base):
    """Fetch outcomes per hiring host and outcome class."""
    return reports.fetch_error_summary(_t(spark, base, "page_fetches"))


def page_size_percentiles(spark, base):
    """Per hiring host: page count, approximate median and 95th-percentile size, maximum."""
    return reports.page_size_percentiles(_snapshots(spark, base))


def model_call_stats(spark, base):
    """Per task and model: calls, errors, unusable replies, subjects and latency percentiles."""
    return reports.model_call_stats(_t(spark, base, "model_calls"))


def rewrite_treatment_check(spark, base):
    """Per advert: whether its latest model rewrite holds all treatment elements and no code fence."""
    return reports.rewrite_treatment_check(_t(spark, base, "model_calls"))


def draft_receipt_ledger(spark, base):
    """Per advert: draft-creation attempts, creations, post ids and whether it was posted twice."""
    return reports.draft_receipt_ledger(_t(spark, base, "draft_receipts"))


def top_companies(spark, base):
    """The 20 companies with the most current adverts, with their share."""
    return reports.top_companies(_adverts(spark, base))


def cross_board_duplicates(spark, base):
    """Groups of (employer link, title, company) listed on two or more boards."""
    return reports.cross_board_duplicates(_adverts(spark, base))


# Experiment ------------------------------------------------------------------

def dedupe_page_views(spark, base):
    """One row per page view; repeated beacons dropped."""
    return experiment.dedupe_views(_t(spark, base, "page_views"))


def assign_arms(spark, base):
    """Per distinct view: its draw and treatment arm."""
    return experiment.assign_arms(_t(spark, base, "page_views"))


def build_exposures(spark, base):
    """Per distinct view: survey id, per-view arm, referrer, page, address and time."""
    return experiment.build_exposures(_t(spark, base, "page_views"))


def sticky_arms(spark, base):
    """Per distinct view: its visitor's first view and that view's arm."""
    return experiment.sticky_arms(_t(spark, base, "page_views")).select(
        "view_id", "visitor_ip", "first_view_id", "treatment_group")


def resolve_treatments(spark, base):
    """Per exposure: the treatment element it shows, flagging arms without one."""
    return experiment.resolve_treatments(experiment.build_exposures(_t(spark, base, "page_views")),
                                         _t(spark, base, "treatments"))


def arm_balance_test(spark, base):
    """Per arm: views, expected views, share, and the chi-square test of the design."""
    return experiment.arm_balance_test(spark, _t(spark, base, "page_views"))


def server_arm_consistency(spark, base):
    """Per address: requests, first stored arm, bad and mismatching server answers."""
    return experiment.server_arm_consistency(_t(spark, base, "arm_requests"))


def survey_id_collisions(spark, base):
    """Survey ids used by two or more assignment requests."""
    return experiment.survey_id_collisions(_t(spark, base, "arm_requests"))


def visitor_arms_with_history(spark, base):
    """Per visitor: the arm the server stored, or else the drawn sticky arm, and views."""
    return experiment.visitor_arms_with_history(_t(spark, base, "page_views"),
                                                _t(spark, base, "arm_requests"))


def late_view_report(spark, base):
    """Per UTC day: views, late arrivals, browser clocks ahead, largest delay."""
    return views.late_view_report(_t(spark, base, "page_views"))


def hot_visitor_report(spark, base):
    """Addresses sending more than 1% of all views, with bot views."""
    return views.hot_visitor_report(_t(spark, base, "page_views"))


def views_by_post_and_arm(spark, base):
    """Per canonical page and sticky arm: views, visitors, first and last view time."""
    return views.views_by_post_and_arm(_t(spark, base, "page_views"))


def referrer_board_breakdown(spark, base):
    """Per referring source and sticky arm: views and visitors."""
    return views.referrer_board_breakdown(_t(spark, base, "page_views"))


def approx_distinct_visitors_per_post(spark, base):
    """Per canonical page: exact views and a HyperLogLog estimate of visitors."""
    return views.approx_distinct_visitors_per_post(_t(spark, base, "page_views"))


def orphan_views(spark, base):
    """Viewed canonical pages that no listed post links to."""
    return views.orphan_views(_t(spark, base, "page_views"), _t(spark, base, "post_pages"))


def exposure_conversion(spark, base):
    """Per arm: exposures, visitors and those that led to an apply click."""
    return effects.exposure_conversion(experiment.logged_exposures(_t(spark, base, "page_views")),
                                       _t(spark, base, "apply_clicks"))


def treatment_effects(spark, base):
    """Per treatment: its effect on apply clicks over the control arm, with standard error and interval."""
    return effects.treatment_effects(experiment.logged_exposures(_t(spark, base, "page_views")),
                                     _t(spark, base, "apply_clicks"))


# Duplicates and clusters -------------------------------------------------------

def near_duplicate_descriptions(spark, base):
    """Pairs of current adverts whose descriptions have Jaccard similarity of 0.9 or more."""
    from hirelens.operators.similarity import near_duplicate_descriptions as near_dupes
    return near_dupes(_adverts(spark, base))


def posting_clusters(spark, base):
    """Per current advert: its cluster of same-job adverts, cluster size and boards."""
    from hirelens.operators.clusters import posting_clusters as clusters
    return clusters(_adverts(spark, base))


# Streams ------------------------------------------------------------------------

def _run_twice(start):
    """Run a stream to the end of its input, then restart it from its checkpoint."""
    for _ in range(2):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _exposure_streams(spark, base):
    """The folder of the exposure tables after running their streams and restarting them."""
    from hirelens.sources.tables import stream_table
    from hirelens.streaming.exposures import run_exposure_streams
    out = new_run_dir(spark, "exposure_stream")
    for _ in range(2):
        run_exposure_streams(stream_table(spark, base, "page_views"), f"{out}/tables", f"{out}/checkpoint")
    return f"{out}/tables"


def stream_exposures(spark, base):
    """Run the exposure streams to the end of the table, restart them, and return the exposures."""
    from hirelens.streaming.exposures import read_exposures
    return read_exposures(spark, _exposure_streams(spark, base))


def daily_exposures_stream(spark, base):
    """Run the exposure streams and return daily views and new visitors per arm."""
    from hirelens.streaming.exposures import read_daily_counts
    return read_daily_counts(spark, _exposure_streams(spark, base))


def hourly_view_counts_stream(spark, base):
    """Run the hourly count stream, restart it, and return views per hour and page."""
    from hirelens.sources.tables import stream_table
    from hirelens.streaming import counts
    out = new_run_dir(spark, "hourly_counts")
    _run_twice(lambda: counts.start_hourly_counts(stream_table(spark, base, "page_views"),
                                                  f"{out}/tables", f"{out}/checkpoint"))
    return counts.read_hourly_counts(spark, f"{out}/tables")


def soft_404_classifier(spark, base):
    """Train on model-scored pages and predict soft 404s for pages without a usable score."""
    from hirelens.operators.classifier import soft_404_classifier as classify
    return classify(_snapshots(spark, base), _t(spark, base, "model_calls"))
