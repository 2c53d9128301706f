"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states what one query returns over the landed tables registered
as views under their own names, with the session time zone set to UTC. The
tests run these next to the Spark jobs and compare results; the SQL is a
second, independent statement of the same rules, not a code path the jobs use.
Run parameters match the jobs' defaults: run time 2026-02-16 10:30 UTC, seed
42, cap 20, threshold 0.5.
"""

# Python's whitespace class for RE2.
_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _visible_text(e: str) -> str:
    t = (f"array_to_string(list_filter(regexp_split_to_array({e}, "
         r"'(?is)(?:<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[a-z/!][^>]*>)'"
         "), lambda x: x <> ''), ' ')")
    for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"),
                    ("&#x27;", "''"), ("&nbsp;", "\u00a0"), ("&copy;", "\u00a9"),
                    ("&middot;", "\u00b7")]:
        t = f"replace({t}, '{ent}', '{ch}')"
    return f"lower(regexp_replace({t}, '&amp;?', '&', 'g'))"


_KEYWORDS = ["what you''ll need", "qualifications", "what you''ll bring",
             "experience and attributes", "basic qualifications", "years of", "what you have"]


def _first_keyword(text: str) -> str:
    whens = " ".join(f"WHEN contains({text}, '{k}') THEN '{k}'" for k in _KEYWORDS)
    return f"CASE {whens} END"


def _host(e: str) -> str:
    return f"CASE WHEN contains({e}, '://') THEN lower(regexp_extract({e}, '://([^/?#]*)', 1)) END"


def _canonical(e: str) -> str:
    base = f"regexp_extract({e}, '^[^?#]*', 0)"
    scheme = f"regexp_extract({base}, '^([^/]*://)', 1)"
    hostpart = f"regexp_extract({base}, '^[^/]*://([^/]*)', 1)"
    prefix_len = f"length(regexp_extract({base}, '^[^/]*://[^/]*', 0))"
    path = f"substr({base}, {prefix_len} + 1)"
    joined = (f"CASE WHEN {prefix_len} > 0 THEN {scheme} || regexp_replace(lower({hostpart}), "
              f"'^www\\.', '') || {path} ELSE {base} END")
    return (f"CASE WHEN {e} IS NULL THEN NULL WHEN ends_with({joined}, '/') THEN {joined} "
            f"ELSE {joined} || '/' END")


def _hash(purpose: str, e: str) -> str:
    return f"('0x' || substr(md5('{purpose}:42:' || CAST({e} AS VARCHAR)), 1, 15))::BIGINT"


def _arm(e: str) -> str:
    return f"CAST(greatest({_hash('arm', e)} % 8 - 3, 0) AS INTEGER)"


def _utc_date(e: str) -> str:
    return f"CAST(timezone('UTC', {e}) AS DATE)"


def _score(e: str) -> str:
    s = _strip(e)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND TRY_CAST({s} AS DOUBLE) BETWEEN 0 AND 1 THEN TRY_CAST({s} AS DOUBLE) END")


CURRENT_POSTINGS_CTE = """
cur AS (
  SELECT l.*, a.first_scraped_at, a.scrape_count
  FROM (SELECT * FROM job_postings
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1) l
  JOIN (SELECT id, min(scraped_at) AS first_scraped_at,
               count(DISTINCT scraped_at) AS scrape_count
        FROM job_postings GROUP BY id) a ON l.id = a.id
)"""

SNAPSHOTS_CTE = """
snap AS (
  SELECT s.url, s.fetch_id, s.fetched_at, s.status_code, s.html, s.error,
         a.fetch_count, a.first_fetched_at
  FROM (SELECT * FROM page_fetches
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1) s
  JOIN (SELECT url, count(DISTINCT fetch_id) AS fetch_count, min(fetched_at) AS first_fetched_at
        FROM page_fetches GROUP BY url) a ON s.url = a.url
)"""

FLAGS_CTE = f"""
flags AS (
  SELECT url,
         CASE WHEN status_code IS NOT NULL AND status_code < 400 AND html IS NOT NULL
              THEN {_first_keyword(_visible_text('html'))} END AS matched
  FROM snap
)"""

QUALIFIED_CTE = """
qual AS (
  SELECT c.*, s.html AS original_html
  FROM cur c JOIN flags f ON c.job_url_direct = f.url JOIN snap s ON s.url = f.url
  WHERE f.matched IS NOT NULL
)"""

_RECORD_TEXT = ["job_url", "job_url_direct", "title", "company", "location", "job_type", "interval", "currency",
                "description", "company_url"]


def _record(key: str) -> str:
    return f"CASE WHEN json_type(r, '$.{key}') = 'VARCHAR' THEN r->>'$.{key}' END"


def _amount(key: str) -> str:
    return (f"CASE WHEN json_type(r, '$.{key}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') OR regexp_full_match({_record(key)}, "
            f"'[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(r->>'$.{key}' AS DOUBLE) END AS {key}")


READ_POSTINGS = f"""
WITH valid AS (SELECT * EXCLUDE (record), CASE WHEN json_valid(record) THEN record::JSON END AS r FROM board_exports),
objects AS (SELECT * FROM valid WHERE json_type(r) = 'OBJECT' AND {_record('id')} <> '')
SELECT record_id, site, exported_at, {_record('id')} AS id,
       {', '.join(f'{_record(c)} AS {c}' for c in _RECORD_TEXT[:5])},
       CASE WHEN regexp_full_match({_record('date_posted')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST({_record('date_posted')} AS DATE) END AS date_posted, {_record('job_type')} AS job_type,
       CASE WHEN json_type(r, '$.is_remote') = 'BOOLEAN' THEN (r->>'$.is_remote')::BOOLEAN END AS is_remote,
       {_amount('min_amount')}, {_amount('max_amount')}, {', '.join(f'{_record(c)} AS {c}' for c in _RECORD_TEXT[6:])}
FROM objects"""

UPSERT_POSTINGS = f"""
WITH {CURRENT_POSTINGS_CTE}
SELECT id, site, job_url, job_url_direct, title, company, location, date_posted, job_type,
       is_remote, min_amount, max_amount, interval, currency, description, company_url,
       scraped_at, first_scraped_at, scrape_count
FROM cur"""

UPSERT_PAGE_SNAPSHOTS = f"""
WITH {SNAPSHOTS_CTE}
SELECT url, fetch_id, fetched_at, status_code, html, error, fetch_count, first_fetched_at FROM snap"""

WITH_DIRECT_LINK = """
SELECT id, site, job_url_direct, title, company, location, scraped_at
FROM job_postings WHERE job_url_direct IS NOT NULL"""

ATTACH_PAGES = f"""
WITH {CURRENT_POSTINGS_CTE}, {SNAPSHOTS_CTE}
SELECT c.id, c.job_url_direct, s.fetch_id, s.status_code, s.html, s.error
FROM cur c LEFT JOIN snap s ON c.job_url_direct = s.url"""

EXTRACT_TEXT = f"""
SELECT fetch_id, any_value(url) AS url, any_value({_visible_text('html')}) AS text
FROM page_fetches WHERE html IS NOT NULL GROUP BY fetch_id"""

FLAG_KEYWORDS = f"""
WITH {SNAPSHOTS_CTE}, {FLAGS_CTE}
SELECT url, CAST(CASE WHEN matched IS NULL THEN 0 ELSE 1 END AS INTEGER) AS qualifications, matched
FROM flags"""

KEEP_QUALIFIED = f"""
WITH {CURRENT_POSTINGS_CTE}, {SNAPSHOTS_CTE}, {FLAGS_CTE}, {QUALIFIED_CTE}
SELECT id, job_url_direct, CAST(1 AS INTEGER) AS qualifications, original_html FROM qual"""

COUNT_QUALIFIED = f"""
WITH {CURRENT_POSTINGS_CTE}, {SNAPSHOTS_CTE}, {FLAGS_CTE}, {QUALIFIED_CTE}
SELECT (SELECT count(*) FROM qual) AS qualified,
       (SELECT count(job_url_direct) FROM cur) AS with_link"""

SCREEN_FAILURES = f"""
WITH {CURRENT_POSTINGS_CTE}, {SNAPSHOTS_CTE}, {FLAGS_CTE}
SELECT c.id, c.job_url_direct, s.status_code, s.error,
       CASE WHEN s.url IS NULL THEN 'no_snapshot'
            WHEN s.status_code IS NULL THEN 'failed'
            WHEN s.status_code >= 400 THEN 'http_error'
            WHEN s.html IS NULL OR s.html = '' THEN 'empty'
            ELSE 'no_keyword' END AS reason
FROM cur c LEFT JOIN snap s ON c.job_url_direct = s.url LEFT JOIN flags f ON f.url = s.url
WHERE c.job_url_direct IS NOT NULL AND f.matched IS NULL"""

KEYWORD_HIT_BREAKDOWN = f"""
WITH {SNAPSHOTS_CTE},
pages AS (SELECT {_visible_text('html')} AS text FROM snap
          WHERE status_code < 400 AND html IS NOT NULL),
firsts AS (SELECT text, {_first_keyword('text')} AS first FROM pages),
kw(keyword) AS (VALUES {", ".join(f"('{k}')" for k in _KEYWORDS)})
SELECT kw.keyword,
       (SELECT count(*) FROM pages WHERE contains(pages.text, kw.keyword)) AS pages,
       (SELECT count(*) FROM firsts WHERE firsts.first = kw.keyword) AS first_hits
FROM kw"""

_PLANNED_CTE = r"""
planned AS (
  SELECT search_id, occupation, location, earliest_date_text,
         CASE WHEN regexp_full_match(earliest_date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(earliest_date_text, '%m/%d/%Y') AS DATE) END AS earliest_date
  FROM job_searches
)"""

PLAN_SEARCHES = f"""
WITH {_PLANNED_CTE}
SELECT search_id, earliest_date,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2026-02-16 10:30:00+00')
                   - epoch_us(CAST(earliest_date AS TIMESTAMP))) / 3600000000.0) AS BIGINT)
         AS hours_old,
       replace(lower(occupation), ' ', '_') AS title_slug,
       replace(lower(location), ' ', '_') AS location_slug,
       occupation || ' jobs near ' || location || ' since ' || earliest_date_text AS search_phrase,
       '2-16-2026_' || replace(lower(occupation), ' ', '_') || '_'
         || replace(lower(location), ' ', '_') || '_jobs.csv' AS export_name
FROM planned"""

_MATCHES_CTE = f"""
{_PLANNED_CTE},
matches AS (
  SELECT s.search_id, c.id, c.site, c.title, c.location, s.location AS search_location, c.date_posted
  FROM cur c JOIN planned s
    ON contains(lower(c.title), lower(s.occupation))
   AND contains(lower(c.location), lower(s.location))
   AND c.date_posted >= s.earliest_date
)"""

SEARCH_POSTINGS = f"""
WITH {CURRENT_POSTINGS_CTE}, {_MATCHES_CTE}
SELECT search_id, id, site, title, location, search_location, date_posted FROM matches"""

_CAPPED_CTE = """
capped AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY search_id, site
                                    ORDER BY date_posted DESC, id) AS INTEGER) AS rank
  FROM matches QUALIFY rank <= 20
)"""

CAP_RESULTS = f"""
WITH {CURRENT_POSTINGS_CTE}, {_MATCHES_CTE}, {_CAPPED_CTE}
SELECT search_id, id, site, date_posted, rank FROM capped"""

_SNAP_AS_OF_CTE = """
snap_run AS (
  SELECT * FROM page_fetches WHERE fetched_at <= TIMESTAMPTZ '2026-02-16 10:30:00+00'
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

QUALIFIED_BY_SEARCH = f"""
WITH {CURRENT_POSTINGS_CTE}, {_MATCHES_CTE}, {_CAPPED_CTE}, {_SNAP_AS_OF_CTE},
kept AS (SELECT * FROM capped QUALIFY search_id = min(search_id) OVER (PARTITION BY id)),
linked AS (
  SELECT k.search_id, k.id, c.job_url_direct,
         CASE WHEN s.status_code < 400 AND s.html IS NOT NULL
              AND {_first_keyword(_visible_text('s.html'))} IS NOT NULL THEN 1 ELSE 0 END AS q
  FROM kept k JOIN cur c ON c.id = k.id
  LEFT JOIN snap_run s ON s.url = c.job_url_direct
  WHERE c.job_url_direct IS NOT NULL
)
SELECT j.search_id,
       (SELECT count(*) FROM matches m WHERE m.search_id = j.search_id) AS matched,
       (SELECT count(*) FROM capped m WHERE m.search_id = j.search_id) AS capped,
       (SELECT count(*) FROM kept m WHERE m.search_id = j.search_id) AS kept,
       (SELECT count(*) FROM linked m WHERE m.search_id = j.search_id) AS with_link,
       (SELECT count(*) FROM linked m WHERE m.search_id = j.search_id AND q = 1) AS qualified
FROM job_searches j"""

CLEAN_DESCRIPTIONS = f"""
WITH {CURRENT_POSTINGS_CTE}
SELECT id, {_strip(
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(description, ''), "
    "'-{3,}', ' ', 'g'), '[\\r\\n\\t]+', ' ', 'g'), "
    "'[^\\p{L}\\p{N}_\\t-\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}.,;:()\\-&/]', '', 'g'), "
    f"'{_WS}+', ' ', 'g')")} AS description_clean
FROM cur"""

_PARTS = f"list_filter(list_transform(string_split(location, ','), lambda p: {_strip('p')}), lambda p: p <> '')"

PARSE_LOCATIONS = f"""
WITH {CURRENT_POSTINGS_CTE}
SELECT id,
       CASE WHEN len({_PARTS}) >= 2 THEN {_PARTS}[1] END AS city,
       CASE WHEN len({_PARTS}) >= 2 THEN {_PARTS}[2] END AS region,
       'US' AS country
FROM cur"""

STAMP_VALIDITY = f"""
WITH {CURRENT_POSTINGS_CTE}, {SNAPSHOTS_CTE}, {FLAGS_CTE}, {QUALIFIED_CTE}
SELECT id, DATE '2026-02-16' AS posted_on, DATE '2026-04-17' AS valid_through FROM qual"""

_LISTED_CTE = """
usable AS (
  SELECT * FROM post_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
listed AS (
  SELECT request_id, requested_at, status_param, page,
         CAST(timezone('UTC', requested_at) AS DATE) AS listed_on,
         TRY_CAST(json_extract(e, '$.id') AS BIGINT) AS post_id,
         json_extract_string(e, '$.status') AS status,
         json_extract_string(e, '$.link') AS link,
         json_extract_string(e, '$.title.rendered') AS title,
         json_extract_string(e, '$.meta.footnotes') AS footnote,
         timezone('UTC', try_strptime(json_extract_string(e, '$.date'), '%Y-%m-%dT%H:%M:%S')) AS posted_at
  FROM (SELECT *, unnest(json_extract(body, '$[*]')) AS e FROM usable)
),
site_posts AS (
  SELECT post_id, status, link, title, footnote, posted_at FROM listed
  WHERE status_param = 'publish' AND post_id IS NOT NULL
    AND listed_on = (SELECT max(CAST(timezone('UTC', requested_at) AS DATE))
                     FROM post_pages WHERE status_param = 'publish')
  QUALIFY row_number() OVER (PARTITION BY post_id
                             ORDER BY requested_at DESC, request_id DESC, page DESC) = 1
)"""

READ_SITE_POSTS = f"""
WITH {_LISTED_CTE}
SELECT post_id, status, link, title, footnote, posted_at FROM site_posts"""

LISTING_QUARANTINE = """
SELECT request_id, status_param, page, http_status,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
FROM post_pages
WHERE http_status IS DISTINCT FROM 200 OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'"""

BLANK_LINKS_TO_NULL = f"""
WITH {_LISTED_CTE}
SELECT post_id, nullif(footnote, '') AS footnote FROM site_posts"""

PARSE_SCORES = f"""
SELECT call_id, subject, called_at, {_score('reply')} AS prob_soft_404
FROM model_calls WHERE task = 'soft_404'"""

_AUDIT_CTE = f"""
{_LISTED_CTE}, {SNAPSHOTS_CTE},
scores AS (
  SELECT subject AS url, {_score('reply')} AS prob FROM model_calls
  WHERE task = 'soft_404' AND error IS NULL
  QUALIFY row_number() OVER (PARTITION BY subject ORDER BY called_at DESC, call_id DESC) = 1
),
audit AS (
  SELECT p.post_id, nullif(p.footnote, '') AS footnote, s.status_code AS response_code,
         sc.prob AS prob_soft_404,
         CAST((s.status_code <> 200) OR (sc.prob > 0.5) AS TINYINT) AS is_invalid
  FROM site_posts p
  LEFT JOIN snap s ON s.url = nullif(p.footnote, '')
  LEFT JOIN scores sc ON sc.url = nullif(p.footnote, '')
)"""

AUDIT_PUBLISHED_POSTS = f"""
WITH {_AUDIT_CTE}
SELECT post_id, footnote, response_code, prob_soft_404, is_invalid FROM audit"""

FLAG_INVALID = f"""
WITH {_AUDIT_CTE}
SELECT post_id, response_code, prob_soft_404, is_invalid FROM audit"""

SELECT_EXPIRED = f"""
WITH {_AUDIT_CTE}
SELECT DISTINCT post_id FROM audit WHERE is_invalid = 1"""

RETIRE_EXPIRED_POSTS = f"""
WITH {_AUDIT_CTE},
last AS (
  SELECT * FROM status_updates
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY sent_at DESC, update_id DESC) = 1
)
SELECT a.post_id,
       CASE WHEN l.update_id IS NULL THEN 'PENDING' WHEN l.http_status = 200 THEN 'OK'
            ELSE 'FAIL' END AS outcome,
       l.http_status,
       CASE WHEN l.update_id IS NOT NULL AND l.http_status IS DISTINCT FROM 200
            THEN substr(l.body, 1, 200) END AS detail
FROM (SELECT DISTINCT post_id FROM audit WHERE is_invalid = 1) a
LEFT JOIN last l ON l.post_id = a.post_id"""

REPEATED_FOOTNOTES = f"""
WITH {_LISTED_CTE}
SELECT footnote, count(DISTINCT post_id) AS posts, list_sort(list(DISTINCT post_id)) AS post_ids
FROM (SELECT post_id, nullif(footnote, '') AS footnote FROM site_posts)
WHERE footnote IS NOT NULL GROUP BY footnote HAVING count(DISTINCT post_id) >= 2"""

_OBS_CTE = f"""
{_LISTED_CTE},
obs AS (
  SELECT post_id, listed_on AS day,
         arg_max(status, (epoch_us(requested_at), request_id)) AS status
  FROM listed WHERE post_id IS NOT NULL GROUP BY post_id, listed_on
),
runs AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev_status IS DISTINCT FROM status THEN 1 ELSE 0 END)
              OVER (PARTITION BY post_id ORDER BY day) AS run
  FROM (SELECT *, lag(day) OVER (PARTITION BY post_id ORDER BY day) AS prev,
               lag(status) OVER (PARTITION BY post_id ORDER BY day) AS prev_status FROM obs)
),
hist AS (
  SELECT post_id, status, valid_from, last_seen,
         lead(valid_from) OVER (PARTITION BY post_id ORDER BY valid_from) AS valid_to
  FROM (SELECT post_id, run, any_value(status) AS status, min(day) AS valid_from,
               max(day) AS last_seen FROM runs GROUP BY post_id, run)
)"""

POST_STATUS_HISTORY = f"""
WITH {_OBS_CTE}
SELECT post_id, status, valid_from, last_seen, valid_to FROM hist"""

POST_LIFETIMES = f"""
WITH {_OBS_CTE},
pub AS (SELECT post_id, min(valid_from) AS published_from FROM hist
        WHERE status = 'publish' GROUP BY post_id)
SELECT post_id, published_from, private_from,
       CAST(private_from - published_from AS INTEGER) AS days_live
FROM (SELECT p.post_id, p.published_from,
             (SELECT min(h.valid_from) FROM hist h WHERE h.post_id = p.post_id
                AND h.status = 'private' AND h.valid_from > p.published_from) AS private_from
      FROM pub p)"""

LINK_HEALTH_BY_HOST = f"""
WITH {SNAPSHOTS_CTE},
scores AS (
  SELECT subject AS url, {_score('reply')} AS prob FROM model_calls
  WHERE task = 'soft_404' AND error IS NULL
  QUALIFY row_number() OVER (PARTITION BY subject ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT {_host('s.url')} AS host, count(*) AS urls,
       count(*) FILTER (WHERE status_code = 200) AS ok,
       count(*) FILTER (WHERE status_code IN (404, 410)) AS gone,
       count(*) FILTER (WHERE status_code >= 400 AND status_code NOT IN (404, 410)) AS other_error,
       count(*) FILTER (WHERE status_code IS NULL) AS failed,
       count(*) FILTER (WHERE status_code = 200 AND prob > 0.5) AS soft_404,
       (count(*) FILTER (WHERE status_code IN (404, 410)) + count(*) FILTER (WHERE status_code IS NULL)
        + count(*) FILTER (WHERE status_code = 200 AND prob > 0.5)) / count(*) AS share_dead
FROM snap s LEFT JOIN scores sc ON sc.url = s.url
GROUP BY 1"""

FETCH_ERROR_SUMMARY = f"""
WITH f AS (SELECT * FROM page_fetches QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1)
SELECT {_host('url')} AS host,
       CASE WHEN status_code IS NULL THEN error
            ELSE CAST(status_code // 100 AS VARCHAR) || 'xx' END AS outcome,
       count(*) AS fetches, count(DISTINCT url) AS urls, avg(elapsed_ms) AS mean_ms,
       max(fetched_at) AS last_at
FROM f GROUP BY 1, 2"""

REWRITE_TREATMENT_CHECK = f"""
WITH latest AS (
  SELECT subject, call_id, coalesce(reply, '') AS reply FROM model_calls
  WHERE task = 'rewrite' AND error IS NULL
  QUALIFY row_number() OVER (PARTITION BY subject ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT subject, call_id,
       list_filter([0, 1, 2, 3, 4], lambda n: contains(reply, 'id="treat' || n || '"')) AS present,
       list_filter([0, 1, 2, 3, 4], lambda n: NOT contains(reply, 'id="treat' || n || '"')) AS missing,
       regexp_matches(reply, '^{_WS}*```') AS fenced,
       len(list_filter([0, 1, 2, 3, 4], lambda n: NOT contains(reply, 'id="treat' || n || '"'))) = 0
         AND NOT regexp_matches(reply, '^{_WS}*```') AS ok
FROM latest"""

DRAFT_RECEIPT_LEDGER = """
SELECT posting_id, count(*) AS attempts,
       count(*) FILTER (WHERE http_status = 201) AS created,
       list_sort(coalesce(list(DISTINCT post_id) FILTER (WHERE http_status = 201 AND post_id IS NOT NULL),
                          [])) AS post_ids,
       arg_max(http_status, (epoch_us(sent_at), receipt_id)) AS last_status,
       min(sent_at) FILTER (WHERE http_status = 201) AS first_created_at,
       count(*) FILTER (WHERE http_status = 201) > 1 AS duplicate
FROM draft_receipts GROUP BY posting_id"""

TOP_COMPANIES = f"""
WITH {CURRENT_POSTINGS_CTE}
SELECT CAST(row_number() OVER (ORDER BY adverts DESC, company) AS INTEGER) AS rank,
       company, adverts, adverts / (SELECT count(*) FROM cur) AS share
FROM (SELECT company, count(*) AS adverts FROM cur WHERE company IS NOT NULL GROUP BY company)
ORDER BY adverts DESC, company LIMIT 20"""

CROSS_BOARD_DUPLICATES = f"""
WITH {CURRENT_POSTINGS_CTE}
SELECT job_url_direct, title, company, list_sort(list(DISTINCT site)) AS sites,
       list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS adverts
FROM cur WHERE job_url_direct <> '' AND title IS NOT NULL AND company IS NOT NULL
GROUP BY job_url_direct, title, company HAVING count(DISTINCT site) >= 2"""

_VIEWS_CTE = f"""
v AS (SELECT * FROM page_views QUALIFY row_number() OVER (PARTITION BY view_id) = 1),
firsts AS (
  SELECT visitor_ip, arg_min(view_id, (epoch_us(ts), view_id)) AS first_view_id
  FROM v GROUP BY visitor_ip
),
sticky AS (
  SELECT v.*, f.first_view_id, {_arm('f.first_view_id')} AS treatment_group
  FROM v JOIN firsts f ON f.visitor_ip = v.visitor_ip
)"""

DEDUPE_PAGE_VIEWS = """
SELECT view_id, ts, received_at, visitor_ip, user_agent, referrer, page_url
FROM page_views QUALIFY row_number() OVER (PARTITION BY view_id) = 1"""

ASSIGN_ARMS = f"""
SELECT view_id, CAST({_hash('arm', 'view_id')} % 8 AS INTEGER) AS draw, {_arm('view_id')} AS treatment_group
FROM (SELECT DISTINCT view_id FROM page_views)"""

BUILD_EXPOSURES = f"""
WITH {_VIEWS_CTE}
SELECT view_id, 1000000000 + {_hash('survey', 'view_id')} % 9000000000 AS survey_id,
       {_arm('view_id')} AS treatment_group, referrer AS post_url, page_url AS job_ad_url,
       visitor_ip, ts
FROM v"""

STICKY_ARMS = f"""
WITH {_VIEWS_CTE}
SELECT view_id, visitor_ip, first_view_id, treatment_group FROM sticky"""

RESOLVE_TREATMENTS = f"""
WITH {_VIEWS_CTE}
SELECT v.view_id, {_arm('v.view_id')} AS treatment_group, t.element_id, t.text, t.boxed,
       t.treatment_group IS NULL AS missing
FROM v LEFT JOIN treatments t ON t.treatment_group = {_arm('v.view_id')}"""

ARM_BALANCE_TEST = f"""
WITH counts AS (
  SELECT {_arm('view_id')} AS treatment_group, count(*) AS views
  FROM (SELECT DISTINCT view_id FROM page_views) GROUP BY 1
),
design(treatment_group, share) AS (VALUES (0, 0.5), (1, 0.125), (2, 0.125), (3, 0.125), (4, 0.125)),
total AS (SELECT sum(views) AS n FROM counts),
rows AS (
  SELECT d.treatment_group, coalesce(c.views, 0) AS views,
         CAST((SELECT n FROM total) * d.share AS DOUBLE) AS expected,
         coalesce(c.views, 0) / (SELECT n FROM total) AS share
  FROM design d LEFT JOIN counts c ON c.treatment_group = d.treatment_group
),
chi AS (SELECT sum((views - expected) ^ 2 / expected) AS x FROM rows)
SELECT CAST(treatment_group AS INTEGER) AS treatment_group, views, expected, share,
       (SELECT x FROM chi) AS chi_square,
       exp(-(SELECT x FROM chi) / 2) * (1 + (SELECT x FROM chi) / 2) AS p_value
FROM rows"""

SERVER_ARM_CONSISTENCY = f"""
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match({_strip('response')}, '[0-4]')
                 THEN CAST({_strip('response')} AS INTEGER) END AS answer
  FROM arm_requests
),
first AS (
  SELECT ip, arg_min(treatment_group, (epoch_us(created_at), request_id)) AS first_arm
  FROM arm_requests WHERE treatment_group IS NOT NULL GROUP BY ip
)
SELECT r.ip, count(*) AS requests, any_value(f.first_arm) AS first_arm,
       count(*) FILTER (WHERE answer IS NULL) AS bad_responses,
       count(*) FILTER (WHERE answer IS NOT NULL AND f.first_arm IS NOT NULL
                        AND answer <> f.first_arm) AS mismatches,
       count(DISTINCT answer) AS arms_answered
FROM r LEFT JOIN first f ON f.ip = r.ip GROUP BY r.ip"""

SURVEY_ID_COLLISIONS = """
SELECT survey_id, count(*) AS requests, count(DISTINCT ip) AS ips,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM arm_requests GROUP BY survey_id HAVING count(*) >= 2"""

VISITOR_ARMS_WITH_HISTORY = f"""
WITH {_VIEWS_CTE},
known AS (
  SELECT ip, arg_min(treatment_group, (epoch_us(created_at), request_id)) AS arm
  FROM arm_requests WHERE treatment_group IS NOT NULL GROUP BY ip
)
SELECT s.visitor_ip, CAST(coalesce(any_value(k.arm), any_value(s.treatment_group)) AS INTEGER)
         AS treatment_group,
       CASE WHEN any_value(k.arm) IS NOT NULL THEN 'known' ELSE 'drawn' END AS source,
       count(*) AS views
FROM sticky s LEFT JOIN known k ON k.ip = s.visitor_ip GROUP BY s.visitor_ip"""

LATE_VIEW_REPORT = f"""
WITH {_VIEWS_CTE}
SELECT {_utc_date('ts')} AS day, count(*) AS views,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
       count(*) FILTER (WHERE ts > received_at) AS ahead,
       max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS max_delay_s
FROM v GROUP BY 1"""

HOT_VISITOR_REPORT = f"""
WITH {_VIEWS_CTE}
SELECT visitor_ip, count(*) AS views, count(*) / (SELECT count(*) FROM v) AS share,
       count(DISTINCT page_url) AS pages,
       count(*) FILTER (WHERE contains(lower(user_agent), 'bot')) AS bot_views
FROM v GROUP BY visitor_ip HAVING count(*) > 0.01 * (SELECT count(*) FROM v)"""

VIEWS_BY_POST_AND_ARM = f"""
WITH {_VIEWS_CTE}
SELECT {_canonical('page_url')} AS page, treatment_group, count(*) AS views,
       count(DISTINCT visitor_ip) AS visitors, min(ts) AS first_ts, max(ts) AS last_ts
FROM sticky GROUP BY 1, 2"""

REFERRER_BOARD_BREAKDOWN = f"""
WITH {_VIEWS_CTE}
SELECT CASE WHEN referrer IS NULL THEN 'unknown' WHEN referrer = '' THEN 'direct'
            ELSE coalesce({_host('referrer')}, '') END AS source,
       treatment_group, count(*) AS views, count(DISTINCT visitor_ip) AS visitors
FROM sticky GROUP BY 1, 2"""

ORPHAN_VIEWS = f"""
WITH {_LISTED_CTE}, {_VIEWS_CTE},
known AS (SELECT DISTINCT {_canonical('link')} AS page FROM listed WHERE link IS NOT NULL)
SELECT {_canonical('page_url')} AS page, count(*) AS views, count(DISTINCT visitor_ip) AS visitors
FROM v WHERE {_canonical('page_url')} NOT IN (SELECT page FROM known)
GROUP BY 1"""

_ARRIVAL_CTE = f"""
v AS (SELECT * FROM page_views QUALIFY row_number() OVER (PARTITION BY view_id) = 1),
arrivals AS (
  SELECT visitor_ip, arg_min(view_id, (epoch_us(received_at), view_id)) AS first_view_id
  FROM v GROUP BY visitor_ip
),
exposed AS (
  SELECT v.view_id, v.visitor_ip, v.ts,
         1000000000 + {_hash('survey', 'v.view_id')} % 9000000000 AS survey_id,
         {_arm('a.first_view_id')} AS treatment_group, v.referrer AS post_url,
         v.page_url AS job_ad_url, v.view_id = a.first_view_id AS is_first
  FROM v JOIN arrivals a ON a.visitor_ip = v.visitor_ip
)"""

STREAM_EXPOSURES = f"""
WITH {_ARRIVAL_CTE}
SELECT view_id, visitor_ip, ts, survey_id, treatment_group, post_url, job_ad_url FROM exposed"""

DAILY_EXPOSURES_STREAM = f"""
WITH {_ARRIVAL_CTE}
SELECT {_utc_date('ts')} AS day, treatment_group, count(*) AS views,
       count(*) FILTER (WHERE is_first) AS new_visitors
FROM exposed GROUP BY 1, 2"""

EXPOSURE_CONVERSION = f"""
WITH {_ARRIVAL_CTE},
hits AS (SELECT view_id, count(DISTINCT click_id) AS clicks FROM apply_clicks GROUP BY 1)
SELECT a::INT AS treatment_group, count(e.view_id) AS exposures, coalesce(sum(h.clicks), 0)::BIGINT AS clicks,
       count(h.clicks) AS clicked, count(DISTINCT visitor_ip) AS visitors,
       count(DISTINCT visitor_ip) FILTER (WHERE h.clicks > 0) AS visitors_clicked,
       count(h.clicks) / nullif(count(e.view_id), 0) AS exposure_rate,
       count(DISTINCT visitor_ip) FILTER (WHERE h.clicks > 0) / nullif(count(DISTINCT visitor_ip), 0) AS visitor_rate
FROM range(5) r(a) LEFT JOIN exposed e ON e.treatment_group = a LEFT JOIN hits h USING (view_id)
GROUP BY 1"""

HOURLY_VIEW_COUNTS_STREAM = f"""
SELECT time_bucket(INTERVAL '1 hour', ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       {_canonical('page_url')} AS page, count(DISTINCT view_id) AS views
FROM page_views GROUP BY 1, 2"""

NEAR_DUPLICATE_DESCRIPTIONS = f"""
WITH {CURRENT_POSTINGS_CTE},
w AS (SELECT id, list_filter(regexp_split_to_array(lower(description), '{_WS}+'),
                             lambda x: x <> '') AS w
      FROM cur WHERE description IS NOT NULL),
d AS (SELECT id, list_distinct(list_transform(range(1, len(w) - 1),
                                              lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS sh
      FROM w WHERE len(w) >= 3),
p AS (SELECT a.id AS id_a, b.id AS id_b, len(list_intersect(a.sh, b.sh)) AS inter,
             len(a.sh) + len(b.sh) AS total
      FROM d a JOIN d b ON a.id < b.id)
SELECT id_a, id_b, inter / (total - inter) AS similarity_est
FROM p WHERE inter / (total - inter) >= 0.9"""

POSTING_CLUSTERS = f"""
WITH RECURSIVE {CURRENT_POSTINGS_CTE},
keys AS (
  SELECT id, 'u:' || job_url_direct AS k FROM cur
  WHERE job_url_direct IS NOT NULL AND job_url_direct <> ''
  UNION
  SELECT id, 't:' || lower({_strip('title')}) || chr(0) || lower({_strip('company')}) || chr(0)
         || lower({_strip('location')}) FROM cur
  WHERE title IS NOT NULL AND company IS NOT NULL AND location IS NOT NULL
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keys a JOIN keys b ON a.k = b.k),
reach(id, lab) AS (
  SELECT id, id FROM cur
  UNION
  SELECT l.b, r.lab FROM reach r JOIN links l ON l.a = r.id
),
labels AS (SELECT id, min(lab) AS cluster_id FROM reach GROUP BY id),
stats AS (
  SELECT l.cluster_id, count(*) AS cluster_size, list_sort(list(DISTINCT c.site)) AS sites
  FROM labels l JOIN cur c ON c.id = l.id GROUP BY l.cluster_id
)
SELECT l.id, l.cluster_id, s.cluster_size, s.sites
FROM labels l JOIN stats s ON s.cluster_id = l.cluster_id"""

_MARK = "\ue000\ue001"


def _esc(e: str) -> str:
    return f"replace(replace(replace({e}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def _anon(desc: str, company: str) -> str:
    quoted = f"'\\Q' || replace({company}, '\\E', '\\E\\\\E\\Q') || '\\E'"
    marked = f"regexp_replace({desc}, '(?i)' || {quoted}, '{_MARK}', 'g')"
    starts = f"regexp_replace({marked}, '(^|\\n|[.!?] +){_MARK}', '\\1The hiring company', 'g')"
    return (f"CASE WHEN {company} IS NULL OR {company} = '' THEN {desc} "
            f"ELSE replace({starts}, '{_MARK}', 'the hiring company') END")


def _bullet(e: str) -> str:
    return f"coalesce(starts_with({e}, '- ') OR starts_with({e}, '* '), false)"


_ELEMENT = (
    "CASE WHEN starts_with(lines[i], '#') THEN '<h3>' || regexp_replace(lines[i], '^[# \\t]+', '') || '</h3>' "
    f"WHEN {_bullet('lines[i]')} THEN "
    f"(CASE WHEN i = 1 OR NOT {_bullet('lines[i - 1]')} THEN '<ul>' ELSE '' END) || '<li>' || "
    f"{_strip('substr(lines[i], 3)')} || '</li>' || "
    f"(CASE WHEN i = len(lines) OR NOT {_bullet('lines[i + 1]')} THEN '</ul>' ELSE '' END) "
    "ELSE '<p>' || lines[i] || '</p>' END")

_BLOCK = ("""(SELECT '<div class="treatments">' || string_agg('<div id="' || """
          f"""replace({_esc('element_id')}, '"', '&quot;') || '" class="' || """
          """CASE WHEN boxed THEN 'treatment boxed' ELSE 'treatment' END || '" hidden>' || """
          f"""{_esc("coalesce(text, '')")} || '</div>', '' ORDER BY treatment_group) || '</div>' """
          "FROM treatments)")

_ANCHOR = (r"(?s)^(.*?<h3>[^<]*?(?i:qualification|what you[''’]ll need"
           r"|what you[''’]ll bring)[^<]*</h3>.*?</ul>)")


def _opt(key: str, e: str) -> str:
    return f"""CASE WHEN {e} IS NOT NULL THEN '"{key}":' || to_json({e}) END"""


_JSON = (
    """'{"@context":"https://schema.org/","@type":"JobPosting",' || concat_ws(',', """
    f"""{_opt('title', 'title')}, '"description":' || to_json(description_clean), """
    """'"identifier":{"@type":"PropertyValue","name":"Example Job Board","value":' || to_json(id) || '}', """
    """'"datePosted":"2026-02-16"', '"validThrough":"2026-04-17"', '"employmentType":"FULL_TIME"', """
    """'"hiringOrganization":{' || concat_ws(',', '"@type":"Organization"', """
    f"""{_opt('name', 'company')}) || '}}', """
    """'"jobLocation":{"@type":"Place","address":{' || concat_ws(',', '"@type":"PostalAddress"', """
    f"""'"addressCountry":"US"', {_opt('addressLocality', 'city')}, {_opt('addressRegion', 'region')})"""
    """ || '}}') || '}'""")


def _enriched(src: str) -> str:
    """CTEs adding every enrichment column to relation ``src``; the last one is ``enr``."""
    clean = _strip(
        "regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(description, ''), "
        "'-{3,}', ' ', 'g'), '[\\r\\n\\t]+', ' ', 'g'), "
        "'[^\\p{L}\\p{N}_\\t-\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}.,;:()\\-&/]', '', 'g'), "
        f"'{_WS}+', ' ', 'g')")
    return f"""
enr1 AS (
  SELECT {src}.*, {clean} AS description_clean,
         CASE WHEN len({_PARTS}) >= 2 THEN {_PARTS}[1] END AS city,
         CASE WHEN len({_PARTS}) >= 2 THEN {_PARTS}[2] END AS region,
         {_anon('description', 'company')} AS description_anon
  FROM {src}
),
enr2 AS (
  SELECT *, list_filter(list_transform(regexp_split_to_array({_esc('description_anon')}, '\\r\\n|\\r|\\n'),
                                       lambda l: {_strip('l')}), lambda l: l <> '') AS lines
  FROM enr1
),
enr3 AS (
  SELECT *, '<h2>' || {_esc("coalesce(title, '')")} || ' - '
            || {_esc("regexp_replace(coalesce(location, ''), ', US\\z', '')")} || '</h2>'
            || coalesce(array_to_string(list_transform(range(1, len(lines) + 1), lambda i: {_ELEMENT}), ''), '')
            AS formatted
  FROM enr2
),
enr4 AS (SELECT *, regexp_extract(formatted, '{_ANCHOR}', 1) AS prefix, {_BLOCK} AS block FROM enr3),
enr AS (
  SELECT *, prefix <> '' AS anchor_found,
         CASE WHEN prefix <> '' THEN prefix || block || substr(formatted, length(prefix) + 1)
              ELSE formatted || block END AS job_html,
         '<script type="application/ld+json">' || replace({_JSON}, '</', '<\\/') || '</script>'
           AS jsonld_script,
         coalesce(title, '') || ' - ' || coalesce(location, '') AS draft_title
  FROM enr4
)"""


ANONYMIZE_EMPLOYER = f"""
WITH {CURRENT_POSTINGS_CTE}
SELECT id, {_anon('description', 'company')} AS description_anon FROM cur"""

_QUAL_ENRICHED = f"{CURRENT_POSTINGS_CTE}, {SNAPSHOTS_CTE}, {FLAGS_CTE}, {QUALIFIED_CTE}, {_enriched('qual')}"

FORMAT_DESCRIPTIONS = f"""
WITH {_QUAL_ENRICHED}
SELECT id, formatted AS job_html FROM enr"""

INSERT_TREATMENTS = f"""
WITH {_QUAL_ENRICHED}
SELECT id, job_html, anchor_found FROM enr"""

BUILD_JOB_JSONLD = f"""
WITH {_QUAL_ENRICHED}
SELECT id, jsonld_script FROM enr"""

_DRAFT_CONTENT = "'<!-- wp:html -->' || jsonld_script || '<!-- /wp:html -->' || job_html"

BUILD_DRAFTS = f"""
WITH {_QUAL_ENRICHED}
SELECT id, draft_title AS title, {_DRAFT_CONTENT} AS content, 'draft' AS status,
       job_url_direct AS footnote,
       '{{"title":' || to_json(draft_title) || ',"content":' || to_json({_DRAFT_CONTENT})
         || ',"status":"draft","meta":{{' || coalesce('"footnotes":' || to_json(job_url_direct), '')
         || '}}}}' AS payload
FROM enr"""

_INGEST_CTE = f"""
{CURRENT_POSTINGS_CTE}, {_MATCHES_CTE}, {_CAPPED_CTE}, {_SNAP_AS_OF_CTE},
kept AS (SELECT * FROM capped QUALIFY search_id = min(search_id) OVER (PARTITION BY id)),
screened AS (
  SELECT k.search_id, c.*, s.html AS original_html,
         '2-16-2026_' || replace(lower(p.occupation), ' ', '_') || '_'
           || replace(lower(p.location), ' ', '_') || '_jobs.csv' AS export_name
  FROM kept k JOIN cur c ON c.id = k.id JOIN snap_run s ON s.url = c.job_url_direct
  JOIN planned p ON p.search_id = k.search_id
  WHERE s.status_code < 400 AND s.html IS NOT NULL
    AND {_first_keyword(_visible_text('s.html'))} IS NOT NULL
),
{_enriched('screened')}"""

INGEST_ADVERTS_TO_DRAFTS = f"""
WITH {_INGEST_CTE}
SELECT search_id, id, draft_title AS title, {_DRAFT_CONTENT} AS content, 'draft' AS status,
       job_url_direct AS footnote, export_name
FROM enr
WHERE id NOT IN (SELECT posting_id FROM draft_receipts WHERE http_status = 201)"""

EXPORT_SEARCH_RESULTS = f"""
WITH {_INGEST_CTE}
SELECT export_name, id, site, nullif(title, '') AS title, nullif(company, '') AS company,
       nullif(location, '') AS location, nullif(job_url_direct, '') AS job_url_direct,
       nullif(description, '') AS description, 1 AS qualifications,
       nullif(original_html, '') AS original_html, job_html, jsonld_script
FROM enr"""

SCREEN_NEW_LINKS = f"""
WITH {CURRENT_POSTINGS_CTE},
links AS (SELECT job_url_direct AS url, count(*) AS adverts FROM cur
          WHERE job_url_direct IS NOT NULL AND job_url_direct NOT IN (SELECT url FROM page_fetches) GROUP BY 1),
snap AS (SELECT l.url, l.adverts, r.status_code, r.html,
                CASE WHEN r.url IS NULL THEN 'no recorded answer' ELSE r.error END AS error
         FROM links l LEFT JOIN page_responses r ON r.url = l.url),
{FLAGS_CTE}
SELECT s.*, CASE WHEN matched IS NULL THEN 0 ELSE 1 END AS qualifications, matched FROM snap s JOIN flags USING (url)"""

DRAFT_MODEL_REWRITES = f"""
WITH {_INGEST_CTE},
replies AS (SELECT subject, CASE WHEN error IS NULL THEN {_strip('reply')} END AS t FROM model_replies WHERE task = 'rewrite'
            QUALIFY row_number() OVER (PARTITION BY subject ORDER BY reply_id) = 1),
bodies AS (SELECT subject, CASE WHEN starts_with(t, '```') THEN
             {_strip(r"regexp_replace(regexp_replace(t, '^[^\n]*(\n|$)', ''), '```$', '')")} ELSE t END AS body FROM replies),
checked AS (
  SELECT e.*, b.body, coalesce(len(list_filter(range(5), lambda n: len(string_split(body, 'id="treat' || n || '"')) = 2)) = 5
                               AND NOT (coalesce(company, '') <> '' AND contains(lower(body), lower(company))), false) AS usable
  FROM enr e LEFT JOIN bodies b ON b.subject = e.id
  WHERE id NOT IN (SELECT posting_id FROM draft_receipts WHERE http_status = 201)),
chosen AS (SELECT * REPLACE (CASE WHEN usable THEN body ELSE job_html END AS job_html) FROM checked)
SELECT id, CASE WHEN usable THEN 'model' ELSE 'rules' END AS source, job_html, draft_title AS title, {_DRAFT_CONTENT} AS content,
       'draft' AS status, job_url_direct AS footnote
FROM chosen"""

POST_FUNNEL = f"""
WITH {CURRENT_POSTINGS_CTE}, {_OBS_CTE},
created AS (SELECT post_id, posting_id, sent_at AS created_at FROM draft_receipts WHERE http_status = 201 AND post_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY sent_at, receipt_id) = 1),
links AS (SELECT post_id, {_canonical('link')} AS page FROM listed
          QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY requested_at DESC, request_id DESC) = 1),
lives AS (SELECT p.post_id, min(p.valid_from) AS published_from FROM hist p WHERE status = 'publish' GROUP BY 1),
v AS (SELECT {_canonical('page_url')} AS page, count(DISTINCT view_id) AS views, count(DISTINCT visitor_ip) AS visitors
      FROM page_views GROUP BY 1),
c AS (SELECT {_canonical('page_url')} AS page, count(DISTINCT click_id) AS clicks FROM apply_clicks GROUP BY 1)
SELECT d.post_id, posting_id, site, created_at, published_from,
       (SELECT min(valid_from) FROM hist h WHERE h.post_id = d.post_id AND status = 'private' AND valid_from > published_from) AS private_from,
       l.page, coalesce(views, 0) AS views, coalesce(visitors, 0) AS visitors, coalesce(clicks, 0) AS clicks
FROM created d LEFT JOIN cur ON cur.id = posting_id LEFT JOIN links l USING (post_id) LEFT JOIN lives USING (post_id)
LEFT JOIN v ON v.page = l.page LEFT JOIN c ON c.page = l.page"""

BY_QUERY = {
    "post_funnel": POST_FUNNEL,
    "read_postings": READ_POSTINGS,
    "upsert_postings": UPSERT_POSTINGS,
    "upsert_page_snapshots": UPSERT_PAGE_SNAPSHOTS,
    "with_direct_link": WITH_DIRECT_LINK,
    "attach_pages": ATTACH_PAGES,
    "extract_text": EXTRACT_TEXT,
    "flag_keywords": FLAG_KEYWORDS,
    "keep_qualified": KEEP_QUALIFIED,
    "count_qualified": COUNT_QUALIFIED,
    "screen_failures": SCREEN_FAILURES,
    "keyword_hit_breakdown": KEYWORD_HIT_BREAKDOWN,
    "clean_descriptions": CLEAN_DESCRIPTIONS,
    "parse_locations": PARSE_LOCATIONS,
    "read_site_posts": READ_SITE_POSTS,
    "listing_quarantine": LISTING_QUARANTINE,
    "blank_links_to_null": BLANK_LINKS_TO_NULL,
    "parse_scores": PARSE_SCORES,
    "audit_published_posts": AUDIT_PUBLISHED_POSTS,
    "flag_invalid": FLAG_INVALID,
    "select_expired": SELECT_EXPIRED,
    "retire_expired_posts": RETIRE_EXPIRED_POSTS,
    "repeated_footnotes": REPEATED_FOOTNOTES,
    "post_status_history": POST_STATUS_HISTORY,
    "post_lifetimes": POST_LIFETIMES,
    "link_health_by_host": LINK_HEALTH_BY_HOST,
    "fetch_error_summary": FETCH_ERROR_SUMMARY,
    "rewrite_treatment_check": REWRITE_TREATMENT_CHECK,
    "draft_receipt_ledger": DRAFT_RECEIPT_LEDGER,
    "top_companies": TOP_COMPANIES,
    "cross_board_duplicates": CROSS_BOARD_DUPLICATES,
    "dedupe_page_views": DEDUPE_PAGE_VIEWS,
    "assign_arms": ASSIGN_ARMS,
    "build_exposures": BUILD_EXPOSURES,
    "sticky_arms": STICKY_ARMS,
    "resolve_treatments": RESOLVE_TREATMENTS,
    "arm_balance_test": ARM_BALANCE_TEST,
    "server_arm_consistency": SERVER_ARM_CONSISTENCY,
    "survey_id_collisions": SURVEY_ID_COLLISIONS,
    "visitor_arms_with_history": VISITOR_ARMS_WITH_HISTORY,
    "late_view_report": LATE_VIEW_REPORT,
    "hot_visitor_report": HOT_VISITOR_REPORT,
    "views_by_post_and_arm": VIEWS_BY_POST_AND_ARM,
    "referrer_board_breakdown": REFERRER_BOARD_BREAKDOWN,
    "orphan_views": ORPHAN_VIEWS,
    "exposure_conversion": EXPOSURE_CONVERSION,
    "stream_exposures": STREAM_EXPOSURES,
    "daily_exposures_stream": DAILY_EXPOSURES_STREAM,
    "hourly_view_counts_stream": HOURLY_VIEW_COUNTS_STREAM,
    "near_duplicate_descriptions": NEAR_DUPLICATE_DESCRIPTIONS,
    "posting_clusters": POSTING_CLUSTERS,
    "anonymize_employer": ANONYMIZE_EMPLOYER,
    "format_descriptions": FORMAT_DESCRIPTIONS,
    "insert_treatments": INSERT_TREATMENTS,
}
