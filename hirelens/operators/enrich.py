"""Turning qualified adverts into publishable HTML and schema.org records.

All steps are native column expressions over one row, so they run inside
whole-stage code generation and need no shuffle. Rewriting rules here are
deterministic stand-ins for a model rewrite; ``inference.rewrite_descriptions``
asks a hosted model instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import clean_description, html_escape, literal_pattern, strip_ws

DEFAULT_PUBLISHER = "Example Job Board"
DEFAULT_REPLACEMENT = "the hiring company"
VALID_DAYS = 60
# Marks replaced spans between the two anonymising passes (private-use code points).
_MARK = "\ue000\ue001"


def clean_descriptions(df: DataFrame, col: str = "description",
                       out: str = "description_clean") -> DataFrame:
    """Add ``description_clean``: dividers, symbols and line breaks stripped."""
    return df.withColumn(out, clean_description(F.col(col)))


def location_parts(location: Column) -> Column:
    """Comma-separated parts of a location, each stripped, empty ones dropped."""
    return F.filter(F.transform(F.split(location, ",", -1), strip_ws), lambda p: p != F.lit(""))


def parse_locations(df: DataFrame, col: str = "location", country: str = "US") -> DataFrame:
    """Add ``city``, ``region`` (first two parts when there are two or more) and ``country``."""
    parts = location_parts(F.col(col))
    two = F.size(parts) >= 2
    return (df.withColumn("city", F.when(two, F.get(parts, 0)))
            .withColumn("region", F.when(two, F.get(parts, 1)))
            .withColumn("country", F.lit(country)))


def stamp_validity(df: DataFrame, run_ts: datetime, days: int = VALID_DAYS) -> DataFrame:
    """Add ``posted_on`` (the run's UTC date) and ``valid_through`` (``days`` later)."""
    day = run_ts.date() if run_ts.tzinfo is None else run_ts.astimezone(timezone.utc).date()
    return (df.withColumn("posted_on", F.lit(day))
            .withColumn("valid_through", F.date_add(F.col("posted_on"), days)))


def jsonld_script(publisher: str = DEFAULT_PUBLISHER) -> Column:
    """A schema.org JobPosting in a script element, from enriched columns.

    Needs ``id, title, company, description_clean, posted_on, valid_through,
    city, region, country``. ``to_json`` drops null values with their keys and
    escapes quotes; every ``</`` is written ``<\\/`` so the text cannot close
    the script element early.
    """
    doc = F.struct(
        F.lit("https://schema.org/").alias("@context"),
        F.lit("JobPosting").alias("@type"),
        F.col("title").alias("title"),
        F.col("description_clean").alias("description"),
        F.struct(F.lit("PropertyValue").alias("@type"), F.lit(publisher).alias("name"),
                 F.col("id").alias("value")).alias("identifier"),
        F.col("posted_on").alias("datePosted"),
        F.col("valid_through").alias("validThrough"),
        F.lit("FULL_TIME").alias("employmentType"),
        F.struct(F.lit("Organization").alias("@type"),
                 F.col("company").alias("name")).alias("hiringOrganization"),
        F.struct(F.lit("Place").alias("@type"),
                 F.struct(F.lit("PostalAddress").alias("@type"),
                          F.col("country").alias("addressCountry"),
                          F.col("city").alias("addressLocality"),
                          F.col("region").alias("addressRegion")).alias("address")
                 ).alias("jobLocation"),
    )
    body = F.replace(F.to_json(doc), F.lit("</"), F.lit("<\\/"))
    return F.concat(F.lit('<script type="application/ld+json">'), body, F.lit("</script>"))


def build_job_jsonld(df: DataFrame, run_ts: datetime, publisher: str = DEFAULT_PUBLISHER,
                     days: int = VALID_DAYS) -> DataFrame:
    """Add ``jsonld_script`` and the columns it is built from."""
    enriched = parse_locations(stamp_validity(clean_descriptions(df), run_ts, days))
    return enriched.withColumn("jsonld_script", jsonld_script(publisher))


def _replacement_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def anonymize(description: Column, company: Column,
              replacement: str = DEFAULT_REPLACEMENT) -> Column:
    """Replace every case-insensitive occurrence of ``company`` in ``description``.

    Matches are found left to right without overlap in one pass and marked;
    marks at the start of the text, after a newline, or after '.', '!' or '?'
    and spaces take the capitalised replacement, the rest the plain one. A null
    or empty company leaves the text as it is.
    """
    capital = replacement[:1].upper() + replacement[1:]
    pattern = F.concat(F.lit("(?iu)"), literal_pattern(company))
    marked = F.regexp_replace(description, pattern, F.lit(_MARK))
    starts = F.regexp_replace(marked, f"(^|\\n|[.!?] +){_MARK}", "$1" + _replacement_literal(capital))
    done = F.replace(starts, F.lit(_MARK), F.lit(replacement))
    return F.when(company.isNull() | (company == ""), description).otherwise(done)


def anonymize_employer(df: DataFrame, replacement: str = DEFAULT_REPLACEMENT,
                       out: str = "description_anon") -> DataFrame:
    """Add ``description_anon``: the description with the company named neutrally."""
    return df.withColumn(out, anonymize(F.col("description"), F.col("company"), replacement))


def _is_bullet(line: Column) -> Column:
    return F.coalesce(line.startswith("- ") | line.startswith("* "), F.lit(False))


def text_lines(text: Column) -> Column:
    """Escaped, stripped, non-empty lines of a text (LF, CRLF or CR breaks)."""
    return F.filter(F.transform(F.split(html_escape(text), "\\r\\n|\\r|\\n", -1), strip_ws),
                    lambda line: line != F.lit(""))


def format_descriptions(df: DataFrame, text_col: str = "description_anon",
                        out: str = "job_html") -> DataFrame:
    """Add ``job_html``: an HTML fragment under a ``<h2>title - location</h2>`` header.

    Lines starting with '#' become ``<h3>``, runs of lines starting with '- '
    or '* ' become one ``<ul>``, other non-empty lines become ``<p>``; text is
    escaped first. The header drops one trailing ', US' from the location and
    is escaped as well, so a title cannot inject markup.
    """
    lines = F.col("_lines")
    n = F.size(lines)

    def bullet_at(i):
        return _is_bullet(F.get(lines, i))

    def element(line, i):
        item = strip_ws(F.substring(line, 3, 1 << 30))
        opens = F.when((i == 0) | ~bullet_at(i - 1), F.lit("<ul>")).otherwise(F.lit(""))
        closes = F.when((i == n - 1) | ~bullet_at(i + 1), F.lit("</ul>")).otherwise(F.lit(""))
        return (
            F.when(line.startswith("#"),
                   F.concat(F.lit("<h3>"), F.regexp_replace(line, r"^[# \t]+", ""), F.lit("</h3>")))
            .when(_is_bullet(line), F.concat(opens, F.lit("<li>"), item, F.lit("</li>"), closes))
            .otherwise(F.concat(F.lit("<p>"), line, F.lit("</p>")))
        )

    location = F.regexp_replace(F.coalesce(F.col("location"), F.lit("")), r", US\z", "")
    header = F.concat(F.lit("<h2>"), html_escape(F.coalesce(F.col("title"), F.lit(""))), F.lit(" - "),
                      html_escape(location), F.lit("</h2>"))
    body = F.coalesce(F.array_join(F.transform(lines, element), ""), F.lit(""))
    return (df.withColumn("_lines", text_lines(F.col(text_col)))
            .withColumn(out, F.concat(header, body))
            .drop("_lines"))


def treatment_block(treatments: DataFrame) -> Column:
    """The hidden treatment elements, arms in order, as one scalar HTML string.

    Each arm is a hidden ``<div>`` whose id is its element id and whose content
    is its escaped text; the boxed arm carries the ``boxed`` class.
    """
    attr = F.replace(html_escape(F.col("element_id")), F.lit('"'), F.lit("&quot;"))
    cls = F.when(F.col("boxed"), F.lit("treatment boxed")).otherwise(F.lit("treatment"))
    element = F.concat(F.lit('<div id="'), attr, F.lit('" class="'), cls, F.lit('" hidden>'),
                       html_escape(F.coalesce(F.col("text"), F.lit(""))), F.lit("</div>"))
    items = F.array_sort(F.collect_list(F.struct(F.col("treatment_group"), element.alias("html"))))
    block = F.concat(F.lit('<div class="treatments">'),
                     F.array_join(F.transform(items, lambda s: s["html"]), ""), F.lit("</div>"))
    return treatments.select(F.coalesce(block, F.lit(""))).scalar()


# The first '</ul>' after a heading that introduces the qualifications list.
ANCHOR_PATTERN = (r"(?s)^(.*?<h3>[^<]*?(?iu:qualification|what you['’]ll need"
                  r"|what you['’]ll bring)[^<]*</h3>.*?</ul>)")


def insert_treatments(df: DataFrame, treatments: DataFrame, html_col: str = "job_html") -> DataFrame:
    """Put the treatment block right after the qualifications list.

    Sets ``anchor_found``; without an anchor the block is appended. Removing
    the block gives the input back exactly.
    """
    html = F.col(html_col)
    block = treatment_block(treatments)
    prefix = F.col("_prefix")
    rest = F.substring(html, F.length(prefix) + 1, 1 << 30)
    return (df.withColumn("_prefix", F.regexp_extract(html, ANCHOR_PATTERN, 1))
            .withColumn("anchor_found", F.length(prefix) > 0)
            .withColumn(html_col, F.when(F.col("anchor_found"), F.concat(prefix, block, rest))
                        .otherwise(F.concat(html, block)))
            .drop("_prefix"))


def build_drafts(df: DataFrame, preamble: str = "") -> DataFrame:
    """Compose ``title, content, status, footnote, payload`` for each advert.

    Needs ``title, location, jsonld_script, job_html, job_url_direct``. The
    payload is the JSON body a publishing API takes for a new draft.
    """
    title = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" - "),
                     F.coalesce(F.col("location"), F.lit("")))
    content = F.concat(F.lit("<!-- wp:html -->"), F.coalesce(F.col("jsonld_script"), F.lit("")),
                       F.lit("<!-- /wp:html -->"), F.lit(preamble),
                       F.coalesce(F.col("job_html"), F.lit("")))
    out = (df.withColumn("_title", title).withColumn("_content", content)
           .withColumn("_footnote", F.col("job_url_direct"))
           .drop("title", "content", "status", "footnote", "payload")
           .withColumnRenamed("_title", "title").withColumnRenamed("_content", "content")
           .withColumn("status", F.lit("draft"))
           .withColumnRenamed("_footnote", "footnote"))
    payload = F.to_json(F.struct(F.col("title"), F.col("content"), F.col("status"),
                                 F.struct(F.col("footnote").alias("footnotes")).alias("meta")))
    return out.withColumn("payload", payload)


def enrich_adverts(df: DataFrame, treatments: DataFrame, run_ts: datetime,
                   publisher: str = DEFAULT_PUBLISHER, replacement: str = DEFAULT_REPLACEMENT,
                   days: int = VALID_DAYS) -> DataFrame:
    """Rule-based enrichment: JSON-LD, anonymised and formatted HTML, treatments."""
    with_ld = build_job_jsonld(df, run_ts, publisher, days)
    return insert_treatments(format_descriptions(anonymize_employer(with_ld, replacement)), treatments)
