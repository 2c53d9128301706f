"""Text expressions: visible page text, description cleaning, whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split()/str.strip() see it, written for Java regex.
WHITESPACE_CLASS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
# Python's \w for str patterns: letters, digits and the underscore, in any script.
WORD_CLASS = r"[\p{L}\p{N}_]"

# Markup that is not visible text: scripts, styles, comments and tags.
MARKUP_PATTERN = (r"(?is)(?:<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
                  r"|<[a-z/!][^>]*>)")

# Entities decoded in visible text, in this order; "&amp" with or without ";" goes last.
ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&#x27;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&copy;", "\u00a9"),
    ("&middot;", "\u00b7"),
]


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace (Python ``str.strip`` semantics)."""
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def visible_text(html: Column) -> Column:
    """Lower-cased visible text of an HTML page.

    Scripts, styles, comments and tags are removed, each removed span acting as
    a break; non-empty pieces are joined with one space, a few common entities
    are decoded, and the result is lower-cased. Null HTML gives null.
    """
    pieces = F.filter(F.split(html, MARKUP_PATTERN, -1), lambda p: p != F.lit(""))
    text = F.array_join(pieces, " ")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    text = F.regexp_replace(text, "&amp;?", "&")
    return F.lower(text)


def clean_description(c: Column) -> Column:
    """Description text fit for structured data.

    In order: null or empty gives ''; runs of three or more hyphens become a
    space; runs of CR, LF or tab become a space; everything but word
    characters, whitespace and ``. , ; : ( ) - & /`` is deleted; whitespace runs
    collapse to one space and the ends are stripped. Not idempotent.
    """
    t = F.coalesce(c, F.lit(""))
    t = F.regexp_replace(t, "-{3,}", " ")
    t = F.regexp_replace(t, r"[\r\n\t]+", " ")
    t = F.regexp_replace(t, rf"[^\p{{L}}\p{{N}}_\t-\r\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}.,;:()\-&/]", "")
    t = F.regexp_replace(t, rf"{WHITESPACE_CLASS}+", " ")
    return strip_ws(t)


def html_escape(c: Column) -> Column:
    """Escape ``& < >`` as entities (ampersand first)."""
    t = F.replace(c, F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    return F.replace(t, F.lit(">"), F.lit("&gt;"))


def literal_pattern(c: Column) -> Column:
    r"""A Java regex matching the text of ``c`` literally (``\Q...\E`` quoting)."""
    return F.concat(F.lit("\\Q"), F.replace(c, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
