"""Personal data: patterns, and terms that give a protected entity away.

E-mail and IP addresses, card and phone numbers are found by pattern. Terms that keep
company with one of these in text after text disclose it even where it is cut out. How
much a term discloses of an entity is estimated from how often they stand together in the
corpus: near 1 when many texts hold the term and all of them the entity beside it.
Everything is native expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.frames import id_and_text, stored

# The guards before a first character only spare the search from starting again inside a run.
_MAIL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
TERM = r"[\p{L}\p{N}][\p{L}\p{N}'-]{3,}"
KINDS = ("email", "ip", "card", "phone")
_SPANS = "array<struct<start:int,end:int,value:string>>"
#: Matches whose places are added up in one array, as adding to an array copies it.
_BLOCK = 200


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _found(text: Column, pattern: Column) -> Column:
    """Start, end and value of each match, in code points."""
    state = f"array<struct<at:int,spans:{_SPANS}>>"
    none = F.array().cast(_SPANS).alias("spans")

    def parts(hits: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
        return F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), none)
        return F.concat(done, F.array(F.aggregate(block, begin, add))).cast(state)

    def places(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(parts) / _BLOCK).cast("int")),
                             lambda i: F.slice(parts, i * _BLOCK + 1, F.lit(_BLOCK)))
        return F.aggregate(blocks, F.array(F.struct(F.lit(0).alias("at"), none)).cast(state), add_block,
                           lambda done: F.flatten(F.transform(done, lambda d: d["spans"])))

    return _once(_once(F.regexp_extract_all(text, pattern, F.lit(0)), parts), places)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def pattern_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind in order of their start."""
    checks = {
        "email": (EMAIL, F.contains(text, F.lit("@")), lambda v: F.lit(True)),
        "ip": (IP, text.rlike(r"[0-9]\.[0-9]"), lambda v: v.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        "card": (CARD, text.rlike(CARD), lambda v: F.call_function("luhn_check", _digits(v))),
        "phone": (PHONE, F.contains(text, F.lit("+")), lambda v: F.length(_digits(v)).between(8, 15))}

    def passing(pattern: str, likely: Column, check) -> Column:
        spans = F.filter(_found(text, F.lit(pattern)), lambda s: check(s["value"]))
        return F.when(likely, spans).otherwise(F.array().cast(_SPANS))

    return {kind: passing(*parts) for kind, parts in checks.items()}


def disclosing_terms(docs: DataFrame, reach: int = 80, threshold: float = 0.65) -> DataFrame:
    """Terms that reveal a protected entity, learned from all of ``docs``.

    A term is a word of four or more letters and digits within ``reach`` characters of an
    entity found by pattern. All counts are of distinct texts, so copies change nothing: D
    texts, n(t) that hold the term, n(e) the entity and n(t, e) the term near the entity.
    The chance of the entity where the term stands is put low, at q = n(t, e) / (n(t) + 1), as
    if one more text held the term without the entity. The disclosure is (q - p) / (1 - p)
    with p = n(e) / D: the part of the doubt about the entity that the term removes. One text
    gives at most 1/2 in a corpus of any size, and two that agree 2/3. Words around the entity
    that are the same in all texts, as in a copied passage, count as no evidence.
    An entity that is in every text has nothing to disclose.
    Returns ``entity``, ``term`` (lower case) and ``disclosure`` for pairs with at least
    ``threshold``.
    """
    texts = id_and_text(docs).select("text", F.xxhash64("text").alias("digest"))
    copies = stored(texts.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated-texts")
    more = copies.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("more"))
    size = texts.agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(more)).select((F.col("rows") - F.col("more")).alias("d"))
    spans = texts.select("text", "digest", F.explode(F.concat(*pattern_spans(F.col("text")).values())).alias("span"))
    start, end = F.col("span.start"), F.col("span.end")
    first = F.greatest(start - reach, F.lit(0))
    before = F.regexp_replace(F.substring("text", first + 1, start - first), r"^\S+", "")
    after = F.regexp_replace(F.substring("text", end + 1, F.lit(reach)), r"\S+$", "")
    words = F.regexp_extract_all(F.lower(F.concat_ws(" ", before, after)), F.lit(TERM), F.lit(0))
    contexts = stored(spans.select(F.lower("span.value").alias("entity"), "digest", F.array_distinct(words).alias("terms"))
                      .distinct(), "entity-contexts")
    entities = contexts.select("entity", "digest").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_e"))
    near = contexts.select("entity", "digest", F.xxhash64("terms").alias("context"), F.explode("terms").alias("term"))
    pairs = stored(near.groupBy("entity", "term", "digest").agg(F.min("context").alias("low"), F.max("context").alias("high"))
                   .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n_te"), F.min("low").alias("low"),
                                                  F.max("high").alias("high"))
                   .where((F.col("low") != F.col("high")) & (F.col("n_te") / (F.col("n_te") + 1) >= threshold))
                   .select("entity", "term", "n_te"), "entity-terms")
    # Each of n copies counts 1 / n, so that no text has to move to be counted once.
    held = (texts.join(copies, "digest", "left")
            .select((1 / F.coalesce("copies", F.lit(1))).alias("share"), F.explode(F.array_distinct(
                F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term")))
    counts = held.groupBy("term").agg(F.round(F.sum("share")).alias("n_t"))
    # The disclosure is at most q, so common terms cannot reach the threshold with any entity.
    telling = stored(pairs.groupBy("term").agg(F.max("n_te").alias("most")).join(counts, "term").join(F.broadcast(size))
                     .where(F.col("most") / (F.col("n_t") + 1) >= threshold)
                     .select("term", "n_t", "d"), "telling-terms")
    p = F.col("n_e") / F.col("d")
    q = F.col("n_te") / (F.col("n_t") + 1)
    return (pairs.join(telling, "term").join(entities, "entity").where("n_e < d")
            .withColumn("disclosure", (q - p) / (1 - p))
            .where(F.col("disclosure") >= threshold).select("entity", "term", "disclosure"))


def find_personal_data(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Find personal data and the terms that reveal it.

    ``terms`` comes from ``disclosing_terms``; a term is marked in the documents that
    mention its entity. Returns one row per input row: ``doc_id``, ``text`` and an array of
    spans (``start``, ``end``, ``value``; code points, end exclusive) for each of ``email``,
    ``ip``, ``card``, ``phone`` and ``term``, each in order. Spans of different patterns may
    overlap; a term's do not overlap the others.
    """
    texts = id_and_text(docs)
    patterns = pattern_spans(F.col("text"))
    terms = stored(terms, "disclosing-terms")
    mentions = (texts.select("doc_id", F.explode(F.concat(*patterns.values())).alias("span"))
                .select("doc_id", F.lower("span.value").alias("entity"))
                .join(terms, "entity").groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms")))
    mentions = stored(mentions, "revealing-documents").withColumnRenamed("doc_id", "mention_id")
    quoted = F.transform("terms", lambda t: F.concat(F.lit(r"\Q"), t, F.lit(r"\E")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    rows = (texts.join(mentions, F.col("doc_id").eqNullSafe(F.col("mention_id")), "left")
            .select("doc_id", "text", "terms", *[c.alias(k) for k, c in patterns.items()]))
    apart = F.filter(_found(F.col("text"), pattern), lambda t: ~F.exists(
        F.concat(*KINDS), lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return rows.select("doc_id", "text", *KINDS,
                       F.when(F.col("terms").isNotNull(), apart).otherwise(F.array().cast(_SPANS)).alias("term"))


def written(kind: str) -> Column:
    """The spans of a kind as ``kind:start:end`` texts."""
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def sanitised(found: DataFrame) -> DataFrame:
    """Generalise every span to its kind in square brackets, such as ``[email]``; terms go.

    Takes the result of ``find_personal_data`` and returns ``doc_id`` and ``text``. Where
    spans overlap, the earlier one, then the longer one, is written.
    """
    def marks(kind: str) -> Column:
        put = F.lit("" if kind == "term" else f"[{kind}]").alias("put")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("minus_end"), put))

    marked = F.array_sort(F.concat(*map(marks, (*KINDS, "term"))))
    text = F.col("text")
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def write(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(
            (-span["minus_end"]).alias("at"), F.concat(done["out"], gap, span["put"]).alias("out"))).otherwise(done)

    rest = F.aggregate(marked, begin, write)
    return (found.select("doc_id", "text", rest.alias("done"))
            .select("doc_id", F.concat("done.out", F.substring("text", F.col("done.at") + 1, F.length("text")))
                    .alias("text")))
