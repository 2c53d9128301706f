"""Board exports: lines of the boards' export files as typed adverts, and unions of whole exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.jsontext import NUMBER_KINDS, allow_repeated_keys, json_value, kind_of
from hirelens.schemas import JOB_POSTINGS

BOARDS = ["indeed", "linkedin", "zip_recruiter", "google", "glassdoor"]
RECORD_COLUMNS = [f for f in JOB_POSTINGS if f.name not in ("site", "scraped_at")]


def _typed(record: Column, column: T.StructField) -> Column:
    """The value of the column's key, or null if the key is missing or its value is of another type.

    Text must be a JSON string, a date a string YYYY-MM-DD that is a real date. An amount may be a number or a
    string of digits with an optional decimal part.
    """
    value = F.try_variant_get(record, f"$.{column.name}", "variant")
    kind, text = kind_of(value), F.try_variant_get(value, "$", "string")
    is_text = kind == "STRING"
    if column.dataType == T.DateType():
        return F.when(is_text & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    if column.dataType == T.BooleanType():
        return F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    if column.dataType == T.DoubleType():
        return (F.when(kind.rlike(NUMBER_KINDS), F.try_variant_get(value, "$", "double"))
                .when(is_text & text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.try_cast("double")))
    return F.when(is_text, text)


def _parsed(exports: DataFrame) -> DataFrame:
    allow_repeated_keys(exports.sparkSession)
    value = exports.withColumn("value", json_value(F.col("record")))
    kind = kind_of(F.col("value"))
    named = F.coalesce(_typed(F.col("value"), JOB_POSTINGS["id"]) != "", F.lit(False))
    return value.withColumn("reason", F.when(F.col("value").isNull(), "not_json")
                            .when(~kind.startswith("OBJECT"), "not_object").when(~named, "no_id"))


def read_postings(exports: DataFrame) -> DataFrame:
    """One typed advert per export line (``record_id, site, exported_at, record``) that is an object with an id.

    Boards leave out or add keys: a missing one gives null, an unknown one is ignored. Repeated adverts stay.
    """
    return _parsed(exports).where("reason IS NULL").select(
        "record_id", "site", "exported_at", *[_typed(F.col("value"), c).alias(c.name) for c in RECORD_COLUMNS])


def unreadable_records(exports: DataFrame) -> DataFrame:
    """The lines that ``read_postings`` leaves out, with ``reason``: not_json, not_object or no_id."""
    return _parsed(exports).where("reason IS NOT NULL").select("record_id", "site", "exported_at", "record", "reason")


def union_boards(*exports: DataFrame) -> DataFrame:
    """All rows of all exports, matched by column name; missing columns are null.

    No de-duplication: repeated rows and cross-board copies stay.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports)
