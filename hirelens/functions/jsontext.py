"""JSON text as one strict value."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NUMBER_KINDS = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, the last one counting, as JSON does. Jobs that use ``json_value`` need it."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_value(text: Column) -> Column:
    """The value that ``text`` holds, or null if it is not exactly one JSON value.

    Spark's parsers stop after the first value and ignore what follows. Here the text is parsed inside an object, and it must also be
    the only element inside an array; nothing but a single value fits both places.
    """
    inside_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(elements == 1, F.try_variant_get(inside_object, "$.value", "variant"))


def kind_of(value: Column) -> Column:
    """STRING, BOOLEAN, BIGINT, OBJECT<...> and so on; VOID for a JSON null."""
    return F.schema_of_variant(value)
