"""CSV export that keeps multi-line HTML and surrounding spaces intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Writer and reader options that make text round-trip: quote with '"' and
# escape a quote by doubling it, keep leading and trailing spaces, allow line
# breaks inside quoted fields.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def export_csv(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` as CSV with one folder per value of ``partition_col``."""
    df.write.options(**CSV_OPTIONS).partitionBy(partition_col).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """Read an export written by ``export_csv`` back with its schema."""
    data_fields = [f for f in schema.fields if f.name != partition_col]
    full = T.StructType(data_fields + [T.StructField(partition_col, T.StringType())])
    df = spark.read.options(**CSV_OPTIONS).schema(full).csv(path)
    return df.select(*[f.name for f in schema.fields])
