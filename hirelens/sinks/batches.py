"""Append-only tables as folders of batches, each written once and complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def write_batch(df: DataFrame, table: str) -> str:
    """Append ``df`` as a batch of its own; returns the batch's folder."""
    path = f"{table}/batch={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches so far; no rows if there are none."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def read_batch(spark: SparkSession, path: str) -> DataFrame:
    """One batch by the folder that ``write_batch`` returned."""
    return spark.read.parquet(path)
