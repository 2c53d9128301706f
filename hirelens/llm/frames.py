"""Small helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.session import new_run_dir, ship_package


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, with null text as the empty string."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Lineage ends at the files, so a lost executor costs only its running tasks.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_workers(docs: DataFrame) -> DataFrame:
    """``docs``, after making this package importable by Python workers."""
    ship_package(docs.sparkSession)
    return docs


def in_fold(doc_id, folds: int, fold: int):
    """Whether the CRC-32 of the id's text leaves remainder ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def row_key(doc_id="doc_id", text_sha256=None) -> Column:
    """A 64-bit name of a row's id and text together; ids may be null or stand on several texts."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256) if text_sha256 is None else F.col(text_sha256)
    return F.xxhash64(F.col(doc_id).cast("long"), digest)


def keyed(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with their row key as ``doc_id``."""
    return docs.select(row_key().alias("doc_id"), "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the rows whose row key is in the ``doc_id`` of ``keys``."""
    gone = stored(keys.select(F.col("doc_id").alias("removed_row_key")).distinct(), "removed-documents")
    return docs.join(gone, row_key() == gone["removed_row_key"], "left_anti")


def one_row_per_key(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of those that share both id and text; only repeated rows move."""
    again = stored(docs.groupBy(row_key().alias("repeated_row_key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select("repeated_row_key"), "repeated-rows")
    same = row_key() == again["repeated_row_key"]
    return (docs.join(again, same, "left_anti")
            .unionByName(docs.join(again, same).dropDuplicates(["repeated_row_key"]).drop("repeated_row_key")))


def slices(frames, chars: int = 4_000_000):
    """Cut pandas frames with a ``text`` column into frames of about ``chars`` characters, or one row."""
    for frame in frames:
        part = frame["text"].str.len().cumsum().to_numpy() // chars
        edges = [0, *np.flatnonzero(np.diff(part)) + 1, len(frame)] if len(frame) else []
        for a, b in zip(edges, edges[1:]):
            yield frame.iloc[a:b]


def batch_slices(batch: pa.RecordBatch, column: str = "text", size: int = 1_000_000) -> list[pa.RecordBatch]:
    """Cut a record batch, without a copy, into batches with about ``size`` bytes in a column, or one row."""
    part = np.cumsum(pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if a < b]


def released(work):
    """``work`` on record batches; at its end, unused memory that Arrow keeps goes back to the system.

    Spark keeps idle Python workers for later tasks, which would hold it all that time.
    """
    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()

    return run


FILTER_BITS = 1 << 27


def bit_filter(df: DataFrame, column: str) -> np.ndarray:
    """A bitmap of 16 MB, whatever the size of ``df``, with the bit of each value of a long column set.

    ``has_bit`` never misses a value that is there; of others it takes the more for present
    the fuller the bitmap is.
    """
    place = F.pmod(F.col(column), F.lit(FILTER_BITS)) + 1
    rows = (df.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = (row["bucket"] - 1) * len(row["bits"])
        bits[at:at + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def has_bit(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be in the bitmap."""
    place = np.asarray(values, np.int64) & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
