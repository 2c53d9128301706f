"""Clean a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder): the documents that its predecessor kept and the
folder of the landed tables. All but the last return documents with their columns. Rows are
told apart by id and text together, as ids may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.byte_bpe import decode, encode
from hirelens.llm.decontamination import contaminated_documents
from hirelens.llm.exact_dedup import exact_duplicates
from hirelens.llm.frames import keyed, one_row_per_key, row_key, stored, without
from hirelens.llm.ngram_join import similar_documents
from hirelens.llm.queries import tokenizer_file
from hirelens.llm.toxicity import learn_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove documents that are predicted toxic."""
    return without_toxic(docs, learn_toxicity(docs, spark.read.parquet(f"{base}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one of the documents with identical text, on one row."""
    copies = exact_duplicates(docs).where("not kept")
    return one_row_per_key(without(docs, copies.select(row_key("doc_id", "text_sha256").alias("doc_id"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word sequences."""
    groups = similar_documents(keyed(docs), words=5, percent=80).withColumnRenamed("doc_id", "key")
    ids = docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"))
    members = stored(groups.join(ids, "key"), "near-copies")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.key")
    # A text without words is in a group of its own.
    return without(docs, members.join(first, "key", "left_anti").select(F.col("key").alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return without(docs, contaminated_documents(keyed(docs), spark.read.parquet(f"{base}/benchmark.parquet")))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document's token ids, and the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    # Stored in between, a task needs one Python worker at a time, not one for each of the two.
    coded = decode(stored(encode(docs, ranks), "token-ids"), ranks)
    return coded.select("doc_id", coded["decoded"].cast("string").alias("text"), "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name}")
    return docs
