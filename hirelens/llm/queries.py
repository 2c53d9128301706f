"""The operators applied to a folder of landed tables, with production parameters.

Each function takes (spark, folder), reads whole tables and returns the operator's result,
in some cases with texts reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import byte_bpe, decontamination, exact_dedup, filter_audit, language_id, language_model
from hirelens.llm import ngram_join, pii, substring_dedup, token_counts, toxicity, url_filter
from hirelens.llm.frames import in_fold

#: Hosts and paths of URLs that are blocked or allowed; the longest that fits decides.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_contaminated(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def find_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages to remove because an earlier document has them."""
    return substring_dedup.repeated_passages(_table(spark, base, "documents"))


def find_exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """The copy that stays for each document."""
    return exact_dedup.exact_duplicates(_table(spark, base, "documents"))


def encode_and_decode(spark: SparkSession, base: str) -> DataFrame:
    """Token counts, and digests of each document's ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    both = byte_bpe.decode(byte_bpe.encode(_table(spark, base, "documents"), ranks), ranks)
    return both.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def connect_similar(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that share 85% of their four-word sequences."""
    return ngram_join.similar_documents(_table(spark, base, "documents"))


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and spans of personal data and of terms that reveal it."""
    docs = _table(spark, base, "documents")
    found = pii.find_personal_data(docs, pii.disclosing_terms(docs))
    patterns = F.concat(*map(pii.written, pii.KINDS))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(F.array_join(patterns, ","), 256).alias("base_sha256"),
                        F.array_join(F.concat(patterns, pii.written("term")), ",").alias("spans"))


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """The main language of each document; a third of the documents is held out of training."""
    docs = _table(spark, base, "documents").withColumn("held_out", in_fold("doc_id", 3, 1))
    model = language_id.learn_languages(docs.where("not held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def score_language_model(spark: SparkSession, base: str) -> DataFrame:
    """Log-probabilities of each document; a seventh of the documents is held out of training."""
    docs = _table(spark, base, "documents")
    model = language_model.learn_language_model(docs.where(~in_fold("doc_id", 7, 2)))
    return language_model.score_texts(docs, model).withColumn("held_out", in_fold("doc_id", 7, 2))


def count_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts, and which documents exceed 2,048 tokens."""
    return token_counts.token_counts(_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The chance that each document is toxic; labels of a fifth of the documents are held out."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def audit_filters(spark: SparkSession, base: str) -> DataFrame:
    """Per source, what each of five text filters removes at each place of every order."""
    counts = filter_audit.failure_counts(_table(spark, base, "documents"), _table(spark, base, "labels"))
    return filter_audit.filter_interactions(counts, "ABCDE")


def judge_urls(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be used by its URL, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, base, "pages"), rules)
