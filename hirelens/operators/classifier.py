"""A soft-404 text classifier trained on pages the hosted model already scored.

Pages with a usable model score are labelled (score above 0.5 means soft
404); their visible text is tokenised, hashed into term frequencies, weighted
by IDF and fed to a logistic regression. The fitted pipeline then scores pages
that have HTML but no usable model score, so the audit can decide on them without
another model call. Everything runs in Spark ML, distributed over the pages;
page texts are computed once and checkpointed for training and prediction.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import shared_root, ship_package

from hirelens.functions.text import visible_text
from hirelens.functions.timeutil import utc_ts
from hirelens.functions.urls import url_host
from hirelens.operators.asof import latest_before
from hirelens.operators.audit import INVALID_THRESHOLD, latest_scores, parse_scores

FEATURES = 1 << 18
#: Training stops when it has converged, long before this.
MAX_ITER = 1_000


def page_texts(snapshots: DataFrame) -> DataFrame:
    """``url, text`` for snapshots that answered below 400 with HTML."""
    return (snapshots.where(F.col("html").isNotNull() & (F.col("status_code") < 400))
            .select("url", visible_text(F.col("html")).alias("text")))


def labelled_pages(snapshots: DataFrame, calls: DataFrame,
                   threshold: float = INVALID_THRESHOLD, texts: DataFrame | None = None) -> DataFrame:
    """Pages with a usable model score: ``url, text, label`` (1.0 = soft 404)."""
    scores = latest_scores(calls).where(F.col("prob_soft_404").isNotNull())
    texts = page_texts(snapshots) if texts is None else texts
    return (texts.join(scores, "url")
            .select("url", "text", (F.col("prob_soft_404") > threshold).cast("double").alias("label")))


def train_soft_404_classifier(labelled: DataFrame, features: int = FEATURES,
                              reg: float = 0.01, max_iter: int = MAX_ITER) -> PipelineModel:
    """Fit tokenizer, hashed TF-IDF and logistic regression on ``text, label``."""
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^\\p{L}\\p{N}']+"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ])
    return pipeline.fit(labelled)


def predict_soft_404(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """``url, prob_soft_404, is_soft_404`` for pages with ``url, text``."""
    scored = model.transform(pages)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select("url", prob.alias("prob_soft_404"),
                         (prob > INVALID_THRESHOLD).alias("is_soft_404"))


def soft_404_classifier(snapshots: DataFrame, calls: DataFrame) -> DataFrame:
    """Predictions for readable pages that lack a usable model score."""
    ship_package(snapshots.sparkSession)
    shared_root(snapshots.sparkSession)
    texts = page_texts(snapshots).checkpoint()
    labelled = labelled_pages(snapshots, calls, texts=texts).checkpoint()
    model = train_soft_404_classifier(labelled)
    unscored = texts.join(labelled.select("url"), "url", "left_anti")
    return predict_soft_404(model, unscored)


def scored_fetches(fetches: DataFrame, calls: DataFrame) -> DataFrame:
    """Usable model scores with the page they were given to: ``url, call_id, called_at, prob_soft_404, fetch_id``.

    That is the latest fetch of the URL at or before the call. Scores without one, or whose page has no HTML, are left out.
    """
    usable = parse_scores(calls.where(F.col("error").isNull())).where(F.col("prob_soft_404").isNotNull())
    scores = usable.select(F.col("subject").alias("url"), "call_id", "called_at", "prob_soft_404")
    page = F.struct("fetch_id", F.col("html").isNotNull().alias("has_html"))
    return (latest_before(scores, fetches, "url", "called_at", "fetched_at", "fetch_id", page)
            .where("fact.has_html").select(*scores.columns, "fact.fetch_id"))


def soft_404_agreement(fetches: DataFrame, calls: DataFrame, cut: datetime) -> DataFrame:
    """Per hiring host, how often a classifier trained on scores before ``cut`` agrees with later model scores.

    Each URL is compared once, by its latest score from ``cut`` on. The text of a page is extracted once,
    however many scores it has. Without scores before ``cut`` there is nothing to learn, and no page counts as a soft 404.
    """
    ship_package(fetches.sparkSession)
    shared_root(fetches.sparkSession)
    scores = scored_fetches(fetches, calls).withColumn("label", (F.col("prob_soft_404") > INVALID_THRESHOLD).cast("double")).checkpoint()
    texts = (fetches.join(scores.select("fetch_id").distinct(), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
             .select("fetch_id", visible_text(F.col("html")).alias("text")).checkpoint())
    earlier = scores.where(F.col("called_at") < utc_ts(cut)).join(texts, "fetch_id").select("text", "label")
    latest = (scores.where(F.col("called_at") >= utc_ts(cut)).groupBy("url")
              .agg(F.max_by(F.struct("fetch_id", "label"), F.struct("called_at", "call_id")).alias("s"))
              .select("url", "s.fetch_id", "s.label"))
    if earlier.isEmpty():
        predicted = latest.select("url", F.lit(False).alias("is_soft_404"))
    else:
        predicted = predict_soft_404(train_soft_404_classifier(earlier), latest.join(texts, "fetch_id"))
    judged = latest.join(predicted, "url").select(url_host(F.col("url")).alias("host"), (F.col("label") == 1).alias("model"), "is_soft_404")
    counts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("model").alias("model_soft_404"),
        F.count_if("is_soft_404").alias("predicted_soft_404"), F.count_if(F.col("model") == F.col("is_soft_404")).alias("agree"))
    return counts.withColumn("agreement", F.col("agree") / F.col("pages"))
