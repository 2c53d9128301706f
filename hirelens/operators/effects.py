"""What the treatments do: conversion per arm, and effects between views of the same page.

Both start from exposures as the stream logs them and from apply-click beacons. Views are
counted per page, arm and visitor before anything else, so an address or a page with a large share of all
views is a few rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.urls import canonical_page
from hirelens.operators.experiment import ARMS
from hirelens.session import shared_root

NORMAL_95 = 1.96
EFFECTS_SCHEMA = ("treatment_group int, exposures long, effect double, std_error double, "
                  "ci_low double, ci_high double")


def _clicks_per_view(clicks: DataFrame) -> DataFrame:
    return (clicks.where(F.col("view_id").isNotNull()).groupBy("view_id")
            .agg(F.count_distinct("click_id").alias("clicks")))


def exposure_conversion(exposures: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per arm, how many exposures and visitors led to an apply click; arms without exposures get zeros.

    A click belongs to the exposure whose view it names. Repeated beacons count once.
    """
    per_visitor = (exposures.select("view_id", "treatment_group", "visitor_ip").join(_clicks_per_view(clicks), "view_id", "left")
                   .groupBy("treatment_group", "visitor_ip")
                   .agg(F.count(F.lit(1)).alias("exposures"), F.sum("clicks").alias("clicks"), F.count("clicks").alias("clicked")))
    per_arm = (per_visitor.groupBy("treatment_group")
               .agg(F.sum("exposures").alias("exposures"), F.sum("clicks").alias("clicks"), F.sum("clicked").alias("clicked"),
                    F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("clicked") > 0).alias("visitors_clicked")))
    arms = exposures.sparkSession.range(ARMS).select(F.col("id").cast("int").alias("treatment_group"))
    counts = ["exposures", "clicks", "clicked", "visitors", "visitors_clicked"]
    return (arms.join(per_arm, "treatment_group", "left")
            .select("treatment_group", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
            .withColumn("exposure_rate", F.try_divide("clicked", "exposures"))
            .withColumn("visitor_rate", F.try_divide("visitors_clicked", "visitors")))


def _connected(gram: np.ndarray) -> bool:
    """Whether a chain of pages links every arm with every other, each page showing two neighbours.

    Only then do comparisons within pages determine all effects. Off the diagonal, ``gram`` is below zero
    for two arms that share a page.
    """
    reached, grown = np.zeros(len(gram), bool), np.eye(len(gram), dtype=bool)[0]
    while (reached != grown).any():
        reached = grown
        grown = reached | (gram[reached] < 0).any(axis=0)
    return bool(reached.all())


def treatment_effects(exposures: DataFrame, clicks: DataFrame) -> DataFrame:
    """How much each treatment raises the chance of an apply click over the control arm.

    Least squares of "this view was clicked" on the arm with an intercept for each canonical page. The
    intercepts are removed by centring arms and clicks within their page, which leaves a system with one
    unknown per treatment, whose sums Spark gathers. A page seen under one arm centres to
    zero. Standard errors allow for any dependence between the views of one address. If the effects are not uniquely determined,
    all estimates are null.
    """
    spark = exposures.sparkSession
    shared_root(spark)
    arms = range(ARMS)
    cells = (exposures.select("view_id", "visitor_ip", "treatment_group", 
                              F.coalesce(canonical_page(F.col("job_ad_url")), F.lit("")).alias("page"))
             .join(_clicks_per_view(clicks), "view_id", "left")
             .groupBy("page", "treatment_group", "visitor_ip")
             .agg(F.count(F.lit(1)).alias("n"), F.count("clicks").alias("y")).checkpoint())
    pages = (cells.groupBy("page")
             .agg(F.sum("n").alias("page_n"), F.sum("y").alias("page_y"),
                  F.array(*[F.sum(F.when(F.col("treatment_group") == a, F.col("n")).otherwise(0)) for a in arms]).alias("arm_n"),
                  F.array(*[F.sum(F.when(F.col("treatment_group") == a, F.col("y")).otherwise(0)) for a in arms]).alias("arm_y"))
             .checkpoint())
    n, y = (lambda a: F.col("arm_n")[a]), (lambda a: F.col("arm_y")[a])
    pairs = [(a, b) for a in arms for b in arms]
    sums = pages.agg(*[F.sum(n(a)) for a in arms],
                     *[F.sum((n(a) if a == b else F.lit(0)) - n(a) * n(b) / F.col("page_n")) for a, b in pairs],
                     *[F.sum(y(a) - n(a) * F.col("page_y") / F.col("page_n")) for a in arms]).first()
    totals = [x or 0 for x in sums[:ARMS]]
    gram = np.array([x or 0.0 for x in sums[ARMS:ARMS + len(pairs)]], float).reshape(ARMS, ARMS)
    if not _connected(gram):
        rows = [(a, totals[a], None, None, None, None) for a in arms[1:]]
        return spark.createDataFrame(rows, EFFECTS_SCHEMA)
    inverse = np.linalg.inv(gram[1:, 1:])
    effect = inverse @ np.array(sums[-ARMS + 1:], float)

    # Centred arms of a cell, and what the model leaves unexplained of its clicks.
    own = [(F.col("treatment_group") == a).cast("double") - n(a) / F.col("page_n") for a in arms[1:]]
    expected = F.col("page_y") / F.col("page_n") + sum(float(e) * x for e, x in zip(effect, own))
    rest = F.col("y") - F.col("n") * expected
    visitors = cells.join(pages, "page").groupBy("visitor_ip").agg(*[F.sum(x * rest).alias(f"s{i}") for i, x in enumerate(own)])
    k = len(own)
    meat = np.array(visitors.agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{j}")) for i in range(k) for j in range(k)]).first(), float)
    error = np.sqrt(np.diag(inverse @ meat.reshape(k, k) @ inverse))
    rows = [(a, totals[a], float(b), float(s), float(b - NORMAL_95 * s), float(b + NORMAL_95 * s))
            for a, b, s in zip(arms[1:], effect, error)]
    return spark.createDataFrame(rows, EFFECTS_SCHEMA)
