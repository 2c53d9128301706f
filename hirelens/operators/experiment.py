"""Assigning page views to experiment arms and checking the assignment.

Half of all views go to the control arm and one eighth to each of four
treatments. Draws come from an md5 of the view id, so they are the same on
every rerun, retry and partitioning. Sticky assignment gives a visitor the arm
of their first view; it is computed with aggregates and a join, so an address
that sends a large share of all views is combined map-side instead of landing
in one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.hashing import arm_draw, arm_of_draw, survey_id
from hirelens.functions.text import strip_ws

DEFAULT_SEED = 42
ARMS = 5
# Designed share of views per arm: control half, four treatments one eighth each.
ARM_SHARES = [0.5, 0.125, 0.125, 0.125, 0.125]


def dedupe_views(views: DataFrame) -> DataFrame:
    """One row per view id; rows sharing a view id are copies of one beacon."""
    return views.dropDuplicates(["view_id"])


def assign_arms(views: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """``view_id, draw, treatment_group`` for every distinct view."""
    ids = views.select("view_id").distinct()
    return (ids.withColumn("draw", arm_draw(seed, F.col("view_id")))
            .withColumn("treatment_group", arm_of_draw(F.col("draw"))))


def build_exposures(views: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One exposure per view: survey id, per-view arm, referrer and page."""
    v = dedupe_views(views)
    return v.select(
        "view_id",
        survey_id(seed, F.col("view_id")).alias("survey_id"),
        arm_of_draw(arm_draw(seed, F.col("view_id"))).alias("treatment_group"),
        F.col("referrer").alias("post_url"),
        F.col("page_url").alias("job_ad_url"),
        "visitor_ip", "ts")


def first_views(views: DataFrame, order: tuple[str, str] = ("ts", "view_id"),
                visitor: str = "visitor_ip") -> DataFrame:
    """Per visitor, the view id that comes first by ``order``."""
    return (views.groupBy(visitor)
            .agg(F.min(F.struct(*order)).alias("_first"))
            .select(visitor, F.col("_first.view_id").alias("first_view_id")))


def sticky_arms(views: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each distinct view with its visitor's first view and that view's arm.

    Repeated beacons cannot change a minimum, so first views are taken from the
    raw rows and only the output side is deduplicated.
    """
    first = first_views(views).withColumn(
        "treatment_group", arm_of_draw(arm_draw(seed, F.col("first_view_id"))))
    return dedupe_views(views).join(first, "visitor_ip", "inner")


def exposures_of(views: DataFrame, firsts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One exposure per distinct view, in the arm drawn for its visitor's first view.

    ``firsts`` has ``visitor_ip`` and ``first_view_id``. ``is_first`` marks that view.
    """
    arms = firsts.select("visitor_ip", "first_view_id",
                         arm_of_draw(arm_draw(seed, F.col("first_view_id"))).alias("treatment_group"))
    return (dedupe_views(views).join(arms, "visitor_ip")
            .select("view_id", "visitor_ip", "ts", survey_id(seed, F.col("view_id")).alias("survey_id"),
                    "treatment_group", F.col("referrer").alias("post_url"), F.col("page_url").alias("job_ad_url"),
                    (F.col("view_id") == F.col("first_view_id")).alias("is_first")))


def logged_exposures(views: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """What the exposure stream logs for these views: visitors keep the arm of the view that arrived first."""
    return exposures_of(views, first_views(views, ("received_at", "view_id")), seed)


def resolve_treatments(exposures: DataFrame, treatments: DataFrame) -> DataFrame:
    """The element each exposure shows; ``missing`` when its arm has no row."""
    t = treatments.select(F.col("treatment_group").alias("_arm"), "element_id", "text", "boxed")
    return (exposures.join(t, F.col("treatment_group") == F.col("_arm"), "left")
            .withColumn("missing", F.col("_arm").isNull())
            .select("view_id", "treatment_group", "element_id", "text", "boxed", "missing"))


def arm_balance_test(spark: SparkSession, views: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Chi-square test of view counts per arm against the designed shares.

    With four degrees of freedom the upper tail has the closed form
    ``exp(-x/2) * (1 + x/2)``.
    """
    counts = assign_arms(views, seed).groupBy("treatment_group").agg(F.count("*").alias("views"))
    shares = spark.createDataFrame(list(enumerate(ARM_SHARES)), "treatment_group int, design double")
    total = counts.select(F.sum("views")).scalar()
    rows = (shares.join(counts, "treatment_group", "left")
            .select("treatment_group", F.coalesce(F.col("views"), F.lit(0)).cast("bigint").alias("views"),
                    "design"))
    expected = F.coalesce(total, F.lit(0)) * F.col("design")
    with_exp = rows.withColumn("expected", expected.cast("double")) \
        .withColumn("share", (F.col("views") / F.nullif(F.coalesce(total, F.lit(0)), F.lit(0))).cast("double"))
    part = F.when(F.col("expected") > 0, (F.col("views") - F.col("expected")) ** 2 / F.col("expected"))
    chi = with_exp.select(F.sum(part)).scalar()
    return (with_exp.withColumn("chi_square", chi.cast("double"))
            .withColumn("p_value", F.exp(-F.col("chi_square") / 2) * (1 + F.col("chi_square") / 2))
            .select("treatment_group", "views", "expected", "share", "chi_square", "p_value"))


def known_arms(requests: DataFrame) -> DataFrame:
    """Per address, the arm of its earliest request that has one."""
    with_arm = requests.where(F.col("treatment_group").isNotNull())
    return (with_arm.groupBy("ip")
            .agg(F.min_by("treatment_group", F.struct("created_at", "request_id")).alias("first_arm")))


def server_arm_consistency(requests: DataFrame) -> DataFrame:
    """Whether the server kept each address on one arm.

    Responses are valid when, stripped, they are one digit 0 to 4. Counts are
    pre-aggregated per (address, response) before they meet the first arm.
    """
    answer = strip_ws(F.col("response"))
    valid = answer.rlike("^[0-4]$")
    per_answer = (requests.select("ip", F.when(valid, answer.cast("int")).alias("answer"))
                  .groupBy("ip", "answer").agg(F.count("*").alias("n")))
    first = known_arms(requests)
    joined = per_answer.join(first, "ip", "left")
    return (joined.groupBy("ip")
            .agg(F.sum("n").alias("requests"),
                 F.first("first_arm", ignorenulls=True).alias("first_arm"),
                 F.sum(F.when(F.col("answer").isNull(), F.col("n")).otherwise(0)).alias("bad_responses"),
                 F.sum(F.when(F.col("answer").isNotNull() & F.col("first_arm").isNotNull()
                              & (F.col("answer") != F.col("first_arm")), F.col("n")).otherwise(0))
                 .alias("mismatches"),
                 F.count_distinct("answer").alias("arms_answered"))
            .select("ip", F.col("requests").cast("bigint"), F.col("first_arm").cast("int"),
                    F.col("bad_responses").cast("bigint"), F.col("mismatches").cast("bigint"),
                    F.col("arms_answered").cast("bigint")))


def survey_id_collisions(requests: DataFrame) -> DataFrame:
    """Survey ids used by two or more assignment requests."""
    return (requests.groupBy("survey_id")
            .agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("ips"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
            .where(F.col("requests") >= 2))


def visitor_arms_with_history(views: DataFrame, requests: DataFrame,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Visitor arms honouring arms the server already stored; others are drawn."""
    v = dedupe_views(views)
    per_visitor = (v.groupBy("visitor_ip")
                   .agg(F.count("*").alias("views"),
                        F.min(F.struct("ts", "view_id")).alias("_first")))
    drawn = arm_of_draw(arm_draw(seed, F.col("_first.view_id")))
    known = known_arms(requests).withColumnRenamed("ip", "visitor_ip")
    return (per_visitor.join(known, "visitor_ip", "left")
            .select("visitor_ip",
                    F.coalesce(F.col("first_arm"), drawn).cast("int").alias("treatment_group"),
                    F.when(F.col("first_arm").isNotNull(), F.lit("known")).otherwise(F.lit("drawn"))
                    .alias("source"),
                    F.col("views").cast("bigint")))
