"""Deterministic draws for the experiment.

A draw depends only on its purpose, the seed and the view id, so it survives
retries, repartitioning and reruns, and any engine with md5 can repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROL_DRAWS = 4        # draws 0..3 of 8 are the control arm (one half)
DRAW_RANGE = 8           # draws 4..7 give arms 1..4 (one eighth each)
SURVEY_ID_BASE = 1_000_000_000
SURVEY_ID_SPAN = 9_000_000_000


def draw_hash(purpose: str, seed: int, key: Column) -> Column:
    """First 15 hex digits of md5('<purpose>:<seed>:<key>') as a bigint."""
    text = F.concat(F.lit(f"{purpose}:{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def arm_draw(seed: int, view_id: Column) -> Column:
    """Draw 0..7 for a view."""
    return F.pmod(draw_hash("arm", seed, view_id), F.lit(DRAW_RANGE)).cast("int")


def arm_of_draw(draw: Column) -> Column:
    """Arm 0 for draws 0..3, else draw - 3 (arms 1..4)."""
    return F.greatest(draw - F.lit(CONTROL_DRAWS - 1), F.lit(0)).cast("int")


def survey_id(seed: int, view_id: Column) -> Column:
    """Ten-digit survey id drawn per view; may repeat, so it is not a key."""
    return (F.lit(SURVEY_ID_BASE)
            + F.pmod(draw_hash("survey", seed, view_id), F.lit(SURVEY_ID_SPAN))).cast("bigint")
