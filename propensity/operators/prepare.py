"""Row-level cleaning and labelling of typed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.functions.dates import iso_weekday, redeemed_within
from propensity.functions.discount import discount_rate, is_threshold, min_spend

DEFAULT_HORIZON_DAYS = 15


def prepare(clean: DataFrame) -> DataFrame:
    """Fill missing distance with -1 and derive the per-row discount and day columns.

    Adds ``is_threshold``, ``discount_rate``, ``min_spend``, ``distance_missing``
    (1 if the filled distance is -1, so a stored -1 counts as missing) and
    ``iso_weekday`` (Monday 1 ... Sunday 7).  Works for both logs.
    """
    filled = F.coalesce(F.col("distance"), F.lit(-1))
    return clean.withColumns(
        {
            "distance": filled,
            "is_threshold": is_threshold("discount_spec"),
            "discount_rate": discount_rate("discount_spec"),
            "min_spend": min_spend("discount_spec"),
            "distance_missing": (filled == -1).cast("int"),
            "iso_weekday": iso_weekday("received_on"),
        }
    )


def add_label(prepared: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Append ``label``: 1 if redeemed at most ``horizon_days`` after receipt."""
    return prepared.withColumn("label", redeemed_within("received_on", "consumed_on", horizon_days))


def onehot_distance(prepared: DataFrame, categories=tuple(range(-1, 11))) -> DataFrame:
    """One 0/1 indicator per distance bucket; the categories are fixed, so the
    columns exist whatever occurs, and an unknown value gets all zeros."""
    def name(k: int) -> str:
        return "distance_m1" if k == -1 else f"distance_{k}" if k >= 0 else f"distance_m{-k}"

    return prepared.select(
        "user_id",
        "merchant_id",
        "coupon_id",
        "received_on",
        "consumed_on",
        "distance",
        *[(F.col("distance") == k).cast("int").alias(name(k)) for k in categories],
    )
