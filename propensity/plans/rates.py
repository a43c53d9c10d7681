"""Redemption rates over the whole training log and cheap distinct counting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensity.functions.dates import weekday
from propensity.operators.periods import LABEL_DAYS, TRAIN
from propensity.operators.sketches import approx_distinct_per_group
from propensity.plans import reference_sql as R
from propensity.plans.common import label_window_rows, labelled_receipts


def redemption_rate(labelled: DataFrame, by: Column, name: str) -> DataFrame:
    """Receipts, redeemed receipts and their ratio per value of ``by`` (received rows only)."""
    return (
        labelled.where(F.col("received_on").isNotNull())
        .groupBy(by.alias(name))
        .agg(F.count(F.lit(1)).alias("receipt_cnt"), F.sum("label").cast("long").alias("redeemed_cnt"))
        .withColumn("redeem_rate", F.col("redeemed_cnt").cast("double") / F.col("receipt_cnt").cast("double"))
    )


def redemption_rate_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share redeemed within 15 days per raw discount text."""
    return redemption_rate(labelled_receipts(spark, data_dir), F.col("discount_spec"), "discount_spec")


def redemption_rate_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share redeemed within 15 days per distance bucket (-1 for unknown)."""
    return redemption_rate(labelled_receipts(spark, data_dir), F.col("distance"), "distance")


def weekday_redemption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share redeemed within 15 days per weekday of receipt (Monday 0)."""
    return redemption_rate(labelled_receipts(spark, data_dir), weekday("received_on"), "weekday")


def redemption_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from receipt to purchase of used coupons, with the running share redeemed by then.

    One row per delay in days (negative when the purchase is dated before the
    receipt) over the whole cleaned training log: used_cnt rows, and
    cumulative_share, the share of all used coupons redeemed within that
    delay -- the curve from which a label horizon is chosen.  The running sum
    runs over the per-delay table, whose size is bounded by the log's day span.
    """
    used = labelled_receipts(spark, data_dir).where(
        F.col("received_on").isNotNull() & F.col("consumed_on").isNotNull()
    )
    per_delay = used.groupBy(F.datediff("consumed_on", "received_on").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("used_cnt")
    )
    running = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return per_delay.select(
        "delay_days",
        "used_cnt",
        (F.sum("used_cnt").over(running).cast("double") / F.sum("used_cnt").over(everything).cast("double")).alias(
            "cumulative_share"
        ),
    )


def merchant_user_cnt_approx(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                             days: int = LABEL_DAYS) -> DataFrame:
    """Estimated distinct recipients per merchant of a label window, from mergeable sketches."""
    rows = label_window_rows(spark, data_dir, start, days)
    return approx_distinct_per_group(rows, ["merchant_id"], "user_id", "approx_user_cnt")


def _rate_sql(expr: str, name: str) -> str:
    return f"""WITH {R.LABELLED}
SELECT {expr} AS {name}, count(*) AS receipt_cnt, CAST(sum(label) AS BIGINT) AS redeemed_cnt,
       CAST(sum(label) AS DOUBLE) / count(*) AS redeem_rate
FROM labelled WHERE received_on IS NOT NULL GROUP BY 1"""


REDEMPTION_RATE_BY_DISCOUNT_SQL = _rate_sql("discount_spec", "discount_spec")
REDEMPTION_RATE_BY_DISTANCE_SQL = _rate_sql("distance", "distance")
WEEKDAY_REDEMPTION_RATE_SQL = _rate_sql("CAST(isodow(received_on) - 1 AS INTEGER)", "weekday")

REDEMPTION_DELAY_PROFILE_SQL = f"""WITH {R.LABELLED},
per_delay AS (
  SELECT CAST(consumed_on - received_on AS INTEGER) AS delay_days, count(*) AS used_cnt
  FROM labelled WHERE received_on IS NOT NULL AND consumed_on IS NOT NULL GROUP BY 1
)
SELECT delay_days, used_cnt,
       CAST(sum(used_cnt) OVER (ORDER BY delay_days) AS DOUBLE) / sum(used_cnt) OVER () AS cumulative_share
FROM per_delay"""
