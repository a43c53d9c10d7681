"""Purchases made without a coupon although the buyer held one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.operators.prepare import DEFAULT_HORIZON_DAYS
from propensity.plans import reference_sql as R
from propensity.plans.windows import prepare_receipts
from propensity.sources.tables import materialize

_PURCHASE = ["user_id", "merchant_id", "consumed_on"]


def with_open_receipts(purchases: DataFrame, receipts: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Each purchase with the unused coupons of its merchant that the buyer held that day.

    A receipt is open from its day for ``horizon_days`` more, until the day before it is used.  Only receipts of users who
    bought at that merchant are spread over their open days, so purchases and receipts meet by equal keys and a user
    with very many of both needs no comparison of all with all.  Repeated receipts count each time.
    """
    keys = purchases.select("user_id", "merchant_id").distinct()
    held = (receipts.where(F.col("received_on").isNotNull())
            .groupBy("user_id", "merchant_id", "coupon_id", "received_on", "consumed_on")
            .agg(F.count("*").alias("copies"), F.min("discount_rate").alias("rate"))
            .join(keys, ["user_id", "merchant_id"], "left_semi"))
    last = F.least(F.date_add("received_on", horizon_days), F.date_sub("consumed_on", 1))
    days = held.where(last >= F.col("received_on")).withColumn("day", F.explode(F.sequence("received_on", last)))
    by_coupon = days.groupBy("user_id", "merchant_id", F.col("day").alias("consumed_on"), "coupon_id").agg(
        F.sum("copies").alias("copies"), F.max("received_on").alias("latest"), F.min("rate").alias("rate"))
    by_day = by_coupon.groupBy(_PURCHASE).agg(
        F.sum("copies").alias("open_receipt_cnt"), F.count("*").alias("open_coupon_cnt"),
        F.max("latest").alias("last_received_on"), F.min("rate").alias("best_discount_rate"))
    return purchases.select(_PURCHASE).join(by_day, _PURCHASE, "left").fillna(0, ["open_receipt_cnt", "open_coupon_cnt"])


def missed_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plain purchase of the training log with the coupons that could have been used for it.

    Returns ``user_id, merchant_id, consumed_on, open_receipt_cnt, open_coupon_cnt, last_received_on, best_discount_rate``; the best
    rate is the smallest, which saves most.
    """
    log = materialize(prepare_receipts(spark, data_dir).select(
        "user_id", "merchant_id", "coupon_id", "received_on", "consumed_on", "discount_rate"), "receipts-and-purchases")
    plain = F.col("coupon_id").isNull() & F.col("received_on").isNull() & F.col("consumed_on").isNotNull()
    return with_open_receipts(log.where(plain), log)


MISSED_REDEMPTIONS_SQL = f"""WITH {R.CLEAN_RECEIPTS},
prepared AS ({R.prepared_select('clean_receipts', True)})
SELECT p.user_id, p.merchant_id, p.consumed_on, count(r.user_id) AS open_receipt_cnt,
       count(DISTINCT r.coupon_id) AS open_coupon_cnt, max(r.received_on) AS last_received_on,
       min(r.discount_rate) AS best_discount_rate
FROM (SELECT row_number() OVER () AS n, * FROM prepared
      WHERE coupon_id IS NULL AND received_on IS NULL AND consumed_on IS NOT NULL) p
LEFT JOIN prepared r ON r.user_id = p.user_id AND r.merchant_id = p.merchant_id
  AND r.received_on BETWEEN p.consumed_on - 15 AND p.consumed_on
  AND (r.consumed_on IS NULL OR r.consumed_on > p.consumed_on)
GROUP BY p.n, p.user_id, p.merchant_id, p.consumed_on"""
