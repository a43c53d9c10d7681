"""Per-group statistics of a label window and the first-receipt flag.

Every statistic is a ``groupBy().agg()``: Spark aggregates partially on the
map side, so a key holding a large share of the rows costs no more than any
other.  Repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.functions.aggregates import count_distinct_with_null, strict_distance_stats


def _rows():
    return F.count(F.lit(1))


def user_stats(rows: DataFrame, missing: str = "propagate") -> DataFrame:
    """Per user: receipts, distinct raw discount texts (null is one value), and
    strict mean, max, min and population variance of distance."""
    return rows.groupBy("user_id").agg(
        _rows().alias("user_receipt_cnt"),
        count_distinct_with_null("discount_spec").alias("user_discount_spec_cnt"),
        *strict_distance_stats("distance", "user_distance", ["mean", "max", "min", "var"], missing),
    )


def merchant_stats(rows: DataFrame, missing: str = "propagate") -> DataFrame:
    """Per merchant: distinct recipients and strict mean distance."""
    return rows.groupBy("merchant_id").agg(
        F.count_distinct("user_id").alias("merchant_user_cnt"),
        *strict_distance_stats("distance", "merchant_distance", ["mean"], missing),
    )


def coupon_stats(rows: DataFrame, missing: str = "propagate") -> DataFrame:
    """Per coupon: distinct recipients, strict mean and population variance of distance."""
    return rows.groupBy("coupon_id").agg(
        F.count_distinct("user_id").alias("coupon_user_cnt"),
        *strict_distance_stats("distance", "coupon_distance", ["mean", "var"], missing),
    )


def user_merchant_stats(rows: DataFrame, first_name: str | None = None) -> DataFrame:
    """Per (user, merchant): receipts and distinct coupons; with ``first_name``,
    also the earliest receipt day under that name."""
    aggs = [_rows().alias("user_merchant_receipt_cnt"), F.count_distinct("coupon_id").alias("user_merchant_coupon_cnt")]
    if first_name:
        aggs.append(F.min("received_on").alias(first_name))
    return rows.groupBy("user_id", "merchant_id").agg(*aggs)


def row_counts(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows per key combination, under the column ``name``."""
    return rows.groupBy(*keys).agg(_rows().alias(name))


def earliest_per_group(
    rows: DataFrame, keys: tuple[str, ...] = ("user_id", "merchant_id"), order: str = "received_on",
    name: str = "first_received_on",
) -> DataFrame:
    """One row per key combination holding its smallest ``order`` value."""
    return rows.groupBy(*keys).agg(F.min(order).alias(name))


def attach(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a per-key table to every row; the row count is unchanged."""
    return rows.join(table, on=keys, how="left")


def mark_first(rows: DataFrame, keys: tuple[str, ...] = ("user_id", "merchant_id"),
               order: str = "received_on", name: str = "user_merchant_is_first") -> DataFrame:
    """1 on every row whose ``order`` equals its group's earliest, else 0 (ties all get 1)."""
    first = earliest_per_group(rows, keys, order, "_first")
    out = attach(rows, first, list(keys))
    flag = F.when(F.col(order) == F.col("_first"), F.lit(1)).otherwise(F.lit(0))
    return out.withColumn(name, flag).drop("_first")


def user_discount_crosstab(prepared: DataFrame) -> DataFrame:
    """Rows per (user, raw discount text) in long form; null texts dropped."""
    return (
        prepared.where(F.col("discount_spec").isNotNull())
        .groupBy("user_id", "discount_spec")
        .agg(_rows().alias("receipt_cnt"))
    )


def user_discount_crosstab_wide(prepared: DataFrame, texts: list[str]) -> DataFrame:
    """The wide user-by-text form for a supplied list of texts; empty cells are null."""
    return (
        prepared.where(F.col("discount_spec").isNotNull())
        .groupBy("user_id")
        .pivot("discount_spec", texts)
        .agg(_rows())
    )
