"""Declared schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Raw training log as exported: ids, discount text, distance bucket, day texts.
RAW_RECEIPT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("merchant_id", LongType()),
        StructField("coupon_id", LongType()),
        StructField("discount_rate", StringType()),
        StructField("distance", IntegerType()),
        StructField("date_received", StringType()),
        StructField("date_consumed", StringType()),
    ]
)

# Raw scoring log: the same without the purchase day.
RAW_OFFER_SCHEMA = StructType([f for f in RAW_RECEIPT_SCHEMA.fields if f.name != "date_consumed"])

RAW_RECEIPT_COLUMNS = [f.name for f in RAW_RECEIPT_SCHEMA.fields]
RAW_OFFER_COLUMNS = [f.name for f in RAW_OFFER_SCHEMA.fields]

# Header names used by CSV exports of the logs, mapped to our raw column names.
CSV_HEADER_NAMES = {
    "User_id": "user_id",
    "Merchant_id": "merchant_id",
    "Coupon_id": "coupon_id",
    "Discount_rate": "discount_rate",
    "Distance": "distance",
    "Date_received": "date_received",
    "Date": "date_consumed",
}

# Cleaned, typed logs.
CLEAN_RECEIPT_COLUMNS = [
    "user_id",
    "merchant_id",
    "coupon_id",
    "discount_spec",
    "distance",
    "received_on",
    "consumed_on",
]
CLEAN_OFFER_COLUMNS = CLEAN_RECEIPT_COLUMNS[:-1]

CLEAN_RECEIPT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("merchant_id", LongType()),
        StructField("coupon_id", LongType()),
        StructField("discount_spec", StringType()),
        StructField("distance", IntegerType()),
        StructField("received_on", DateType()),
        StructField("consumed_on", DateType()),
    ]
)
CLEAN_OFFER_SCHEMA = StructType(CLEAN_RECEIPT_SCHEMA.fields[:-1])

# Columns derived per row by the cleaning step.
PREPARED_EXTRA_COLUMNS = ["is_threshold", "discount_rate", "min_spend", "distance_missing", "iso_weekday"]

CALENDAR_COLUMNS = ["weekday", "is_weekend"] + [f"weekday_{k}" for k in range(7)]

STAT_COLUMNS = [
    "user_receipt_cnt",
    "user_discount_spec_cnt",
    "user_distance_mean",
    "user_distance_max",
    "user_distance_min",
    "user_distance_var",
    "merchant_user_cnt",
    "merchant_distance_mean",
    "coupon_user_cnt",
    "coupon_distance_mean",
    "coupon_distance_var",
    "user_merchant_receipt_cnt",
    "user_merchant_coupon_cnt",
    "user_coupon_receipt_cnt",
    "user_day_receipt_cnt",
    "merchant_day_receipt_cnt",
    "user_merchant_is_first",
]


def rank_columns(names: list[str]) -> list[str]:
    return [f"{n}_rank_{d}" for n in names for d in ("asc", "desc")]


# Ranks kept in the default feature table, in table order.
DEFAULT_RANKS = [
    "user_distance",
    "user_received",
    "user_rate",
    "user_min_spend",
    "merchant_rate",
    "merchant_min_spend",
    "coupon_distance",
    "coupon_received",
]
# The merchant distance and receipt-day ranks, added by the all-ranks table.
EXTRA_RANKS = ["merchant_distance", "merchant_received"]

ID_COLUMNS = ["user_id", "coupon_id", "received_on"]

# The 48 model features in table order.
FEATURE_COLUMNS = (
    ["distance", "is_threshold", "min_spend", "distance_missing", "iso_weekday", "discount_rate"]
    + CALENDAR_COLUMNS
    + STAT_COLUMNS
    + rank_columns(DEFAULT_RANKS)
)

FEATURE_TABLE_COLUMNS = ID_COLUMNS + FEATURE_COLUMNS + ["label"]
SCORE_TABLE_COLUMNS = ID_COLUMNS + FEATURE_COLUMNS
ALL_RANKS_TABLE_COLUMNS = FEATURE_TABLE_COLUMNS + rank_columns(EXTRA_RANKS)

_DOUBLE_FEATURES = {
    "discount_rate",
    "user_distance_mean",
    "user_distance_var",
    "merchant_distance_mean",
    "coupon_distance_mean",
    "coupon_distance_var",
}
_LONG_FEATURES = {c for c in STAT_COLUMNS if c.endswith("_cnt")}


def _feature_type(name: str):
    if name in ("user_id", "coupon_id"):
        return LongType()
    if name == "received_on":
        return DateType()
    if name in _DOUBLE_FEATURES or "_rank_" in name:
        return DoubleType()
    if name in _LONG_FEATURES:
        return LongType()
    return IntegerType()


def feature_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, _feature_type(c)) for c in columns])


FEATURE_TABLE_SCHEMA = feature_schema(FEATURE_TABLE_COLUMNS)
SCORE_TABLE_SCHEMA = feature_schema(SCORE_TABLE_COLUMNS)

PREDICTION_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("coupon_id", LongType()),
        StructField("received_on", DateType()),
        StructField("prob", DoubleType()),
    ]
)
