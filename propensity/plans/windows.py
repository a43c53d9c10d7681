"""Jobs over the cleaned logs and one label window (default: the train period).

Each job reads the raw log, validates it, and computes its result in one
plan; window jobs push a receipt-day range down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from propensity.operators import group_stats as G
from propensity.operators.calendar import add_calendar
from propensity.operators.features import window_features as _window_features
from propensity.operators.periods import GAP_DAYS, HISTORY_DAYS, LABEL_DAYS, TRAIN
from propensity.operators.prepare import onehot_distance as _onehot_distance
from propensity.operators.prepare import prepare
from propensity.operators.ranks import RANK_SPECS, midrank_table, with_rank_values
from propensity.plans import reference_sql as R
from propensity.plans.common import gap_window_rows, label_window_rows, labelled_receipts, prepared_offers
from propensity.schema import CLEAN_RECEIPT_COLUMNS, PREPARED_EXTRA_COLUMNS
from propensity.sources.raw_logs import clean_receipts
from propensity.plans.common import RECEIPTS, log_path
from propensity.sources.tables import materialize

LABELLED_COLUMNS = CLEAN_RECEIPT_COLUMNS + PREPARED_EXTRA_COLUMNS + ["label"]


def prepare_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned training log with filled distance and parsed discount and weekday columns."""
    return prepare(clean_receipts(spark, log_path(spark, data_dir, RECEIPTS)))


def prepare_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned scoring log with the same derived columns."""
    return prepared_offers(spark, data_dir)


def label_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared training log plus the 15-day redemption label."""
    return labelled_receipts(spark, data_dir)


def window_label(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                 days: int = LABEL_DAYS) -> DataFrame:
    """Labelled rows received in the label window ``[start, start + days)``."""
    return label_window_rows(spark, data_dir, start, days).select(LABELLED_COLUMNS)


def window_history(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.history_start,
                   days: int = HISTORY_DAYS) -> DataFrame:
    """Labelled rows received in the 60-day history window."""
    return label_window_rows(spark, data_dir, start, days).select(LABELLED_COLUMNS)


def window_gap(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.gap_start,
               days: int = GAP_DAYS) -> DataFrame:
    """Labelled rows purchased in the 15-day gap window (plain purchases included)."""
    return gap_window_rows(spark, data_dir, start, days).select(LABELLED_COLUMNS)


def window_features(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                    days: int = LABEL_DAYS) -> DataFrame:
    """Statistics, first-receipt flag and ranks attached to every label-window row."""
    rows = materialize(label_window_rows(spark, data_dir, start, days), "window")
    return _window_features(rows)


def calendar_features(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                      days: int = LABEL_DAYS) -> DataFrame:
    """Weekday, weekend flag and seven weekday indicators per label-window row."""
    rows = add_calendar(label_window_rows(spark, data_dir, start, days))
    return rows.select("user_id", "merchant_id", "coupon_id", "received_on", "weekday", "is_weekend",
                       *[f"weekday_{k}" for k in range(7)])


def onehot_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator column per distance bucket (-1 to 10) over the cleaned training log."""
    return _onehot_distance(prepare_receipts(spark, data_dir))


def user_receipt_stats(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                       days: int = LABEL_DAYS) -> DataFrame:
    """Per user: receipts, distinct discount texts, strict mean/max/min/variance of distance."""
    return G.user_stats(label_window_rows(spark, data_dir, start, days))


def merchant_receipt_stats(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                           days: int = LABEL_DAYS) -> DataFrame:
    """Per merchant: distinct recipients and strict mean distance."""
    return G.merchant_stats(label_window_rows(spark, data_dir, start, days))


def coupon_receipt_stats(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                         days: int = LABEL_DAYS) -> DataFrame:
    """Per coupon: distinct recipients, strict mean and population variance of distance."""
    return G.coupon_stats(label_window_rows(spark, data_dir, start, days))


def user_merchant_stats(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                        days: int = LABEL_DAYS) -> DataFrame:
    """Per (user, merchant): receipts and distinct coupons."""
    return G.user_merchant_stats(label_window_rows(spark, data_dir, start, days))


def user_coupon_receipt_cnt(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                            days: int = LABEL_DAYS) -> DataFrame:
    """Per (user, coupon): how many times the user received the coupon."""
    rows = label_window_rows(spark, data_dir, start, days)
    return G.row_counts(rows, ["user_id", "coupon_id"], "user_coupon_receipt_cnt")


def user_day_receipt_cnt(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                         days: int = LABEL_DAYS) -> DataFrame:
    """Per (user, receipt day): coupons received that day."""
    rows = label_window_rows(spark, data_dir, start, days)
    return G.row_counts(rows, ["user_id", "received_on"], "user_day_receipt_cnt")


def merchant_day_receipt_cnt(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                             days: int = LABEL_DAYS) -> DataFrame:
    """Per (merchant, receipt day): coupons of the merchant received that day."""
    rows = label_window_rows(spark, data_dir, start, days)
    return G.row_counts(rows, ["merchant_id", "received_on"], "merchant_day_receipt_cnt")


def earliest_per_group(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                       days: int = LABEL_DAYS) -> DataFrame:
    """Per (user, merchant): the earliest receipt day in the window."""
    return G.earliest_per_group(label_window_rows(spark, data_dir, start, days))


def user_merchant_is_first(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                           days: int = LABEL_DAYS) -> DataFrame:
    """Flag every window row on its (user, merchant) pair's earliest receipt day."""
    rows = G.mark_first(materialize(label_window_rows(spark, data_dir, start, days), "window"))
    return rows.select("user_id", "merchant_id", "coupon_id", "received_on", "user_merchant_is_first")


def user_discount_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (user, discount text) over the whole cleaned training log, long form."""
    return G.user_discount_crosstab(prepare_receipts(spark, data_dir))


RANK_OUTPUT_COLUMNS = ["user_id", "merchant_id", "coupon_id", "discount_spec", "distance", "received_on"]


def _ranks(rows: DataFrame, names: list[str]) -> DataFrame:
    # Stored once: every rank reads these rows, not the raw log.
    base = materialize(with_rank_values(rows), "rank-rows")
    out = base
    for name in names:
        keys, value = RANK_SPECS[name]
        out = out.join(midrank_table(base, keys, value, name), on=[*keys, value], how="left")
    cols = RANK_OUTPUT_COLUMNS + [f"{n}_rank_{d}" for n in names for d in ("asc", "desc")]
    return out.select(cols)


def user_ranks(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
               days: int = LABEL_DAYS) -> DataFrame:
    """Tie-averaged ranks within each user by distance, receipt day, rate and minimum spend."""
    rows = label_window_rows(spark, data_dir, start, days)
    return _ranks(rows, ["user_distance", "user_received", "user_rate", "user_min_spend"])


def merchant_ranks(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                   days: int = LABEL_DAYS) -> DataFrame:
    """Tie-averaged ranks within each merchant by distance, receipt day, rate and minimum spend."""
    rows = label_window_rows(spark, data_dir, start, days)
    return _ranks(rows, ["merchant_distance", "merchant_received", "merchant_rate", "merchant_min_spend"])


def coupon_ranks(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                 days: int = LABEL_DAYS) -> DataFrame:
    """Tie-averaged ranks within each coupon by distance and receipt day."""
    rows = label_window_rows(spark, data_dir, start, days)
    return _ranks(rows, ["coupon_distance", "coupon_received"])


# Reference statements --------------------------------------------------------

_LABELLED_LIST = R.PREPARED_COLUMNS + ", label"

PREPARE_RECEIPTS_SQL = f"WITH {R.PREPARED_RECEIPTS}\nSELECT * FROM prepared_receipts"
PREPARE_OFFERS_SQL = f"WITH {R.PREPARED_OFFERS}\nSELECT * FROM prepared_offers"
LABEL_RECEIPTS_SQL = f"WITH {R.LABELLED}\nSELECT {_LABELLED_LIST} FROM labelled"
WINDOW_LABEL_SQL = f"WITH {R.TRAIN_WINDOW}\nSELECT {_LABELLED_LIST} FROM win"
WINDOW_HISTORY_SQL = (f"WITH {R.label_window('2016-03-02', '2016-05-01')}\n"
                      f"SELECT {_LABELLED_LIST} FROM win")
WINDOW_GAP_SQL = (f"WITH {R.LABELLED}\nSELECT {_LABELLED_LIST} FROM labelled "
                  "WHERE consumed_on >= DATE '2016-05-01' AND consumed_on < DATE '2016-05-16'")
WINDOW_FEATURES_SQL = (f"WITH {R.TRAIN_WINDOW},{R.window_features_cte('win')}\n"
                       f"SELECT user_id, merchant_id, coupon_id, discount_spec, distance, received_on, "
                       f"{R.STAT_LIST}, {R.RANK_LIST} FROM wf")
CALENDAR_FEATURES_SQL = (f"WITH {R.TRAIN_WINDOW}\nSELECT user_id, merchant_id, coupon_id, received_on, "
                         f"{R.CALENDAR_LIST} FROM win")
ONEHOT_DISTANCE_SQL = (f"WITH {R.PREPARED_RECEIPTS}\nSELECT user_id, merchant_id, coupon_id, received_on, "
                       "consumed_on, distance, CASE WHEN distance = -1 THEN 1 ELSE 0 END AS distance_m1, "
                       + ", ".join(f"CASE WHEN distance = {k} THEN 1 ELSE 0 END AS distance_{k}" for k in range(11))
                       + " FROM prepared_receipts")
USER_RECEIPT_STATS_SQL = f"""WITH {R.TRAIN_WINDOW}
SELECT user_id, count(*) AS user_receipt_cnt,
       count(DISTINCT discount_spec) + max(CASE WHEN discount_spec IS NULL THEN 1 ELSE 0 END) AS user_discount_spec_cnt,
       {R.strict('mean', 'user_distance')}, {R.strict('max', 'user_distance')},
       {R.strict('min', 'user_distance')}, {R.strict('var', 'user_distance')}
FROM win GROUP BY user_id"""
MERCHANT_RECEIPT_STATS_SQL = f"""WITH {R.TRAIN_WINDOW}
SELECT merchant_id, count(DISTINCT user_id) AS merchant_user_cnt, {R.strict('mean', 'merchant_distance')}
FROM win GROUP BY merchant_id"""
COUPON_RECEIPT_STATS_SQL = f"""WITH {R.TRAIN_WINDOW}
SELECT coupon_id, count(DISTINCT user_id) AS coupon_user_cnt,
       {R.strict('mean', 'coupon_distance')}, {R.strict('var', 'coupon_distance')}
FROM win GROUP BY coupon_id"""
USER_MERCHANT_STATS_SQL = f"""WITH {R.TRAIN_WINDOW}
SELECT user_id, merchant_id, count(*) AS user_merchant_receipt_cnt,
       count(DISTINCT coupon_id) AS user_merchant_coupon_cnt
FROM win GROUP BY user_id, merchant_id"""
USER_COUPON_RECEIPT_CNT_SQL = (f"WITH {R.TRAIN_WINDOW}\nSELECT user_id, coupon_id, count(*) AS user_coupon_receipt_cnt "
                               "FROM win GROUP BY user_id, coupon_id")
USER_DAY_RECEIPT_CNT_SQL = (f"WITH {R.TRAIN_WINDOW}\nSELECT user_id, received_on, count(*) AS user_day_receipt_cnt "
                            "FROM win GROUP BY user_id, received_on")
MERCHANT_DAY_RECEIPT_CNT_SQL = (f"WITH {R.TRAIN_WINDOW}\nSELECT merchant_id, received_on, "
                                "count(*) AS merchant_day_receipt_cnt FROM win GROUP BY merchant_id, received_on")
EARLIEST_PER_GROUP_SQL = (f"WITH {R.TRAIN_WINDOW}\nSELECT user_id, merchant_id, min(received_on) AS first_received_on "
                          "FROM win GROUP BY user_id, merchant_id")
USER_MERCHANT_IS_FIRST_SQL = f"""WITH {R.TRAIN_WINDOW}
SELECT user_id, merchant_id, coupon_id, received_on,
       CASE WHEN received_on = min(received_on) OVER (PARTITION BY user_id, merchant_id) THEN 1 ELSE 0 END
         AS user_merchant_is_first
FROM win"""
USER_DISCOUNT_CROSSTAB_SQL = (f"WITH {R.PREPARED_RECEIPTS}\nSELECT user_id, discount_spec, count(*) AS receipt_cnt "
                              "FROM prepared_receipts WHERE discount_spec IS NOT NULL GROUP BY user_id, discount_spec")


def _rank_sql(specs: list[tuple[str, str, str]]) -> str:
    pairs = ", ".join(R.rank_pair(n, k, v) for n, k, v in specs)
    return (f"WITH {R.TRAIN_WINDOW}\nSELECT user_id, merchant_id, coupon_id, discount_spec, distance, received_on, "
            f"{pairs} FROM win")


USER_RANKS_SQL = _rank_sql([("user_distance", "user_id", "distance"), ("user_received", "user_id", "received_on"),
                            ("user_rate", "user_id", "coalesce(discount_rate, 0)"),
                            ("user_min_spend", "user_id", "min_spend")])
MERCHANT_RANKS_SQL = _rank_sql([("merchant_distance", "merchant_id", "distance"),
                                ("merchant_received", "merchant_id", "received_on"),
                                ("merchant_rate", "merchant_id", "coalesce(discount_rate, 0)"),
                                ("merchant_min_spend", "merchant_id", "min_spend")])
COUPON_RANKS_SQL = _rank_sql([("coupon_distance", "coupon_id", "distance"),
                              ("coupon_received", "coupon_id", "received_on")])
