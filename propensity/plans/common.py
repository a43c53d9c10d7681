"""Shared steps of the jobs: locating tables and cutting labelled windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from propensity.operators.periods import GAP_DAYS, LABEL_DAYS, TRAIN, day_text, window_gap, window_label
from propensity.operators.prepare import add_label, prepare
from propensity.sources.raw_logs import day_text_between, good_rows, read_raw_offers, read_raw_receipts
from propensity.sources.tables import path_exists

RECEIPTS = "coupon_receipts"
OFFERS = "coupon_offers"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def log_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A raw log of the folder: its Parquet table or, where there is none, ``<name>.csv``."""
    path = table_path(data_dir, name)
    return path if path_exists(spark, path) else f"{path.removesuffix('.parquet')}.csv"


def labelled_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, prepared and labelled training log (quarantined rows excluded)."""
    return add_label(prepare(good_rows(read_raw_receipts(spark, log_path(spark, data_dir, RECEIPTS)), "receipts")))


def prepared_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated and prepared scoring log."""
    return prepare(good_rows(read_raw_offers(spark, log_path(spark, data_dir, OFFERS)), "offers"))


def _rows_between(spark: SparkSession, data_dir: str, day_column: str, start: dt.date, days: int) -> DataFrame:
    """Labelled training-log rows, cut down by a range on a raw day text that reaches the Parquet scan.

    Row groups outside the range are skipped; the exact day filter is left to the caller.
    """
    raw = read_raw_receipts(spark, log_path(spark, data_dir, RECEIPTS))
    end = start + dt.timedelta(days=days)
    return add_label(prepare(good_rows(raw.where(day_text_between(day_column, day_text(start), day_text(end))), "receipts")))


def label_window_rows(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.label_start,
                      days: int = LABEL_DAYS) -> DataFrame:
    """Labelled training-log rows received in ``[start, start + days)``."""
    return window_label(_rows_between(spark, data_dir, "date_received", start, days), start, days)


def gap_window_rows(spark: SparkSession, data_dir: str, start: dt.date = TRAIN.gap_start, days: int = GAP_DAYS) -> DataFrame:
    """Labelled training-log rows purchased in ``[start, start + days)``, plain purchases included."""
    return window_gap(_rows_between(spark, data_dir, "date_consumed", start, days), start, days)
