"""Raw coupon logs: declared-schema readers, field validation and quarantine.

Validation rules
----------------
* A day text is valid if it is eight digits forming a real calendar day,
  optionally followed by ``.0``.
* A discount text is valid if it is ``A:B`` with unsigned integers and A > 0,
  or an unsigned decimal number.
* Training log: a row is bad if a non-null day or discount text is invalid,
  or if it has a receipt day but no coupon or no discount.  Plain purchases
  (no coupon, no receipt day, a purchase day) are good.
* Scoring log: a row is bad if its day or discount text is null or invalid,
  or its coupon is null.
* A CSV record of either log is bad if it is damaged: too few or too many fields,
  or a text where a whole number belongs.

Each bad row carries the sorted list of every reason that applies.  Good
rows are parsed into typed columns; repeated rows are kept as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions.dates import day_text_is_valid, parse_day_text
from propensity.functions.discount import discount_text_is_valid
from propensity.schema import (
    RAW_OFFER_COLUMNS,
    RAW_OFFER_SCHEMA,
    RAW_RECEIPT_COLUMNS,
    RAW_RECEIPT_SCHEMA,
)
from propensity.sources.csv_logs import read_csv_log


def _read(spark: SparkSession, path: str, schema, fmt: str | None, null_text: str | None) -> DataFrame:
    """A log in its declared schema; without ``fmt``, a path ending in ``.csv`` is CSV and any other Parquet."""
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv_log(spark, path, schema, null_text)
    raise ValueError(f"unsupported format {fmt!r}")


def read_raw_receipts(spark: SparkSession, path: str, fmt: str | None = None, null_text: str | None = "null") -> DataFrame:
    """The training log with its declared raw schema (seven columns).

    From CSV, ``fields`` and ``damaged`` come with it (see ``read_csv_log``).
    """
    return _read(spark, path, RAW_RECEIPT_SCHEMA, fmt, null_text)


def read_raw_offers(spark: SparkSession, path: str, fmt: str | None = None, null_text: str | None = "null") -> DataFrame:
    """The scoring log with its declared raw schema (six columns).

    From CSV, ``fields`` and ``damaged`` come with it (see ``read_csv_log``).
    """
    return _read(spark, path, RAW_OFFER_SCHEMA, fmt, null_text)


def _reasons(flags: list[tuple[str, Column]]) -> Column:
    # Codes are listed in sorted order, so the compacted array is sorted too.
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in sorted(flags)]))


def _damage_flag(raw: DataFrame) -> list[tuple[str, Column]]:
    return [("damaged_record", F.col("damaged"))] if "damaged" in raw.columns else []


def receipt_fault_flags(raw: DataFrame) -> list[tuple[str, Column]]:
    """(reason, condition) pairs for raw training-log rows."""
    dr, dc, spec = F.col("date_received"), F.col("date_consumed"), F.col("discount_rate")
    return _damage_flag(raw) + [
        ("bad_consumed_day", dc.isNotNull() & ~day_text_is_valid(dc)),
        ("bad_discount", spec.isNotNull() & ~F.coalesce(discount_text_is_valid(spec), F.lit(False))),
        ("bad_received_day", dr.isNotNull() & ~day_text_is_valid(dr)),
        ("missing_coupon", dr.isNotNull() & (F.col("coupon_id").isNull() | spec.isNull())),
    ]


def offer_fault_flags(raw: DataFrame) -> list[tuple[str, Column]]:
    """(reason, condition) pairs for raw scoring-log rows."""
    dr, spec = F.col("date_received"), F.col("discount_rate")
    return _damage_flag(raw) + [
        ("bad_discount", spec.isNull() | ~F.coalesce(discount_text_is_valid(spec), F.lit(False))),
        ("bad_received_day", dr.isNull() | ~day_text_is_valid(dr)),
        ("missing_coupon", F.col("coupon_id").isNull()),
    ]


def with_reasons(raw: DataFrame, kind: str) -> DataFrame:
    """Raw rows plus ``reasons``: the sorted array of every fault (empty if good)."""
    flags = receipt_fault_flags(raw) if kind == "receipts" else offer_fault_flags(raw)
    return raw.withColumn("reasons", _reasons(flags))


def _clean_columns(kind: str) -> list[Column]:
    cols = [
        F.col("user_id"),
        F.col("merchant_id"),
        F.col("coupon_id"),
        F.col("discount_rate").alias("discount_spec"),
        F.col("distance"),
        parse_day_text("date_received").alias("received_on"),
    ]
    if kind == "receipts":
        cols.append(parse_day_text("date_consumed").alias("consumed_on"))
    return cols


def is_bad(raw: DataFrame, kind: str) -> Column:
    """True for a row with at least one fault."""
    flags = receipt_fault_flags(raw) if kind == "receipts" else offer_fault_flags(raw)
    bad = F.lit(False)
    for _, cond in flags:
        bad = bad | F.coalesce(cond, F.lit(False))
    return bad


def good_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Typed rows that pass validation (repeats kept)."""
    return raw.where(~is_bad(raw, kind)).select(_clean_columns(kind))


def bad_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Raw rows that fail validation, unchanged, with their ``reasons``; those from CSV also with their ``fields``."""
    cols = RAW_RECEIPT_COLUMNS if kind == "receipts" else RAW_OFFER_COLUMNS
    extra = ["fields"] if "fields" in raw.columns else []
    return with_reasons(raw.where(is_bad(raw, kind)), kind).select(*cols, "reasons", *extra)


def clean_receipts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The validated, typed training log."""
    return good_rows(read_raw_receipts(spark, path, fmt), "receipts")


def clean_offers(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The validated, typed scoring log."""
    return good_rows(read_raw_offers(spark, path, fmt), "offers")


def day_text_between(column: str, start_text: str, end_text: str) -> Column:
    """Cheap pre-filter on a raw day text, pushed down to the scan.

    For valid texts (eight digits, optional ``.0``) the string order is the day
    order, so ``[start, end)`` on the text keeps exactly the valid rows whose
    day lies in the range; the exact day filter still runs after parsing.
    """
    return (F.col(column) >= F.lit(start_text)) & (F.col(column) < F.lit(end_text))
