"""Validation of raw day and discount texts; malformed values are made up for the test."""

import pytest
from pyspark.sql import functions as F

from propensity.functions.dates import parse_day_text
from propensity.functions.discount import discount_text_is_valid
from propensity.operators.prepare import prepare
from propensity.sources.raw_logs import bad_rows, good_rows

RAW = ("user_id long, merchant_id long, coupon_id long, discount_rate string, distance int, "
       "date_received string, date_consumed string")


@pytest.mark.parametrize(
    "text, ok",
    [("20160516", True), ("20160516.0", True), ("20160231", False), ("2016-05-16", False), ("201605", False),
     ("99999999", False), ("20160516.5", False), (" 20160516", False), ("20160229", True)],
)
def test_day_texts(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(parse_day_text("t").isNotNull()).first()[0]
    assert got is ok


@pytest.mark.parametrize(
    "text, ok",
    [("20:5", True), ("0.95", True), ("1", True), ("100:0", True), ("0:5", False), ("100:", False),
     (" 30:5", False), ("30:5 ", False), ("30：5", False), ("", False), ("fixed", False), ("-0.5", False),
     ("1e3", False), ("007:1", True)],
)
def test_discount_texts(spark, text, ok):
    got = spark.createDataFrame([(text,)], "t string").select(discount_text_is_valid("t")).first()[0]
    assert got is ok


def test_receipt_reasons_and_accounting(spark):
    rows = [
        (1, 1, 10, "20:5", 1, "20160516", None),  # good receipt
        (1, 1, None, None, 1, None, "20160517"),  # plain purchase: good
        (1, 1, 10, "20:5", 1, "20160516", None),  # repeat of the first row: kept
        (2, 1, None, "20:5", 1, "20160516", None),  # missing coupon
        (3, 1, 10, "0:5", 1, "20160231", "201605"),  # three faults
        (4, 1, 10, None, None, "20160516.0", None),  # missing discount
        (5, 1, 11, "0.9", None, None, None),  # coupon without receipt day: good
    ]
    raw = spark.createDataFrame(rows, RAW)
    good = good_rows(raw, "receipts")
    bad = {r["user_id"]: r["reasons"] for r in bad_rows(raw, "receipts").collect()}
    assert good.count() == 4
    assert bad[2] == ["missing_coupon"]
    assert bad[3] == ["bad_consumed_day", "bad_discount", "bad_received_day"]
    assert bad[4] == ["missing_coupon"]
    assert good.count() + len(bad) == raw.count()


def test_offer_reasons(spark):
    rows = [(1, 1, 10, "20:5", 1, "20160701"), (2, 1, None, None, 1, None), (3, 1, 10, "fixed", 1, "20160701.0")]
    raw = spark.createDataFrame(rows, RAW.rsplit(",", 1)[0])
    bad = {r["user_id"]: r["reasons"] for r in bad_rows(raw, "offers").collect()}
    assert bad == {2: ["bad_discount", "bad_received_day", "missing_coupon"], 3: ["bad_discount"]}
    assert good_rows(raw, "offers").count() == 1


def test_prepare_rules(spark):
    rows = [("20:5", None), ("0.75", -1), ("100:10", 4), (None, 2)]
    df = spark.createDataFrame(rows, "discount_spec string, distance int").withColumn(
        "received_on", F.lit("2016-05-22").cast("date"))
    out = prepare(df).collect()
    assert [(r["is_threshold"], r["min_spend"], r["distance"], r["distance_missing"]) for r in out] == [
        (1, 20, -1, 1), (0, -1, -1, 1), (1, 100, 4, 0), (0, -1, 2, 0)]
    assert [r["discount_rate"] for r in out][:3] == [0.75, 0.75, 0.9]
    assert out[3]["discount_rate"] is None
    assert out[0]["iso_weekday"] == 7


@pytest.mark.parametrize("table, kind", [("coupon_receipts", "receipts"), ("coupon_offers", "offers")])
def test_every_raw_row_is_kept_or_quarantined(spark, data_root, table, kind):
    import os

    from propensity.sources.raw_logs import read_raw_offers, read_raw_receipts

    for folder in ("sf0.001", "odd"):
        path = f"{data_root}/{folder}/{table}.parquet"
        if not os.path.exists(path):
            continue
        reader = read_raw_receipts if kind == "receipts" else read_raw_offers
        raw = reader(spark, path)
        assert good_rows(raw, kind).count() + bad_rows(raw, kind).count() == raw.count()


def test_huge_threshold_does_not_fail(spark):
    df = spark.createDataFrame([("99999999999:5", 1)], "discount_spec string, distance int").withColumn(
        "received_on", F.lit("2016-05-22").cast("date"))
    r = prepare(df).first()
    assert r["min_spend"] is None and r["is_threshold"] == 1 and r["discount_rate"] > 0.99


def test_trailing_line_breaks_are_invalid(spark):
    from propensity.functions.dates import day_text_is_valid
    from propensity.functions.discount import discount_text_is_valid

    row = spark.range(1).select(
        day_text_is_valid(F.lit("20160516\n")).alias("day"), discount_text_is_valid(F.lit("20:5\n")).alias("spec"))
    assert not row.first()["day"] and not row.first()["spec"]
