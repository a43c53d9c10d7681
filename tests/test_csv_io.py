"""CSV sources and sinks: raw logs with export headers, feature tables and predictions."""

import datetime as dt

import pytest

from propensity.operators.group_stats import user_discount_crosstab_wide
from propensity.plans.common import OFFERS, RECEIPTS, table_path
from propensity.plans.feature_tables import build_period_tables
from propensity.schema import RAW_RECEIPT_SCHEMA
from propensity.sources.csv_logs import write_csv_log
from propensity.sources.raw_logs import good_rows, read_raw_receipts

# A small export with its CSV header names; values invented for the test.
EXPORT = """User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date
1,10,100,20:5,0,20160516,20160531
1,20,200,100:10,,20160522.0,null
3,20,,,10.0,,20160505
"""


def test_raw_csv_with_export_headers(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(EXPORT)
    raw = read_raw_receipts(spark, str(path), fmt="csv")
    assert raw.columns == ["user_id", "merchant_id", "coupon_id", "discount_rate", "distance", "date_received",
                           "date_consumed", "fields", "damaged"]
    rows = good_rows(raw, "receipts").orderBy("user_id", "merchant_id").collect()
    assert len(rows) == 3
    assert rows[1]["received_on"] == dt.date(2016, 5, 22) and rows[1]["consumed_on"] is None
    assert rows[1]["distance"] is None and rows[2]["distance"] == 10 and rows[2]["coupon_id"] is None


def test_period_tables_from_csv_logs_equal_those_from_parquet(spark, small_dir, tmp_path):
    for name in (RECEIPTS, OFFERS):
        log = spark.read.parquet(table_path(small_dir, name))
        log.write.option("header", True).option("nullValue", "null").csv(f"{tmp_path}/logs/{name}.csv")
    stored = build_period_tables(spark, small_dir, f"{tmp_path}/from-parquet")
    again = build_period_tables(spark, f"{tmp_path}/logs", f"{tmp_path}/from-csv")
    assert stored.count() > 0
    assert again.exceptAll(stored).count() == 0 and stored.exceptAll(again).count() == 0


def test_csv_texts_keep_white_space_and_tell_null_from_empty(spark, tmp_path):
    # Made-up texts, partly invalid on purpose.
    texts = ["30:5 ", " 20:5", "", None, "折扣", 'a "quoted", text', "20:5", "null", "two\nlines", "\r\n,", '"', "\\"]
    rows = [(i, 1, 2, t, None, "20160516.0", None) for i, t in enumerate(texts)]
    log = spark.createDataFrame(rows, RAW_RECEIPT_SCHEMA)
    write_csv_log(log, f"{tmp_path}/log.csv")
    back = read_raw_receipts(spark, f"{tmp_path}/log.csv", null_text=None)
    assert sorted(map(tuple, back.select(log.columns).collect())) == rows
    assert [r["user_id"] for r in good_rows(back, "receipts").collect()] == [6]


def test_odd_texts_give_the_same_period_tables_from_csv(spark, tmp_path):
    # Made-up receipts with texts that CSV could change.
    odd = [("20:5", "20160601"), ("null", "20160601"), ("20:5", "null"), ("20:5\n", None), ("20:\n5", None), ("", None),
           ('"20:5"', None), ("20:5", "20160602.0"), ("0.9", None), (None, None)]
    receipts = [(i, 1, 2, spec, i % 3, day, used) for i, (spec, used) in enumerate(odd) for day in ("20160520", "20160402")]
    log = spark.createDataFrame(receipts, RAW_RECEIPT_SCHEMA)
    for name, table in ((RECEIPTS, log), (OFFERS, log.drop("date_consumed").where("discount_rate is not null"))):
        table.write.parquet(table_path(f"{tmp_path}/parquet", name))
        write_csv_log(table, f"{tmp_path}/csv/{name}.csv")
    stored = build_period_tables(spark, f"{tmp_path}/parquet", f"{tmp_path}/a")
    text = build_period_tables(spark, f"{tmp_path}/csv", f"{tmp_path}/b", null_text=None)
    assert stored.groupBy("period").count().count() == 3
    assert text.exceptAll(stored).count() == 0 and stored.exceptAll(text).count() == 0


# A delivery with damaged records, made up for the test.
DAMAGED = """User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date
1,10,100,20:5,0,20160516,null
2,10,100,"20:5",0
3,10,100,20:5,0,20160516,,x,"a ""b"", c"
4x,10,100,20:5,0,20160516,""
5,10,100,"two
lines",,20160516,
6,10,100,20:5,1.5,20160516,
7,10,99999999999999999999,20:5,1,20160516,
8,10,100,20:5,1.0,20160516,20160520
"""


def test_a_log_without_a_needed_column_is_refused(spark, tmp_path):
    (tmp_path / "log.csv").write_text("User_id,Date\n1,2\n")
    with pytest.raises(ValueError, match="merchant_id"):
        read_raw_receipts(spark, f"{tmp_path}/log.csv")


def test_period_tables_stored_as_csv_equal_parquet_ones(spark, small_dir, tmp_path):
    stored = build_period_tables(spark, small_dir, f"{tmp_path}/parquet")
    text = build_period_tables(spark, small_dir, f"{tmp_path}/csv", fmt="csv")
    assert text.schema == stored.schema and list((tmp_path / "csv").glob("tables/train/*/*.csv"))
    assert text.exceptAll(stored).count() == 0 and stored.exceptAll(text).count() == 0


def test_wide_crosstab(spark):
    rows = [(1, "20:5"), (1, "20:5"), (1, "0.9"), (2, "0.9"), (2, None)]
    df = spark.createDataFrame(rows, "user_id long, discount_spec string")
    wide = {r["user_id"]: r for r in user_discount_crosstab_wide(df, ["20:5", "0.9"]).collect()}
    assert (wide[1]["20:5"], wide[1]["0.9"]) == (2, 1)
    assert wide[2]["20:5"] is None and wide[2]["0.9"] == 1


def test_exported_logs_are_gzipped_and_read_back(spark, small_dir, tmp_path):
    log = spark.read.parquet(table_path(small_dir, RECEIPTS))
    write_csv_log(log, f"{tmp_path}/log.csv")
    assert list(tmp_path.glob("log.csv/*.csv.gz")) and not list(tmp_path.glob("log.csv/*.csv"))
    back = read_raw_receipts(spark, f"{tmp_path}/log.csv", null_text=None).select(log.columns)
    assert back.count() == log.count() and back.exceptAll(log).count() == 0
