"""Refreshing stored period tables after appends to the raw logs."""

import os
import shutil

from pyspark.sql import functions as F

from propensity.plans.feature_tables import build_period_tables, refresh_period_tables
from propensity.sources.tables import committed_versions


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _as_folder_table(src, dst):
    os.makedirs(dst)
    shutil.copy(src, os.path.join(dst, "part-00000.parquet"))


def test_refresh_rewrites_only_changed_periods(spark, small_dir, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    for t in ("coupon_receipts", "coupon_offers"):
        _as_folder_table(f"{small_dir}/{t}.parquet", str(data / f"{t}.parquet"))
    store = str(tmp_path / "store")
    first = refresh_period_tables(spark, str(data), store)
    assert _multiset(first) == _multiset(build_period_tables(spark, str(data), str(tmp_path / "b1")))

    # a refresh with nothing appended writes nothing
    refresh_period_tables(spark, str(data), store).count()
    assert len(committed_versions(spark, f"{store}/tables/train")) == 1

    # append receipts that fall in the train label window only
    raw = spark.read.parquet(f"{small_dir}/coupon_receipts.parquet")
    extra = raw.where(F.col("date_received").between("20160520", "20160525")).limit(30)
    extra.coalesce(1).write.mode("append").parquet(str(data / "coupon_receipts.parquet"))

    second = refresh_period_tables(spark, str(data), store)
    assert len(committed_versions(spark, f"{store}/tables/train")) == 2
    assert len(committed_versions(spark, f"{store}/tables/validate")) == 1
    assert len(committed_versions(spark, f"{store}/tables/score")) == 1
    assert _multiset(second) == _multiset(build_period_tables(spark, str(data), str(tmp_path / "b2")))
