"""Feature and model reports against direct computations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from propensity.operators.model import roc_auc
from propensity.plans import windows


def exact_auc(score, label):
    ranks = pd.Series(score).rank().to_numpy()
    pos = int(label.sum())
    neg = len(label) - pos
    return (ranks[label == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_auc_is_exact_and_repeatable_over_many_distinct_scores(spark):
    rows = spark.range(200_000).select(
        F.rand(3).alias("prob"), (F.rand(4) < 0.1).cast("int").alias("label"), (F.col("id") % 2).alias("half"))
    local = rows.toPandas()
    for _ in range(3):
        got = roc_auc(rows, ranges=16).first()
        assert got["rows"] == 200_000
        assert got["auc"] == pytest.approx(exact_auc(local["prob"], local["label"].to_numpy()), abs=1e-9)
    for r in roc_auc(rows, group_cols=["half"], ranges=16).collect():
        own = local[local["half"] == r["half"]]
        assert r["auc"] == pytest.approx(exact_auc(own["prob"], own["label"].to_numpy()), abs=1e-9)


def test_ranks_read_the_raw_log_once_and_hold_for_huge_thresholds(spark, tmp_path):
    # Made-up receipts; one minimum spend exceeds an int.
    specs = ["99999999999:5", "100:10", "20:5", "0.9"]
    rows = [(1, 5, i, s, 1, "20160520", None) for i, s in enumerate(specs)]
    spark.createDataFrame(rows, "user_id long, merchant_id long, coupon_id long, discount_rate string, distance int, "
                                "date_received string, date_consumed string").write.parquet(
        str(tmp_path / "coupon_receipts.parquet"))
    for name, job in (("user", windows.user_ranks), ("merchant", windows.merchant_ranks)):
        ranks = job(spark, str(tmp_path))
        assert "coupon_receipts" not in ranks._jdf.queryExecution().toString()
        got = {r["discount_spec"]: (r[f"{name}_min_spend_rank_asc"], r[f"{name}_min_spend_rank_desc"])
               for r in ranks.collect()}
        assert got == {"0.9": (1.0, 4.0), "20:5": (2.0, 3.0), "100:10": (3.0, 2.0), "99999999999:5": (4.0, 1.0)}
