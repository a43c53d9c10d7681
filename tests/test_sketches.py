"""Approximate distinct counts: exact for small groups, within 5% for large ones."""

from pyspark.sql import functions as F

from propensity.operators.sketches import approx_distinct_per_group
from propensity.plans import rates, windows


def test_small_groups_exact_and_large_within_bound(spark):
    rows = [(g, u) for g in range(1, 6) for u in range(g * 20)]  # 20..100 users, each exact
    rows += [(0, u % 20000) for u in range(60000)]  # one large group with repeats
    df = spark.createDataFrame(rows, "g int, u long")
    got = {r["g"]: r["n"] for r in approx_distinct_per_group(df, ["g"], "u", "n").collect()}
    for g in range(1, 6):
        assert got[g] == g * 20
    assert abs(got[0] / 20000 - 1) < 0.05


def test_merchant_estimates_match_exact_counts(spark, medium_dir):
    approx = rates.merchant_user_cnt_approx(spark, medium_dir)
    exact = windows.merchant_receipt_stats(spark, medium_dir)
    joined = approx.join(exact, "merchant_id", "full")
    assert joined.where(F.col("approx_user_cnt").isNull() | F.col("merchant_user_cnt").isNull()).count() == 0
    for r in joined.collect():
        n, a = r["merchant_user_cnt"], r["approx_user_cnt"]
        assert a == n if n <= 100 else abs(a / n - 1) <= 0.05
