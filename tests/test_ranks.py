"""Tie-averaged ranks: frequency-table form against window form and a brute force."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

groups = st.lists(st.tuples(st.integers(0, 3), st.integers(-1, 4)), min_size=1, max_size=40)


def brute(rows):
    out = []
    for key, value in rows:
        same = [v for k, v in rows if k == key]
        lower = sum(1 for v in same if v < value)
        ties = sum(1 for v in same if v == value)
        asc = lower + (ties + 1) / 2
        out.append((key, value, asc, len(same) + 1 - asc))
    return sorted(out)


def test_rank_laws_on_window_rows(spark, small_dir):
    from propensity.plans import windows

    for job, key, names in (
        (windows.user_ranks, "user_id", ["user_distance", "user_received", "user_rate", "user_min_spend"]),
        (windows.merchant_ranks, "merchant_id", ["merchant_distance", "merchant_received", "merchant_rate",
                                                 "merchant_min_spend"]),
        (windows.coupon_ranks, "coupon_id", ["coupon_distance", "coupon_received"]),
    ):
        ranked = job(spark, small_dir)
        aggs = [F.count("*").alias("n")]
        for name in names:
            aggs += [F.sum(f"{name}_rank_asc").alias(f"{name}_s"),
                     F.max(F.col(f"{name}_rank_asc") + F.col(f"{name}_rank_desc")).alias(f"{name}_hi"),
                     F.min(F.col(f"{name}_rank_asc") + F.col(f"{name}_rank_desc")).alias(f"{name}_lo")]
        for r in ranked.groupBy(key).agg(*aggs).collect():
            n = r["n"]
            for name in names:
                assert r[f"{name}_s"] == n * (n + 1) / 2
                assert r[f"{name}_hi"] == r[f"{name}_lo"] == n + 1


values = st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(-1, 10))), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(values)
def test_strict_statistics_against_brute_force(spark, rows):
    from propensity.operators.group_stats import user_stats

    df = spark.createDataFrame([(u, d, "x") for u, d in rows], "user_id long, distance int, discount_spec string")
    got = {r["user_id"]: r for r in user_stats(df).collect()}
    for u in {u for u, _ in rows}:
        ds = [d for uu, d in rows if uu == u]
        r = got[u]
        assert r["user_receipt_cnt"] == len(ds)
        if any(d is None or d == -1 for d in ds):
            assert (r["user_distance_mean"], r["user_distance_max"], r["user_distance_min"],
                    r["user_distance_var"]) == (-1.0, -1, -1, -1.0)
        else:
            mean = sum(ds) / len(ds)
            assert r["user_distance_mean"] == mean
            assert (r["user_distance_max"], r["user_distance_min"]) == (max(ds), min(ds))
            assert abs(r["user_distance_var"] - sum((d - mean) ** 2 for d in ds) / len(ds)) < 1e-12
