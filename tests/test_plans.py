"""Shape of the physical plans: no Python evaluation, pushed-down scans, partitioned windows."""

import re

from propensity.plans import feature_tables, windows


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_table_runs_without_python(spark, small_dir, capsys):
    plan = _plan(feature_tables.feature_table(spark, small_dir), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_window_scan_pushes_the_day_range(spark, small_dir, capsys):
    plan = _plan(windows.user_receipt_stats(spark, small_dir), capsys)
    pushed = re.findall(r"PushedFilters: \[.*\]", plan)
    assert any("GreaterThanOrEqual(date_received,20160516)" in p for p in pushed)
    assert any("LessThan(date_received,20160616)" in p for p in pushed)
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    assert schemas and all("merchant_id" not in s for s in schemas)


def test_gap_scan_pushes_the_purchase_day_range(spark, small_dir, capsys):
    plan = _plan(windows.window_gap(spark, small_dir), capsys)
    pushed = re.findall(r"PushedFilters: \[.*\]", plan)
    assert any("GreaterThanOrEqual(date_consumed,20160501)" in p and "LessThan(date_consumed,20160516)" in p for p in pushed)


def test_every_window_is_partitioned(spark, small_dir, capsys):
    for df in (feature_tables.feature_table(spark, small_dir), windows.merchant_ranks(spark, small_dir)):
        plan = _plan(df, capsys)
        windows_seen = plan.count(") Window")
        assert windows_seen > 0
        for block in plan.split("\n\n"):
            if re.match(r"\(\d+\) Window", block.strip()):
                line = next(x for x in block.splitlines() if x.strip().startswith("Arguments:"))
                partition = line.split("], [")[1].rstrip("]")
                assert partition.strip(), block


def test_window_rows_move_once_for_each_owner(spark, small_dir):
    """However large the tables, the rows are dealt out by merchant, coupon and user, and not again for user features or repeats."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = feature_tables.feature_table(spark, small_dir)
        plan = table._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moved = [line for line in plan.splitlines() if "Exchange" in line]
    assert plan.count("LeftOuter") == 2 and len(moved) <= 13
    assert plan[:plan.index("LeftOuter")].count("Exchange") == 1


def test_window_summary_joins_nothing_by_user(spark, small_dir):
    """Each of the two windows meets a table of merchants and one of coupons, however large they are."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = feature_tables.period_label_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined = [line for line in plan.splitlines() if "LeftOuter" in line]
    assert len(joined) == 4 and not any("user_id" in line for line in joined)
