"""Hand-derived values on a nine-row receipt log (all rows invented for the test)."""

import pytest
from pyspark.sql import functions as F
from propensity.operators.periods import TRAIN, window_gap, window_label
from propensity.operators.prepare import add_label, prepare

ROWS = [
    (1, 10, 100, "20:5", 0, "20160516", "20160531"),
    (1, 10, 100, "20:5", 0, "20160516", "20160520"),
    (1, 10, 101, "0.75", 3, "20160521", "20160606"),
    (1, 20, 200, "100:10", 5, "20160522", None),
    (2, 10, 100, "20:5", 2, "20160516", "20160516"),
    (2, 20, 200, "100:10", None, "20160615", None),
    (3, 20, 201, "0.95", 10, "20160601", "20160530"),
    (3, 20, None, None, 10, None, "20160505"),
    (3, 10, 101, "0.75", 1, "20160616", None),
]


def _labelled_with_n(spark):
    raw = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(ROWS)],
                                "n int, user_id long, merchant_id long, coupon_id long, discount_rate string, "
                                "distance int, date_received string, date_consumed string")
    from propensity.functions.dates import parse_day_text

    typed = raw.select("n", "user_id", "merchant_id", "coupon_id", F.col("discount_rate").alias("discount_spec"),
                       "distance", parse_day_text("date_received").alias("received_on"),
                       parse_day_text("date_consumed").alias("consumed_on"))
    return add_label(prepare(typed))


def test_windows(spark):
    labelled = _labelled_with_n(spark)
    assert sorted(r["n"] for r in window_label(labelled, TRAIN.label_start).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert [r["n"] for r in window_gap(labelled, TRAIN.gap_start).collect()] == [8]


RANKS = ["user_distance", "user_received", "user_rate", "user_min_spend", "merchant_distance",
         "merchant_received", "merchant_rate", "merchant_min_spend", "coupon_distance", "coupon_received"]
RANK_TABLE = {
    1: "1.5/3.5 1.5/3.5 2/3 2.5/2.5 1.5/3.5 2/3 2.5/2.5 3/2 1.5/2.5 2/2",
    2: "1.5/3.5 1.5/3.5 2/3 2.5/2.5 1.5/3.5 2/3 2.5/2.5 3/2 1.5/2.5 2/2",
    3: "3/2 3/2 2/3 1/4 4/1 4/1 2.5/2.5 1/4 1/1 1/1",
    4: "4/1 4/1 4/1 4/1 2/2 1/3 1.5/2.5 2.5/1.5 2/1 1/2",
    5: "2/1 1/2 1/2 1/2 3/2 2/3 2.5/2.5 3/2 3/1 2/2",
    6: "1/2 2/1 2/1 2/1 1/3 3/1 1.5/2.5 2.5/1.5 1/2 2/1",
    7: "1/1 1/1 1/1 1/1 3/1 2/2 3/1 1/3 1/1 1/1",
}
