"""Feature vectors for the redemption model, and exact ROC AUC of its scores.

ROC AUC (ties count half) uses distributed prefix sums: scores are counted per distinct value, range-partitioned,
summed within each range, and the ranges are stitched with a small table of range totals.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.schema import FEATURE_COLUMNS, ID_COLUMNS
from propensity.sources.tables import materialize


def feature_array(features: Iterable[str]) -> Column:
    """The named columns as one ordered array of doubles; a null counts as -1."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in features])


def assemble_features(table: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Ids, label (if present) and ``features``: the ordered array of doubles.

    A null feature (in practice only ``discount_rate``) becomes -1.
    """
    keep = [c for c in ID_COLUMNS + ["label"] if c in table.columns]
    return table.select(*keep, feature_array(features).alias("features"))


def running_totals(counts: DataFrame, groups: list[str], value: str, sums: list[str], ranges: int | None = None) -> DataFrame:
    """``counts`` plus ``{name}_before`` for each of ``sums``: its total over the group's rows with smaller ``value``.

    Rows must differ in ``groups`` and ``value``.  They are cut into ranges of even size, each range adds up its own rows, and the
    totals of earlier ranges come from a small table, so a large group is spread over many tasks.
    """
    n_ranges = ranges or max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    # Range bounds are sampled, so two evaluations may deal values out differently: the dealt
    # table is stored before its ranges are both summed and joined.
    ordered = materialize(
        counts.repartitionByRange(n_ranges, *groups, value).withColumn("_range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_range", *groups).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("_range", *groups).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    offsets = totals.select("_range", *groups, *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in sums])
    local = ordered.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in sums})
    joined = local.join(offsets, ["_range", *groups])
    return joined.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}") for c in sums}).drop("_range", *[f"_{c}" for c in sums])


def roc_auc(scored: DataFrame, score_col: str = "prob", label_col: str = "label",
            group_cols: list[str] | None = None, ranges: int | None = None) -> DataFrame:
    """Exact ROC AUC (ties count half) per group, with ``rows`` and ``positives``.

    Empty classes give a null AUC.
    """
    groups = list(group_cols or [])
    y = F.col(label_col).cast("long")
    counts = scored.groupBy(*groups, F.col(score_col).alias("_s")).agg(
        F.sum(y).alias("pos"), (F.count(F.lit(1)) - F.sum(y)).alias("neg")
    )
    joined = running_totals(counts, groups, "_s", ["neg"], ranges)
    credit = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg").cast("double") / 2.0)
    agg = joined.groupBy(*groups).agg(
        F.sum(credit).alias("_credit"), F.sum("pos").alias("positives"), F.sum("neg").alias("_negs")
    )
    denom = F.col("positives").cast("double") * F.col("_negs").cast("double")
    return agg.select(
        *groups,
        (F.col("positives") + F.col("_negs")).cast("long").alias("rows"),
        F.col("positives").cast("long").alias("positives"),
        F.when(denom > 0, F.col("_credit") / denom).alias("auc"),
    )
