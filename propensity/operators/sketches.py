"""Approximate distinct counts from HyperLogLog sketches.

Sketches are built per partition and merged, so the count costs one small
aggregate however large the groups are.  Groups that the sketch finds small are
counted again exactly; they hold few rows or many repeats, so that costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: relative standard error about 0.8%.
DEFAULT_LG_CONFIG_K = 14
# Estimates up to this are replaced by exact counts; well above 100, so no group of 100 is missed.
RECOUNTED = 120


def approx_distinct_per_group(rows: DataFrame, keys: list[str], value: str, name: str,
                              lg_config_k: int = DEFAULT_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct values per group; exact for up to 100 of them."""
    sketch = F.hll_sketch_agg(F.col(value), lg_config_k)
    estimates = rows.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("long").alias("_estimate"))
    small = estimates.where(F.col("_estimate") <= RECOUNTED).select(*keys)
    exact = rows.join(small, keys, "left_semi").groupBy(*keys).agg(F.count_distinct(value).alias("_exact"))
    return estimates.join(exact, keys, "left").select(*keys, F.coalesce("_exact", "_estimate").alias(name))
