"""Feature engineering and propensity scoring for coupon receipt logs on Spark.

The package turns raw receipt logs into per-receipt feature tables (group
statistics, tie-averaged ranks, calendar features), trains a boosted-tree
redemption model on the cluster and scores new receipts.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
work runs distributed and is planned by Catalyst.

Subpackages:

* ``functions``  -- column builders (discount parsing, day parsing, strict
  aggregates, tie-averaged ranks).
* ``sources``    -- raw log readers, validation and quarantine, table I/O.
* ``operators``  -- relational building blocks (windows, statistics, ranks,
  calendar, reports, model).
* ``plans``      -- end-to-end jobs that read a data folder and return results.
* ``streaming``  -- Structured Streaming ingest and running counts.
"""

__version__ = "0.1.0"
