"""Running receipt counts per merchant and receipt day over the arriving training log.

A stateful streaming aggregation with no watermark, so a late row still
counts toward its day.  Update mode emits, per micro-batch, the new totals
of the keys that changed; each batch is written to its own folder by batch
id (replays overwrite it), and the current count of a key is its value in
the latest batch that touched it.  State lives in the checkpoint, so a
restarted query neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.plans import reference_sql as R
from propensity.plans.common import RECEIPTS, table_path
from propensity.schema import RAW_RECEIPT_SCHEMA
from propensity.sources.raw_logs import good_rows
from propensity.sources.tables import scratch_path, stream_source_path


def start_merchant_day_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                              files_per_batch: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(RAW_RECEIPT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_source_path(spark, source))
    counts = (
        good_rows(stream, "receipts")
        .where(F.col("received_on").isNotNull())
        .groupBy("merchant_id", "received_on")
        .agg(F.count(F.lit(1)).alias("receipt_cnt"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_merchant_day_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count per (merchant, day): the value from the latest batch that changed it."""
    updates = spark.read.schema("merchant_id bigint, received_on date, receipt_cnt bigint, batch bigint").parquet(
        f"{out_dir}/updates"
    )
    return updates.groupBy("merchant_id", "received_on").agg(
        F.max_by("receipt_cnt", "batch").alias("receipt_cnt")
    )


def stream_merchant_day_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Counts per (merchant, receipt day) once every available row has arrived."""
    out = out_dir or scratch_path(spark, "stream-merchant-day")
    query = start_merchant_day_counts(spark, table_path(data_dir, RECEIPTS), out, checkpoint or f"{out}/_checkpoint")
    query.awaitTermination()
    return read_merchant_day_counts(spark, out)


MERCHANT_DAY_COUNTS_SQL = f"""WITH {R.CLEAN_RECEIPTS}
SELECT merchant_id, received_on, count(*) AS receipt_cnt
FROM clean_receipts WHERE received_on IS NOT NULL GROUP BY merchant_id, received_on"""
