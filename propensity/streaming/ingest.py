"""Streaming ingest: validate each micro-batch, append clean rows, quarantine bad rows.

Every micro-batch is written to its own folder named by the batch id, with
overwrite.  If the query stops after writing a batch but before recording it
in the checkpoint, the restarted query replays the same batch (same input
files) and overwrites the same folders, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensity.plans.common import OFFERS, RECEIPTS, table_path
from propensity.schema import (
    CLEAN_OFFER_COLUMNS,
    CLEAN_OFFER_SCHEMA,
    CLEAN_RECEIPT_COLUMNS,
    CLEAN_RECEIPT_SCHEMA,
    RAW_OFFER_COLUMNS,
    RAW_OFFER_SCHEMA,
    RAW_RECEIPT_COLUMNS,
    RAW_RECEIPT_SCHEMA,
)
from propensity.sources.raw_logs import bad_rows, good_rows
from propensity.sources.tables import scratch_path, stream_source_path


def _batch_writer(kind: str, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good_rows(batch, kind).write.mode("overwrite").parquet(f"{out_dir}/clean/batch={batch_id}")
            bad_rows(batch, kind).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_ingest(spark: SparkSession, source: str, kind: str, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True):
    """Start the streaming ingest of Parquet files under ``source``; return the query."""
    schema = RAW_RECEIPT_SCHEMA if kind == "receipts" else RAW_OFFER_SCHEMA
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(stream_source_path(spark, source))
    writer = stream.writeStream.foreachBatch(_batch_writer(kind, out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """Cleaned rows written so far, with the cleaned log's columns."""
    schema = CLEAN_RECEIPT_SCHEMA if kind == "receipts" else CLEAN_OFFER_SCHEMA
    cols = CLEAN_RECEIPT_COLUMNS if kind == "receipts" else CLEAN_OFFER_COLUMNS
    return spark.read.schema(schema).parquet(f"{out_dir}/clean").select(cols)


def read_quarantined(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    cols = RAW_RECEIPT_COLUMNS if kind == "receipts" else RAW_OFFER_COLUMNS
    return spark.read.parquet(f"{out_dir}/quarantine").select(*cols, "reasons")


def ingest_stream(spark: SparkSession, source: str, kind: str, out_dir: str | None = None,
                  checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Process every file available under ``source`` and return the cleaned rows."""
    out = out_dir or scratch_path(spark, f"stream-{kind}")
    query = start_ingest(spark, source, kind, out, checkpoint or f"{out}/_checkpoint", files_per_batch)
    query.awaitTermination()
    return read_ingested(spark, out, kind)


def stream_receipt_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """The training log ingested as a stream: the cleaned rows once all have arrived."""
    return ingest_stream(spark, table_path(data_dir, RECEIPTS), "receipts", out_dir, checkpoint)


def stream_offer_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """The scoring log ingested as a stream."""
    return ingest_stream(spark, table_path(data_dir, OFFERS), "offers", out_dir, checkpoint)
