"""Streaming ingest and counts equal the batch results, across restarts and replays."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from propensity.plans.common import  table_path
from propensity.schema import CLEAN_RECEIPT_COLUMNS
from propensity.sources.raw_logs import bad_rows, good_rows, read_raw_receipts
from propensity.streaming import counts, ingest


def _split_log(spark, src, folder, parts):
    raw = read_raw_receipts(spark, src)
    pieces = raw.randomSplit([1.0] * parts, seed=11)
    paths = []
    for i, piece in enumerate(pieces):
        path = f"{folder}/part-{i:03d}.parquet"
        piece.coalesce(1).write.parquet(f"{folder}/tmp-{i}")
        name = [f for f in os.listdir(f"{folder}/tmp-{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp-{i}/{name}", path)
        paths.append(path)
    return raw, paths


def _forget_last_commit(checkpoint):
    """Leave the checkpoint as if the query had stopped before it recorded its last batch."""
    last = max((f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def split(spark, small_dir, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    raw, paths = _split_log(spark, table_path(small_dir, "coupon_receipts"), str(staging), 4)
    return raw, paths, tmp_path


def test_ingest_stream_restarts_without_loss_or_repeat(spark, split):
    raw, paths, tmp = split
    source = tmp / "source"
    source.mkdir()
    out, ckpt = str(tmp / "out"), str(tmp / "ckpt")
    for p in paths[:2]:
        os.link(p, source / os.path.basename(p))
    ingest.start_ingest(spark, str(source), "receipts", out, ckpt).awaitTermination()
    _forget_last_commit(ckpt)  # the restarted query replays that batch
    for p in paths[2:]:
        os.link(p, source / os.path.basename(p))
    ingest.start_ingest(spark, str(source), "receipts", out, ckpt).awaitTermination()
    got = ingest.read_ingested(spark, out, "receipts")
    assert _multiset(got) == _multiset(good_rows(raw, "receipts").select(CLEAN_RECEIPT_COLUMNS))
    quarantined = ingest.read_quarantined(spark, out, "receipts")
    assert quarantined.count() == bad_rows(raw, "receipts").count()


def test_merchant_day_counts_over_restarts(spark, split):
    raw, paths, tmp = split
    source = tmp / "source"
    source.mkdir()
    out, ckpt = str(tmp / "counts"), str(tmp / "ckpt-counts")
    for i, p in enumerate(paths):
        os.link(p, source / os.path.basename(p))
        counts.start_merchant_day_counts(spark, str(source), out, ckpt).awaitTermination()
    got = counts.read_merchant_day_counts(spark, out)
    want = (good_rows(raw, "receipts").where(F.col("received_on").isNotNull())
            .groupBy("merchant_id", "received_on").count())
    assert _multiset(got) == _multiset(want)


def test_offer_stream_equals_batch_ingest(spark, small_dir, tmp_path):
    from propensity.sources.raw_logs import read_raw_offers

    out = str(tmp_path / "offers")
    got = ingest.stream_offer_ingest(spark, small_dir, out, str(tmp_path / "ckpt"))
    raw = read_raw_offers(spark, table_path(small_dir, "coupon_offers"))
    assert _multiset(got) == _multiset(good_rows(raw, "offers"))
    assert ingest.read_quarantined(spark, out, "offers").count() == bad_rows(raw, "offers").count()
