"""Streams: results do not depend on arrival order or batching; restarts reprocess nothing."""

import random

from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators.snapshot import latest_per_key
from ledgerloom.sources.tables import plan_history, txn_history
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.batches import idempotent
from ledgerloom.streaming.upserts import merge_latest, stream_upsert


def _write_change_files(history, folder, parts, seed):
    """Split the row images into ``parts`` files written in a shuffled order."""
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    tagged = history.withColumn("_part", F.pmod(F.xxhash64(history.columns[0], "committed_at"), F.lit(parts)))
    return [tagged.where(F.col("_part") == i).drop("_part") for i in order]


def test_stream_upsert_resumes_and_ignores_arrival_order(spark, small_dir, scratch):
    history = txn_history(spark, small_dir)
    files = _write_change_files(history, f"{scratch}/changes", 6, seed=3)
    wh = Warehouse(spark, f"{scratch}/wh", fresh=True)
    progress = f"{scratch}/progress"
    for i, part in enumerate(files[:3]):
        part.write.parquet(f"{scratch}/changes/batch{i}")
    stream_upsert(wh, f"{scratch}/changes/*", schemas.TXN_HISTORY, "txn_id", "raw", progress, files_per_batch=1)
    for i, part in enumerate(files[3:], start=3):
        part.write.parquet(f"{scratch}/changes/batch{i}")
    # A restarted job (new warehouse handle, same storage and progress) processes only the rest.
    resumed = Warehouse(spark, f"{scratch}/wh")
    out = stream_upsert(resumed, f"{scratch}/changes/*", schemas.TXN_HISTORY, "txn_id", "raw", progress, files_per_batch=1)
    expected = latest_per_key(history, "txn_id")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in expected.collect())


def test_replayed_batch_changes_nothing(spark, small_dir, scratch):
    history = txn_history(spark, small_dir)
    wh = Warehouse(spark, scratch, fresh=True)

    def apply(batch, epoch_id):
        merged = merge_latest(wh.table("raw", schemas.TXN_HISTORY), batch, "txn_id")
        return {"raw": wh.stage("raw", merged)}

    handler = idempotent(wh, "raw", apply)
    handler(history.limit(100), 0)
    first = wh.path("raw")
    handler(history.limit(100), 0)
    assert wh.path("raw") == first
    once = sorted(tuple(r) for r in merge_latest(wh.table("raw"), history.limit(100), "txn_id").collect())
    assert once == sorted(tuple(r) for r in wh.table("raw").collect())
