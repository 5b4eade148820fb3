"""Syncs: the hash-based document sync and the timestamp sync, with their failure and rerun laws."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import cdc
from ledgerloom.plans import table_sync
from ledgerloom.plans.build import SavingsWarehouse
from ledgerloom.plans.schedule import LAST_RUN, SYNC_RUNS
from ledgerloom.plans.user_documents import sync_user_export
from ledgerloom.sources.warehouse import Warehouse

R1, R2, R3 = dt.datetime(2025, 7, 1), dt.datetime(2025, 10, 1), dt.datetime(2026, 1, 1)


def _export(spark, run_ts, bodies):
    return spark.createDataFrame([(run_ts, b) for b in bodies], schemas.USER_DOCS)


def _users(wh):
    return {r.uid: r for r in wh.table("raw_users", schemas.RAW_USERS).collect()}


def test_document_sync_runs(spark, scratch):
    wh = Warehouse(spark, scratch, fresh=True)
    # Made-up documents, including a cut-off line and a keyless one.
    first = [
        '{"_id": {"$oid": "a1"}, "Uid": "u1", "firstName": "Ada", "state": "Lagos"}',
        '{"_id": {"$oid": "b1"}, "Uid": "u2", "firstName": "Bo"}',
        '{"_id": {"$oid": "c1"}, "Uid": "u3", "firstN',
        '{"_id": {"$oid": "d1"}, "Uid": "", "firstName": "Nobody"}',
    ]
    stats = sync_user_export(wh, _export(spark, R1, first), R1)
    assert (stats["fetched"], stats["unusable"], stats["inserted"], stats["updated"], stats["unchanged"]) == (4, 2, 2, 0, 0)
    before = _users(wh)

    second = ['{"Uid": "u1", "state": "Lagos", "_id": {"$oid": "a1"}, "firstName": "Ada", "tier": "gold"}']
    stats = sync_user_export(wh, _export(spark, R2, second), R2)
    assert (stats["inserted"], stats["updated"], stats["unchanged"]) == (0, 1, 0)
    after = _users(wh)
    assert after["u1"].record_hash != before["u1"].record_hash
    assert after["u1"].updated_at == R2 and after["u1"].extracted_at == R1
    assert after["u2"] == before["u2"]  # absent from the export: kept as it was

    stats = sync_user_export(wh, _export(spark, R3, []), R3)
    assert stats["fetched"] == 0
    checkpoint = wh.table("cdc_metadata", schemas.CDC_METADATA).where(F.col("source_name") == cdc.USERS_SOURCE).first()
    assert checkpoint.last_extracted_timestamp == R2 and checkpoint.records_extracted == 1


def test_failed_run_leaves_table_and_checkpoint(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch, fresh=True)
    sync_user_export(wh, _export(spark, R1, ['{"Uid": "u1", "state": "A"}']), R1)
    users, checkpoints = wh.path("raw_users"), wh.path("cdc_metadata")

    def broken_commit(*args, **kwargs):
        raise RuntimeError("storage unavailable")

    monkeypatch.setattr(wh, "commit", broken_commit)
    with pytest.raises(RuntimeError):
        sync_user_export(wh, _export(spark, R2, ['{"Uid": "u1", "state": "B"}']), R2)
    assert (wh.path("raw_users"), wh.path("cdc_metadata")) == (users, checkpoints)
    reopened = Warehouse(spark, scratch)
    assert (reopened.path("raw_users"), reopened.path("cdc_metadata")) == (users, checkpoints)


def test_replay_equals_scheduled_syncs(spark, small_dir):
    wh = SavingsWarehouse(spark, small_dir)
    synced = sorted(tuple(r) for r in wh.raw_users(LAST_RUN).collect())
    replayed = sorted(tuple(r) for r in wh.replayed_users(LAST_RUN).collect())
    assert synced == replayed


def test_timestamp_sync_rerun_and_restart(spark, small_dir, scratch):
    base = SavingsWarehouse(spark, small_dir)
    readers = table_sync.history_readers(base.plan_history, base.txn_history)
    tables = [table_sync.PLANS, table_sync.TRANSACTIONS]
    wh = Warehouse(spark, scratch, fresh=True)
    table_sync.sync_tables(wh, readers, tables, SYNC_RUNS[0], base.cdc_metadata)
    table_sync.sync_tables(wh, readers, tables, SYNC_RUNS[1], base.cdc_metadata)
    snapshot = sorted(tuple(r) for r in wh.table("raw_savingstransaction").collect())

    # A new process resumes from the stored watermarks; rerunning the same run changes nothing.
    resumed = Warehouse(spark, scratch)
    assert cdc.read_watermark(resumed.table("cdc_metadata"), cdc.TXNS_SOURCE) == SYNC_RUNS[1]
    table_sync.sync_tables(resumed, readers, tables, SYNC_RUNS[1], base.cdc_metadata)
    assert sorted(tuple(r) for r in resumed.table("raw_savingstransaction").collect()) == snapshot

    table_sync.sync_tables(resumed, readers, tables, SYNC_RUNS[2], base.cdc_metadata)
    full = SavingsWarehouse(spark, small_dir).table_sync()
    assert sorted(tuple(r) for r in resumed.table("raw_savingstransaction").collect()) == sorted(
        tuple(r) for r in full.table("raw_savingstransaction").collect()
    )


def test_changed_rows_need_only_images_since_the_first_change(spark):
    pick, day = random.Random(5), lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    # Made-up images: some stamped long before they were committed, so that they hide a newer stamp.
    images = {(f"t{pick.randrange(60)}", n): (pick.choice([None, n, n - 150]), pick.choice([None, None, n])) for n in range(300)}
    rows = [(k, *(None if x is None else day(x) for x in stamps), day(n)) for (k, n), stamps in images.items()]
    history = spark.createDataFrame(rows, "txn_id string, updated_at timestamp_ntz, deleted_at timestamp_ntz, committed_at timestamp_ntz")
    for since, as_of in ((200, 280), (100, 150), (298, 299), (400, 500)):
        latest = {}
        for key, updated, deleted, committed in sorted(rows, key=lambda r: r[3]):
            if committed <= day(as_of):
                latest[key] = (key, updated, deleted)
        expected = {r for r in latest.values() if any(x is not None and x > day(since) for x in r[1:])}
        changed = table_sync.changed_as_of(history, "txn_id", day(as_of), day(since))
        assert {tuple(r) for r in changed.collect()} == expected
        assert "Join" not in changed._jdf.queryExecution().executedPlan().toString()
