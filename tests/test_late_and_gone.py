"""Late plans and users mend the streamed fact, erased values leave the storage, and a failed capture changes nothing."""

import datetime as dt
import glob
import json

import pyarrow.parquet as pq
import pytest

from ledgerloom import schemas
from ledgerloom.operators import cdc
from ledgerloom.plans import capture, erasure
from ledgerloom.plans.table_sync import history_readers
from ledgerloom.plans.user_documents import sync_user_export, winning_documents, parse_lines
from ledgerloom.plans.user_history import user_history_scd2
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import facts

DAYS = [dt.datetime(2025, 1, d) for d in range(1, 10)]


def _plan(plan_id, owner, at, deleted=None):
    return {"plan_id": plan_id, "customer_uid": owner, "updated_at": at, "deleted_at": deleted, "committed_at": at}


def _txn(txn_id, plan_id, currency, at, deleted=None):
    return {"txn_id": txn_id, "plan_id": plan_id, "currency": currency, "side": " Buy", "txn_timestamp": DAYS[0], "updated_at": None, "deleted_at": deleted, "committed_at": at}


def _export(at, **users):
    """Made-up user documents: a first name per identifier."""
    return [(at, json.dumps({"_id": {"$oid": uid}, "Uid": uid, "firstName": name})) for uid, name in users.items()]


# Made-up histories: an owner that changes, a plan that comes back, corrected, deleted and repeated transactions.
PLANS = [_plan("p1", "ada", DAYS[0]), _plan("p1", "bo", DAYS[4]), _plan("p2", "ada", DAYS[1]), _plan("p2", "ada", DAYS[2], DAYS[2]), _plan("p3", None, DAYS[3])]
TXNS = [_txn("t1", "p1", "ngn", DAYS[0]), _txn("t1", "p1", "usd", DAYS[5]), _txn("t2", "p2", "gbp", DAYS[1]), _txn("t3", "p1", "eur", DAYS[1]), _txn("t3", "p1", "eur", DAYS[6], DAYS[6])]
TXNS += [_txn("t4", "p3", None, DAYS[2]), _txn("t5", "gone", "ngn", DAYS[2]), _txn("t2", "p2", "gbp", DAYS[1])]
EXPORTS = [_export(DAYS[1], ada="Ada"), _export(DAYS[7], ada="Ada", bo="Bo")]
FACT = {("t1", "bo", "bo_20250108000000", "USD"), ("t2", "ada", "ada_20250102000000", "GBP"), ("t4", None, None, None), ("t5", None, None, "NGN")}


def _write(spark, rows, schema, path):
    names = [f.name for f in schema.fields]
    spark.createDataFrame([tuple(r.get(n) for n in names) if isinstance(r, dict) else r for r in rows], schema).coalesce(1).write.parquet(path)


@pytest.mark.parametrize("order", [("transactions", "plans", "users"), ("users", "transactions", "plans"), ("plans", "users", "transactions")])
def test_fact_does_not_depend_on_arrival(spark, scratch, order, monkeypatch):
    parts = {"plans": (PLANS, schemas.PLAN_HISTORY), "transactions": (TXNS, schemas.TXN_HISTORY)}
    for name, (rows, schema) in parts.items():
        rows = rows if order[0] == "users" else rows[::-1]
        for i in range(2):
            _write(spark, rows[i::2], schema, f"{scratch}/{name}/{i}")
    for i, export in enumerate(EXPORTS):
        _write(spark, export, schemas.USER_DOCS, f"{scratch}/users/{i}")
    sources = {name: (f"{scratch}/{name}/*", None) for name in order}
    stops, merge = [0], Warehouse.commit

    def failing(self, versions, *more):
        stops[0] += 1
        if stops[0] == 3:
            raise RuntimeError("made-up failure")
        merge(self, versions, *more)

    monkeypatch.setattr(Warehouse, "commit", failing)
    with pytest.raises(Exception, match="made-up failure"):
        facts.stream_transaction_fact(Warehouse(spark, f"{scratch}/wh"), sources, f"{scratch}/progress", files_per_batch=1)
    fact = facts.stream_transaction_fact(Warehouse(spark, f"{scratch}/wh"), sources, f"{scratch}/progress", files_per_batch=1)
    rows = fact.collect()
    assert {(r.txn_id, r.user_id, r.user_key, r.currency) for r in rows} == FACT and len(rows) == len(FACT)
    assert {(r.side, r.transaction_date) for r in rows} == {(" buy", DAYS[0].date())}


def _stored_values(root):
    """Every string in every file below a folder."""
    files = glob.glob(f"{root.removeprefix('file:')}/**/*.parquet", recursive=True)
    return {v for f in files for c in pq.ParquetFile(f).read().columns for v in c.to_pylist() if isinstance(v, str)}


def test_erased_values_are_gone(spark, scratch):
    exports = [_export(DAYS[0], ada="Ada", bo="Bo", cy="Cy"), _export(DAYS[1], ada="Ada"), _export(DAYS[2], ada="Ada", cy="Cyrus")]
    docs = spark.createDataFrame([line for export in exports for line in export], schemas.USER_DOCS)
    wh = Warehouse(spark, f"{scratch}/wh", fresh=True)
    for export, at in zip(exports, DAYS, strict=False):
        sync_user_export(wh, spark.createDataFrame(export, schemas.USER_DOCS), at)
    history = user_history_scd2(winning_documents(parse_lines(docs)))
    wh.commit({"user_history": wh.stage_merge("user_history", history.schema, "uid", history, lambda stored, rows: rows)})
    digest = {r.uid: r.record_hash for r in wh.table("raw_users").collect()}["bo"]
    assert {"Bo", digest} <= _stored_values(f"{scratch}/wh")
    users, left = erasure.erase_departed_users(wh, docs, DAYS[2])
    assert left == [] and not {"Bo", digest} & _stored_values(f"{scratch}/wh")
    rows = {r.uid: r for r in users.collect()}
    assert {k: (r.first_name, r.extracted_at, r.departed_at) for k, r in rows.items()} == {"ada": ("Ada", DAYS[0], None), "bo": (None, DAYS[0], DAYS[1]), "cy": ("Cyrus", DAYS[0], None)}
    assert {r.user_key for r in wh.table("dim_users").collect()} == {"ada_20250101000000", "bo_20250101000000", "cy_20250103000000"}
    assert wh.table("user_history").where("uid = 'bo'").count() == 1

    # A second call writes nothing; a user who comes back is filled in again.
    before = dict(wh._load())
    erasure.erase_departed_users(wh, docs, DAYS[2])
    assert wh._load() == before
    back = _export(DAYS[3], ada="Ada", bo="Bo", cy="Cyrus")
    sync_user_export(wh, spark.createDataFrame(back, schemas.USER_DOCS), DAYS[3])
    users, _ = erasure.erase_departed_users(wh, docs.union(spark.createDataFrame(back, schemas.USER_DOCS)), DAYS[3])
    assert {(r.uid, r.first_name, r.departed_at) for r in users.collect()} == {("ada", "Ada", None), ("bo", "Bo", None), ("cy", "Cyrus", None)}


def test_capture_stopped_between_sources(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([line for export in EXPORTS for line in export], schemas.USER_DOCS)
    frames = [spark.createDataFrame([tuple(r.get(f.name) for f in s.fields) for r in rows], s) for rows, s in ((PLANS, schemas.PLAN_HISTORY), (TXNS, schemas.TXN_HISTORY))]
    readers, due = history_readers(*frames), [DAYS[1], DAYS[7]]
    capture.capture_due_runs(Warehouse(spark, f"{scratch}/wh"), docs, readers, due[:1])
    before = dict(Warehouse(spark, f"{scratch}/wh")._load())
    with monkeypatch.context() as broken:
        broken.setitem(readers, cdc.TXNS_SOURCE, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            capture.capture_due_runs(Warehouse(spark, f"{scratch}/wh"), docs, readers, due)
    assert Warehouse(spark, f"{scratch}/wh")._load() == before
    log = capture.capture_due_runs(Warehouse(spark, f"{scratch}/wh"), docs, readers, due).collect()
    assert {(r.run_ts, r.source_name, r.start_no, r.watermark_before) for r in log} == {(t, s, n, w) for t, n, w in ((DAYS[1], 1, cdc.EPOCH), (DAYS[7], 2, DAYS[1])) for s in cdc.ALL_SOURCES}
    capture.capture_due_runs(Warehouse(spark, f"{scratch}/once"), docs, readers, due)
    for name in ("raw_users", "raw_savings_plan", "cdc_metadata"):
        resumed, once = (sorted(map(repr, Warehouse(spark, f"{scratch}/{w}").table(name).collect())) for w in ("wh", "once"))
        assert resumed == once, name
