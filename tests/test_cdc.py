"""Change capture: watermarks, the change filter and checkpoints."""

import datetime as dt

from ledgerloom import schemas
from ledgerloom.operators import cdc

W = dt.datetime(2025, 10, 1)


def test_change_filter_is_strict_and_skips_null_stamps(spark):
    rows = [
        ("equal", W, None),
        ("both_null", None, None),
        ("delete_only", dt.datetime(2024, 1, 1), dt.datetime(2025, 10, 2)),
        ("updated", dt.datetime(2025, 10, 1, 0, 0, 1), None),
        ("old", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "id string, updated_at timestamp_ntz, deleted_at timestamp_ntz")
    assert sorted(r.id for r in cdc.extract_changes(df, W).collect()) == ["delete_only", "updated"]


def test_watermark_defaults_to_epoch(spark):
    table = spark.createDataFrame([("a", None, "never_run", 0, None)], schemas.CDC_METADATA)
    assert cdc.read_watermark(table, "a") == cdc.EPOCH
    assert cdc.read_watermark(table, "missing") == cdc.EPOCH


def test_seed_adds_missing_sources_only_and_is_idempotent(spark):
    run = dt.datetime(2026, 1, 1)
    table = spark.createDataFrame(
        [("postgres_savings_plan", None, "success", 7, W), ("MONGODB_USERS", W, "success", 1, W)], schemas.CDC_METADATA
    )
    once = cdc.seed_checkpoints(table, run)
    twice = cdc.seed_checkpoints(once, run)
    rows = {r.source_name: r for r in once.collect()}
    assert set(rows) == {"postgres_savings_plan", "MONGODB_USERS", "mongodb_users", "postgres_savingstransaction"}
    assert rows["postgres_savings_plan"].last_extracted_timestamp is None and rows["postgres_savings_plan"].records_extracted == 7
    assert rows["mongodb_users"].last_extraction_status == "never_run" and rows["mongodb_users"].updated_at == run
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_record_checkpoint_creates_a_missing_row(spark):
    table = spark.createDataFrame([], schemas.CDC_METADATA)
    out = cdc.record_checkpoint(table, "x", 5, W).collect()
    assert [(r.source_name, r.last_extracted_timestamp, r.last_extraction_status, r.records_extracted) for r in out] == [("x", W, "success", 5)]


def test_classify_changes(spark):
    snap = spark.createDataFrame([("a", "h1"), ("b", "h2"), ("c", "h3"), ("d", "h4")], "uid string, record_hash string")
    stored = spark.createDataFrame([("a", "h1"), ("b", "old"), ("c", None)], "uid string, record_hash string")
    got = {r.uid: r.change for r in cdc.classify_changes(snap, stored, "uid").collect()}
    assert got == {"a": "unchanged", "b": "update", "c": "update", "d": "insert"}
