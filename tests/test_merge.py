"""Keyed merges: upserts, first-seen preservation, insert-if-absent, patches."""

import datetime as dt

import pytest

from ledgerloom.operators.merge import (
    RepeatedKeyError,
    insert_if_absent,
    patch_by_key,
    replace_by_key,
    upsert,
    upsert_preserving,
)

SCHEMA = "k string, rate int, note string, extracted_at timestamp_ntz"
T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_overwrites_with_nulls_and_keeps_omitted_columns(spark):
    target = spark.createDataFrame([("a", 1, "x", T0), ("b", 2, "y", T0)], SCHEMA)
    batch = spark.createDataFrame([("a", None), ("c", 3)], "k string, rate int")
    out = upsert(target, batch, "k", stamp_col="extracted_at", run_ts=T1)
    rows = {r.k: r for r in out.collect()}
    assert rows["a"].rate is None and rows["a"].note == "x" and rows["a"].extracted_at == T1
    assert rows["b"].extracted_at == T0
    assert rows["c"].note is None and rows["c"].extracted_at == T1


def test_upsert_rejects_repeated_keys_unless_ordered(spark):
    target = spark.createDataFrame([], SCHEMA)
    batch = spark.createDataFrame([("a", 1, "old", T0), ("a", 2, "new", T1)], SCHEMA)
    with pytest.raises(RepeatedKeyError):
        upsert(target, batch, "k")
    out = upsert(target, batch, "k", order_cols=["extracted_at"])
    assert [r.note for r in out.collect()] == ["new"]


def test_upsert_of_empty_batch_changes_nothing_and_replay_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "x", T0)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert _rows(upsert(target, empty, "k")) == _rows(target)
    batch = spark.createDataFrame([("a", 5, "y", T1), ("b", 1, "z", T1)], SCHEMA)
    once = upsert(target, batch, "k")
    assert _rows(upsert(once, batch, "k")) == _rows(once)


def test_upsert_preserving_keeps_first_seen_stamp(spark):
    target = spark.createDataFrame([("a", 1, "x", None)], SCHEMA)
    batch = spark.createDataFrame([("a", 2, "y", T1), ("b", 3, "z", T1)], SCHEMA)
    rows = {r.k: r for r in upsert_preserving(target, batch, "k", keep=["extracted_at"]).collect()}
    assert rows["a"].extracted_at is None and rows["a"].note == "y"  # stored NULL is kept, not replaced
    assert rows["b"].extracted_at == T1


def test_insert_if_absent_and_replace_by_key(spark):
    target = spark.createDataFrame([("a", 1, "x", T0)], SCHEMA)
    rows = spark.createDataFrame([("a", 9, "no", T1), ("b", 2, "yes", T1)], SCHEMA)
    assert {r.k: r.note for r in insert_if_absent(target, rows, "k").collect()} == {"a": "x", "b": "yes"}
    assert {r.k: r.note for r in replace_by_key(target, rows, "k").collect()} == {"a": "no", "b": "yes"}


def test_patch_sets_only_supplied_fields_and_inserts_nothing(spark):
    target = spark.createDataFrame([("a", 1, "x", T0), ("b", 2, "y", T0)], SCHEMA)
    patches = spark.createDataFrame([("a", None, "patched"), ("z", 5, "ignored")], "k string, rate int, note string")
    rows = {r.k: r for r in patch_by_key(target, patches, "k", ["rate", "note"]).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].note == "patched" and rows["a"].rate == 1 and rows["b"].note == "y"
