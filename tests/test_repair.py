"""Repairing the raw tables: rows that differ are mended once, and the watermarks stay."""

import datetime as dt

from ledgerloom.plans import jobs
from ledgerloom.plans.build import SavingsWarehouse
from ledgerloom.plans.table_sync import PLANS, repaired


def test_only_rows_that_differ_are_stamped(spark):
    # Made-up rows: one equal, one stale, one gone from the source, one missing in the raw table.
    before, now = dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 2)
    raw = spark.createDataFrame([("a", None, before), ("b", "x", before), ("gone", "x", before)], "id string, v string, extracted_at timestamp_ntz")
    source = spark.createDataFrame([("a", None), ("b", "X"), ("new", "y")], "id string, v string")
    assert {tuple(r) for r in repaired(raw, source, "id", now).collect()} == {("a", None, before), ("b", "X", now), ("new", "y", now)}


def test_second_repair_changes_nothing(spark, small_dir):
    kept = SavingsWarehouse(spark, small_dir)
    synced = kept.table_sync()
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    marks = rows(synced.table("cdc_metadata"))
    first = rows(jobs.repair_raw_tables(spark, small_dir, kept))
    plans = rows(synced.table(PLANS.raw_table))
    assert rows(jobs.repair_raw_tables(spark, small_dir, kept)) == first and rows(synced.table(PLANS.raw_table)) == plans
    assert rows(synced.table("cdc_metadata")) == marks
