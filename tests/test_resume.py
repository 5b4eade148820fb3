"""Jobs in a lasting warehouse go on from their last run; models are built only when asked for."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.plans.build import SavingsWarehouse
from ledgerloom.plans.schedule import LAST_RUN, SYNC_RUNS


def _rows(frame, *without):
    return sorted(map(repr, frame.drop(*without).collect()))


def test_stopped_syncs_resume(spark, small_dir, scratch):
    stopped = SavingsWarehouse(spark, small_dir, f"{scratch}/kept", runs=SYNC_RUNS[:2])
    stopped.raw_users(SYNC_RUNS[1])
    stopped.table_sync()
    for _ in range(2):  # the second call finds nothing left to do
        resumed, whole = SavingsWarehouse(spark, small_dir, f"{scratch}/kept"), SavingsWarehouse(spark, small_dir)
        for job in (jobs.sync_user_documents, jobs.user_sync_run_stats, jobs.sync_source_tables, jobs.sync_transactions_incremental):
            assert _rows(job(spark, small_dir, resumed)) == _rows(job(spark, small_dir, whole)), job.__name__


def test_stopped_refresh_resumes(spark, odd_or_small, scratch):
    kept = SavingsWarehouse(spark, odd_or_small, f"{scratch}/kept")
    once = _rows(jobs.refresh_warehouse(spark, odd_or_small, kept))
    again = SavingsWarehouse(spark, odd_or_small, f"{scratch}/kept")
    assert _rows(jobs.refresh_warehouse(spark, odd_or_small, again)) == once


@pytest.fixture()
def odd_or_small(odd_dir, small_dir):
    return odd_dir if os.path.isdir(odd_dir) else small_dir


def test_models_are_built_when_asked_for(spark, small_dir):
    wh = SavingsWarehouse(spark, small_dir)
    measures = _rows(wh.fact_measures())
    assert not wh.models_at(LAST_RUN).has("stg_savings_transactions")
    wh.dim_users()
    assert not wh.models_at(LAST_RUN).has("fact_savings_transactions") and not wh.models_at(LAST_RUN).has("stg_savings_transactions")
    assert measures == _rows(wh.fact(), "user_key")


def test_reports_follow_a_changed_source(spark, small_dir, scratch):
    history = spark.read.parquet(f"{small_dir}/txn_history.parquet")
    history.write.parquet(f"{scratch}/txn_history.parquet")
    assert jobs.daily_transaction_volume(spark, scratch).select("transaction_date").distinct().count() > 1
    moved = history.withColumn("txn_timestamp", F.lit("2001-01-01").cast("timestamp_ntz"))
    moved.write.mode("overwrite").parquet(f"{scratch}/txn_history.parquet")
    assert jobs.daily_transaction_volume(spark, scratch).select("transaction_date").distinct().count() == 1
