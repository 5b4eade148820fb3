"""Runnable jobs and reports, each a function of (spark, data_dir).

``data_dir`` holds the source tables as Parquet (user_docs, plan_history, txn_history,
cdc_metadata). Every job builds what it needs with ``SavingsWarehouse`` below a fresh folder of
the shared storage, runs the scheduled syncs and models in order, and returns its result as a
DataFrame (written tables are returned as read back from storage).

A third argument names a warehouse to work in instead. With one opened on a lasting folder
(``SavingsWarehouse(spark, data_dir, root)``), reports read the models it holds, and syncs,
refreshes and streams go on from their last committed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from ..operators import cdc
from ..operators.checks import run_checks
from ..sources.warehouse import Warehouse, materialize_view
from . import accounts, audits, change_feed, erasure, incremental, quality, reports, user_documents, user_history, user_profiles
from .build import SavingsWarehouse
from .capture import capture_due_runs
from .models import data_freshness as freshness_model
from .schedule import FRESHNESS_AS_OF, LAST_RUN, PREVIOUS_RUN, REPAIR_RUN, SYNC_RUNS
from .table_sync import PLANS, SYNC_LOG, TRANSACTIONS, history_readers, missed_changes, repair_tables


def _open(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None) -> SavingsWarehouse:
    """The warehouse that the caller passed, or a fresh one built from the sources as they are now."""
    return warehouse or SavingsWarehouse(spark, data_dir)


# --- syncs ---------------------------------------------------------------------------------

def sync_user_documents(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Raw user table after syncing each scheduled export by content hash."""
    return _open(spark, data_dir, warehouse).raw_users(LAST_RUN)


def user_sync_run_stats(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Per user-sync run: lines fetched and unusable, users inserted, updated and unchanged."""
    wh = _open(spark, data_dir, warehouse)
    wh.raw_users(LAST_RUN)
    return wh.user_sync.table("user_sync_runs", user_documents.RUN_STATS).select(*user_documents.RUN_STAT_COLUMNS)


def classify_user_changes(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Insert, update or unchanged for each user of the newest export against stored hashes."""
    wh = _open(spark, data_dir, warehouse)
    stored = wh.raw_users(PREVIOUS_RUN)
    newest = wh.winners().where(F.col("snapshot_at") == wall_clock(LAST_RUN))
    return cdc.classify_changes(newest, stored, "uid").select("uid", "change")


def sync_source_tables(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Checkpoint rows of each scheduled timestamp sync of the plan and transaction sources."""
    return _open(spark, data_dir, warehouse).table_sync().table("sync_log", SYNC_LOG)


def sync_plans_incremental(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Raw plan table after the scheduled timestamp syncs."""
    return _open(spark, data_dir, warehouse).table_sync().table(PLANS.raw_table, PLANS.schema)


def sync_transactions_incremental(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Raw transaction table after the scheduled timestamp syncs."""
    return _open(spark, data_dir, warehouse).table_sync().table(TRANSACTIONS.raw_table, TRANSACTIONS.schema)


def seed_checkpoints(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """The checkpoint table with a never-run row added for each source that lacks one."""
    wh = _open(spark, data_dir, warehouse)
    seeded = cdc.seed_checkpoints(wh.cdc_metadata, LAST_RUN)
    return wh.warehouse("checkpoints").replace("cdc_metadata", seeded, LAST_RUN)


def missed_backdated_changes(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Source transactions the timestamp watermark missed (absent or stale in the raw table)."""
    wh = _open(spark, data_dir, warehouse)
    raw = wh.table_sync().table(TRANSACTIONS.raw_table, TRANSACTIONS.schema)
    source = wh.txn_source(LAST_RUN)
    return missed_changes(raw, source, "txn_id", [c for c in source.columns])


def repair_raw_tables(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Both raw tables brought in line with their sources after the syncs; returns the transactions."""
    wh = _open(spark, data_dir, warehouse)
    synced = wh.table_sync()
    repair_tables(synced, {PLANS: wh.plan_source(REPAIR_RUN), TRANSACTIONS: wh.txn_source(REPAIR_RUN)}, REPAIR_RUN)
    return synced.table(TRANSACTIONS.raw_table, TRANSACTIONS.schema)


def resume_scheduled_sync(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """The capture of all three sources started three times, each start knowing only what is stored:
    when two runs are due, when all are, and once more. One row per run and source."""
    wh = _open(spark, data_dir, warehouse)
    readers = history_readers(wh.plan_history, wh.txn_history)
    for due in (SYNC_RUNS[:-1], SYNC_RUNS, SYNC_RUNS):
        log = capture_due_runs(Warehouse(spark, f"{wh.root}/capture"), wh.user_docs, readers, due, wh.cdc_metadata)
    return log


def erase_departed_users(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Raw users after the personal data of those who left the source is erased from all stored tables."""
    wh = _open(spark, data_dir, warehouse)
    wh.raw_users(LAST_RUN)
    synced = wh.user_sync
    if not synced.has("user_history"):
        history = user_history.user_history_scd2(user_documents.winning_documents(wh.parsed_docs()))
        synced.commit({"user_history": synced.stage_merge("user_history", history.schema, "uid", history, lambda stored, rows: rows)}, LAST_RUN)
    return erasure.erase_departed_users(synced, wh.user_docs, LAST_RUN)[0]


def data_freshness(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Latest extraction time and its age for each raw table (a view)."""
    wh = _open(spark, data_dir, warehouse)
    synced = wh.table_sync()
    tables = {
        "raw_users": wh.raw_users(LAST_RUN),
        "raw_savings_plan": synced.table(PLANS.raw_table, PLANS.schema),
        "raw_savingstransaction": synced.table(TRANSACTIONS.raw_table, TRANSACTIONS.schema),
    }
    return materialize_view(freshness_model(tables, FRESHNESS_AS_OF), "data_freshness")


# --- models --------------------------------------------------------------------------------

def stg_users(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return _open(spark, data_dir, warehouse).stg_users(LAST_RUN)


def stg_savings_plan(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return _open(spark, data_dir, warehouse).stg_savings_plan(LAST_RUN)


def stg_savings_transactions(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return _open(spark, data_dir, warehouse).stg_savings_transactions(LAST_RUN)


def stg_savings_transactions_incremental(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return _open(spark, data_dir, warehouse).stg_savings_transactions_incremental(PREVIOUS_RUN, LAST_RUN)


def dim_users(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return _open(spark, data_dir, warehouse).dim_users(LAST_RUN)


def fact_savings_transactions(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return _open(spark, data_dir, warehouse).fact(LAST_RUN)


def fact_savings_transactions_incremental(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return _open(spark, data_dir, warehouse).fact_incremental(PREVIOUS_RUN, LAST_RUN)


def fact_change_feed(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """The fact rows that each scheduled run added, removed or altered, late rows and new owners included."""
    wh = _open(spark, data_dir, warehouse)
    return change_feed.refresh_fact(wh.warehouse("change_feed"), wh.plan_history, wh.txn_history, wh.dim_users, SYNC_RUNS)


def run_data_tests(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """The declared data tests over the models built as of the last run."""
    wh = _open(spark, data_dir, warehouse)
    tables = {
        "stg_users": wh.stg_users(LAST_RUN),
        "stg_savings_plan": wh.stg_savings_plan(LAST_RUN),
        "stg_savings_transactions": wh.stg_savings_transactions(LAST_RUN),
        "dim_users": wh.dim_users(LAST_RUN),
        "fact_savings_transactions": wh.fact(LAST_RUN),
    }
    return run_checks(tables)


def reconcile_fact_incremental_vs_full(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return incremental.reconcile(wh.fact_incremental(PREVIOUS_RUN, LAST_RUN), wh.fact(LAST_RUN), "txn_id")


def stale_transaction_owners(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return incremental.stale_owners(wh.stg_savings_transactions_incremental(PREVIOUS_RUN, LAST_RUN), wh.plan_source(LAST_RUN))


def orphaned_fact_user_keys(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return incremental.orphaned_user_keys(wh.fact_incremental(PREVIOUS_RUN, LAST_RUN), wh.dim_users(LAST_RUN))


# --- documents -------------------------------------------------------------------------------

def parse_user_documents(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return user_documents.parse_user_documents(_open(spark, data_dir, warehouse).user_docs)


def validate_user_documents(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Rejected export lines with the reason, written to a quarantine table."""
    wh = _open(spark, data_dir, warehouse)
    rejected = user_documents.validate_user_documents(wh.user_docs)
    return wh.warehouse("quarantine").replace("rejected_user_documents", rejected)


def user_record_hash(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return _open(spark, data_dir, warehouse).winners().select("snapshot_at", "uid", "record_hash")


def duplicate_uid_documents(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return user_documents.duplicate_uid_documents(_open(spark, data_dir, warehouse).user_docs)


def user_document_schema_drift(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.document_schema_drift(_open(spark, data_dir, warehouse).user_docs)


def hard_deleted_users(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.hard_deleted_users(_open(spark, data_dir, warehouse).winners(), list(SYNC_RUNS))


def user_field_changes(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return user_history.user_field_changes(_open(spark, data_dir, warehouse).winners())


def user_history_scd2(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return user_history.user_history_scd2(_open(spark, data_dir, warehouse).winners())


def full_user_profiles(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """The profile table: each user's remaining document fields with their types, and those that didn't fit."""
    wh = _open(spark, data_dir, warehouse)
    return wh.warehouse("profiles").replace("user_profiles", user_profiles.user_profiles(wh.parsed_docs()), LAST_RUN)


def fact_with_historical_user(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    history = user_history.user_history_scd2(wh.winners())
    return user_history.fact_with_historical_user(wh.stg_savings_transactions(LAST_RUN), history)


def users_without_plans(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return audits.users_without_plans(wh.winners(), wh.plan_source(LAST_RUN), LAST_RUN)


def orphan_plans(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return audits.orphan_plans(wh.plan_source(LAST_RUN), wh.parsed_docs())


def recover_plan_owners(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Owners of orphan plans whose key was only exported with stray spaces or as a number."""
    wh = _open(spark, data_dir, warehouse)
    return audits.recover_plan_owners(orphan_plans(spark, data_dir, wh), wh.winners().select("uid").distinct())


# --- source audits -----------------------------------------------------------------------------

def orphan_transactions(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return audits.orphan_transactions(wh.txn_source(LAST_RUN), wh.plan_source(LAST_RUN))


def duplicate_change_rows(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return audits.duplicate_rows({"user_docs": wh.user_docs, "plan_history": wh.plan_history, "txn_history": wh.txn_history})


def profile_source_columns(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return audits.profile_columns({"plan_history": wh.plan_history, "txn_history": wh.txn_history})


def plan_lifecycle(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.plan_lifecycle(_open(spark, data_dir, warehouse).plan_history)


def transaction_corrections(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.transaction_corrections(_open(spark, data_dir, warehouse).txn_history)


def change_volume_daily(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return audits.change_volume_daily({"plan_history": (wh.plan_history, "plan_id"), "txn_history": (wh.txn_history, "txn_id")})


def source_volume_alerts(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Days up to the last run on which a relational source changed far less or more than usual, or not at all."""
    wh = _open(spark, data_dir, warehouse)
    return audits.volume_alerts({"plan_history": (wh.plan_history, "plan_id"), "txn_history": (wh.txn_history, "txn_id")}, LAST_RUN)


def month_close_restatement(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Month-end naira volume as known at each month's close against what is known at the last run."""
    return audits.month_close_restatement(_open(spark, data_dir, warehouse).txn_history, LAST_RUN)


def late_arrival_audit(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.late_arrival_audit(_open(spark, data_dir, warehouse).txn_history)


def deleted_transaction_audit(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.deleted_transaction_audit(_open(spark, data_dir, warehouse).txn_source(LAST_RUN))


def plan_status_summary(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.plan_status_summary(_open(spark, data_dir, warehouse).plan_source(LAST_RUN))


def soft_delete_summary(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return audits.soft_delete_summary(wh.plan_source(LAST_RUN), wh.txn_source(LAST_RUN))


def take_active_plans(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.take_active_plans(_open(spark, data_dir, warehouse).plan_source(LAST_RUN))


def order_change_batch(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.order_change_batch(_open(spark, data_dir, warehouse).txn_source(LAST_RUN), PREVIOUS_RUN)


def plan_owner_reassignments(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.plan_owner_reassignments(_open(spark, data_dir, warehouse).plan_history)


def patch_plans_by_key(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return audits.patch_plans(_open(spark, data_dir, warehouse).plan_history, SYNC_RUNS[0])


def validate_transactions(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Transaction images failing a rule, with every failed rule, written to a quarantine table."""
    wh = _open(spark, data_dir, warehouse)
    failing = audits.transaction_rule_failures(wh.txn_history, wh.plan_history)
    return wh.warehouse("quarantine").replace("rejected_transactions", failing)


def source_quality_monthly(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """The table behind a quality dashboard: rows checked and failed per source, month and rule."""
    wh = _open(spark, data_dir, warehouse)
    failures = quality.source_quality_monthly(wh.user_docs, wh.plan_history, wh.txn_history, wh.replayed_users(LAST_RUN))
    return wh.warehouse("quality").replace("source_quality_monthly", failures, LAST_RUN)


# --- reports on the star schema ---------------------------------------------------------------

def _fact_dim(spark, data_dir, warehouse):
    wh = _open(spark, data_dir, warehouse)
    return wh, wh.fact(LAST_RUN), wh.dim_users(LAST_RUN)


def active_users_daily(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.active_users_daily(_open(spark, data_dir, warehouse).fact(LAST_RUN))


def approx_active_users_daily(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.approx_active_users_daily(_open(spark, data_dir, warehouse).fact(LAST_RUN))


def approx_distinct_users_by_state(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    _, fact, dim = _fact_dim(spark, data_dir, warehouse)
    return reports.approx_distinct_users_by_state(fact, dim)


def amount_percentiles_by_currency(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.amount_percentiles_by_currency(_open(spark, data_dir, warehouse).fact_measures(LAST_RUN))


def currency_mix_monthly(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.currency_mix_monthly(_open(spark, data_dir, warehouse).fact_measures(LAST_RUN))


def daily_fx_rates(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.daily_fx_rates(_open(spark, data_dir, warehouse).fact_measures(LAST_RUN))


def daily_transaction_volume(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.daily_transaction_volume(_open(spark, data_dir, warehouse).fact_measures(LAST_RUN))


def monthly_volume_by_state(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    _, fact, dim = _fact_dim(spark, data_dir, warehouse)
    return reports.monthly_volume_by_state(fact, dim)


def occupation_summary(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    _, fact, dim = _fact_dim(spark, data_dir, warehouse)
    return reports.occupation_summary(fact, dim)


def plan_activity(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return reports.plan_activity(wh.stg_savings_plan(LAST_RUN), wh.fact_measures(LAST_RUN))


def plan_goal_progress(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return reports.plan_goal_progress(wh.stg_savings_plan(LAST_RUN), wh.fact_measures(LAST_RUN))


def plan_running_net(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.plan_running_net(_open(spark, data_dir, warehouse).fact_measures(LAST_RUN))


def rolling_7day_volume_by_state(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    _, fact, dim = _fact_dim(spark, data_dir, warehouse)
    return reports.rolling_7day_volume_by_state(fact, dim)


def state_occupation_rollup(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    _, fact, dim = _fact_dim(spark, data_dir, warehouse)
    return reports.state_occupation_rollup(fact, dim)


def top_plans_by_volume(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.top_plans_by_volume(_open(spark, data_dir, warehouse).fact_measures(LAST_RUN))


def top_users_by_volume_per_state(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    _, fact, dim = _fact_dim(spark, data_dir, warehouse)
    return reports.top_users_by_volume_per_state(fact, dim)


def user_cohorts(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.user_cohorts(_open(spark, data_dir, warehouse).fact(LAST_RUN))


def user_engagement(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    wh = _open(spark, data_dir, warehouse)
    return reports.user_engagement(wh.dim_users(LAST_RUN), wh.stg_savings_plan(LAST_RUN), wh.fact(LAST_RUN))


def user_transaction_sessions(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.user_transaction_sessions(_open(spark, data_dir, warehouse).fact(LAST_RUN))


def heavy_hitter_plans(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    return reports.heavy_hitter_plans(_open(spark, data_dir, warehouse).fact_measures(LAST_RUN))


def monthly_plan_statements(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Account statements per plan, currency and month, with the closing balance in naira."""
    return accounts.monthly_plan_statements(_open(spark, data_dir, warehouse).fact_measures(LAST_RUN))


def monthly_holdings_by_region(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Naira held per region at each month's end, by the owners and their homes at that time."""
    wh = _open(spark, data_dir, warehouse)
    statements = accounts.monthly_plan_statements(wh.fact_measures(LAST_RUN))
    return accounts.monthly_holdings_by_region(statements, wh.plan_history, user_history.user_history_scd2(wh.winners()))


def plan_missed_contributions(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Due, paid and lately missed periods of each live plan against its schedule."""
    wh = _open(spark, data_dir, warehouse)
    return accounts.plan_missed_contributions(wh.stg_savings_plan(LAST_RUN), wh.fact_measures(LAST_RUN))


# --- streaming -------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None):
    wh = _open(spark, data_dir, warehouse)
    return wh, wh.warehouse("streams"), f"{wh.root}/_stream_progress"


def stream_upsert_transactions(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Transaction row-image files merged by key into the raw table as a resumable stream."""
    from .. import schemas
    from ..streaming.upserts import stream_upsert

    _, wh, progress = _stream_dirs(spark, data_dir, warehouse)
    return stream_upsert(wh, data_dir, schemas.TXN_HISTORY, "txn_id", "raw_savingstransaction", f"{progress}/txn", "txn_history.parquet")


def stream_upsert_plans(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Plan row-image files merged by key into the raw table as a resumable stream."""
    from .. import schemas
    from ..streaming.upserts import stream_upsert

    _, wh, progress = _stream_dirs(spark, data_dir, warehouse)
    return stream_upsert(wh, data_dir, schemas.PLAN_HISTORY, "plan_id", "raw_savings_plan", f"{progress}/plan", "plan_history.parquet")


def stream_fact_savings_transactions(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """The transaction fact from streams of all three sources; transactions come first, so that their
    plans and users arrive late and mend them."""
    from ..streaming.facts import stream_transaction_fact

    _, wh, progress = _stream_dirs(spark, data_dir, warehouse)
    sources = {"transactions": "txn_history", "plans": "plan_history", "users": "user_docs"}
    return stream_transaction_fact(wh, {name: (data_dir, f"{table}.parquet") for name, table in sources.items()}, f"{progress}/fact")


def stream_hourly_volume(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Hourly transaction volume per currency over current images, kept exact per batch."""
    from ..streaming.monitors import stream_hourly_volume as run

    _, wh, progress = _stream_dirs(spark, data_dir, warehouse)
    return run(wh, data_dir, f"{progress}/hourly", "txn_history.parquet")


def stream_data_freshness(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Images received, distinct keys and newest commit per relational source, as a stream."""
    from ..streaming.monitors import stream_source_freshness

    _, wh, progress = _stream_dirs(spark, data_dir, warehouse)
    sources = {
        "plan_history": (data_dir, "plan_id", "plan_history.parquet"),
        "txn_history": (data_dir, "txn_id", "txn_history.parquet"),
    }
    return stream_source_freshness(wh, sources, progress)


def stream_user_document_sync(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """User-document exports synced into the raw user table as they arrive."""
    from ..streaming.documents import stream_user_document_sync as run

    base, wh, progress = _stream_dirs(spark, data_dir, warehouse)
    return run(wh, data_dir, f"{progress}/documents", base.cdc_metadata, "user_docs.parquet")


def stream_windowed_volume_with_watermark(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Hourly volume per currency with a one-day event-time watermark (late rows dropped)."""
    from ..streaming.monitors import windowed_volume_with_watermark

    _, wh, progress = _stream_dirs(spark, data_dir, warehouse)
    return windowed_volume_with_watermark(spark, data_dir, f"{wh.root}/windowed_volume", f"{progress}/windowed", "txn_history.parquet")


# --- end-to-end ------------------------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """The scheduled refresh at every run (incremental models), with the data-test report per run."""
    from .refresh import refresh_warehouse as run

    wh = _open(spark, data_dir, warehouse)
    target = wh.warehouse("refresh")
    return run(target, wh.user_docs, wh.plan_history, wh.txn_history, list(SYNC_RUNS), wh.cdc_metadata)


def missed_plan_changes(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Source plans the timestamp watermark missed (absent or stale in the synced raw plan table)."""
    wh = _open(spark, data_dir, warehouse)
    raw = wh.table_sync().table(PLANS.raw_table, PLANS.schema)
    source = wh.plan_source(LAST_RUN)
    return missed_changes(raw, source, "plan_id", [c for c in source.columns])


def sync_run_changes(spark: SparkSession, data_dir: str, warehouse: SavingsWarehouse | None = None) -> DataFrame:
    """Per scheduled timestamp-sync run and source: rows extracted, inserted, updated, soft-deleted."""
    from .table_sync import run_changes

    wh = _open(spark, data_dir, warehouse)
    marks = cdc.read_watermarks(wh.cdc_metadata)
    plans = run_changes(wh.plan_history, PLANS, list(SYNC_RUNS), marks.get(PLANS.source_name))
    txns = run_changes(wh.txn_history, TRANSACTIONS, list(SYNC_RUNS), marks.get(TRANSACTIONS.source_name))
    return plans.unionByName(txns)
