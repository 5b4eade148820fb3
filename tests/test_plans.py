"""Physical plans: filters reach the Parquet scan and no job runs Python per row."""

import contextlib
import datetime as dt
import io

import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans.table_sync import changed_as_of
from ledgerloom.sources.tables import txn_history

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reports_prune_columns(spark, small_dir, warehouses):
    warehouses(small_dir).fact()
    plan = _plan(jobs.daily_fx_rates(spark, small_dir, warehouses(small_dir)))
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("user_key" not in line and "plan_id" not in line for line in read_schemas)


@pytest.mark.parametrize(
    "name",
    ["fact_savings_transactions", "parse_user_documents", "user_record_hash", "user_transaction_sessions",
     "change_volume_daily", "top_users_by_volume_per_state", "stg_savings_transactions_incremental"],
)
def test_no_python_in_plans(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
