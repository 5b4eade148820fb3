"""Incremental models: replace rows by key for input stamped after the target's high-water mark.

The high-water mark is read (one scalar) before anything is written and becomes a literal in
the filter, so the scan of the new input can use it. A full refresh rebuilds from scratch.
Incremental and full results are not equal in general: late rows, ties, missed deletes and
owner changes are what the reconciliation reports list.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from ..operators.cdc import high_water_mark
from ..operators.merge import replace_by_key
from ..sources.warehouse import Warehouse


def changed_since_target(df: DataFrame, mark: datetime) -> DataFrame:
    """Rows whose ``updated_at`` or ``deleted_at`` is after the mark (strict)."""
    ts = wall_clock(mark)
    return df.where((F.col("updated_at") > ts) | (F.col("deleted_at") > ts))


def newer_than_target(df: DataFrame, mark: datetime, ts_col: str = "txn_timestamp") -> DataFrame:
    """Rows whose event time is after the mark (strict; ties are missed)."""
    return df.where(F.col(ts_col) > wall_clock(mark))


def materialize_incremental(
    warehouse: Warehouse,
    name: str,
    model: DataFrame,
    key: str,
    mark_col: str,
    select_new,
    full_refresh: bool = False,
    committed_at: datetime | None = None,
) -> DataFrame:
    """Build ``name`` in full on the first run (or a full refresh); later runs read the target's
    high-water mark of ``mark_col``, keep ``select_new(model, mark)`` and replace by ``key``."""
    if full_refresh or not warehouse.has(name):
        return warehouse.replace(name, model, committed_at)
    target = warehouse.table(name)
    mark = high_water_mark(target, mark_col)
    fresh = select_new(model, mark).persist()
    try:
        version = warehouse.stage_merge(name, target.schema, key, fresh, lambda stored, rows: replace_by_key(stored, rows, key))
    finally:
        fresh.unpersist()
    warehouse.commit({name: version}, committed_at)
    return warehouse.table(name, target.schema)


def reconcile(incremental: DataFrame, full: DataFrame, key: str) -> DataFrame:
    """Every key not identical in both: 'missing' (only in full), 'extra' (only in
    incremental) or 'different' (a column differs NULL-safely)."""
    cols = [c for c in full.columns if c != key]
    inc = incremental.select(key, *[F.col(c).alias(f"_i_{c}") for c in cols], F.lit(True).alias("_in_i"))
    ful = full.select(key, *[F.col(c).alias(f"_f_{c}") for c in cols], F.lit(True).alias("_in_f"))
    joined = inc.join(ful, key, "full_outer")
    differs = None
    for c in cols:
        d = ~F.col(f"_i_{c}").eqNullSafe(F.col(f"_f_{c}"))
        differs = d if differs is None else differs | d
    status = (
        F.when(F.col("_in_i").isNull(), F.lit("missing"))
        .when(F.col("_in_f").isNull(), F.lit("extra"))
        .when(differs, F.lit("different"))
    )
    return joined.select(key, status.alias("status")).where(F.col("status").isNotNull())


def stale_owners(stg_txns: DataFrame, plan_source: DataFrame) -> DataFrame:
    """Staged transactions whose owner differs (NULL-safely) from their plan's current owner."""
    plans = plan_source.select("plan_id", F.col("customer_uid").alias("current_owner"))
    joined = stg_txns.select("txn_id", "plan_id", F.col("user_id").alias("staged_user_id")).join(plans, "plan_id")
    return joined.where(~F.col("staged_user_id").eqNullSafe(F.col("current_owner"))).select(
        "txn_id", "plan_id", "staged_user_id", "current_owner"
    )


def orphaned_user_keys(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL user key is missing from the user dimension."""
    from ..functions.keys import key_prefix

    keys = dim.select("user_key").where(F.col("user_key").isNotNull()).distinct()
    orphans = fact.where(F.col("user_key").isNotNull()).join(keys, "user_key", "left_anti")
    return orphans.select("txn_id", "user_key", key_prefix("user_key").alias("user_id"))
