"""The transaction fact kept right from run to run, with a feed of the rows that changed.

A run looks only at transactions that something has touched since the last one: their own images,
a new owner of their plan, or a new key of its owner. It builds these rows anew, compares them with
the stored ones, and writes the difference both into the fact and as the run's feed. Late rows and
corrections are thus never missed, as they are by a high-water mark of event or update times.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import wall_clock
from ..operators.relational import union_all
from ..sources.warehouse import Warehouse
from . import models

FACT = schemas.FACT_SAVINGS_TRANSACTIONS
VALUES = schemas.columns(FACT)[1:]


def touched_transactions(plan_history: DataFrame, txn_history: DataFrame, keys: tuple[DataFrame, DataFrame], since: datetime, run_ts: datetime) -> DataFrame:
    """txn_id of all transactions whose fact row can differ between two runs.

    ``keys`` are the users' (user_id, user_key) at the two runs.
    """
    lately = (F.col("committed_at") > wall_clock(since)) & (F.col("committed_at") <= wall_clock(run_ts))
    changed = plan_history.join(plan_history.where(lately).select("plan_id").distinct(), "plan_id", "left_semi")
    owners = [models.raw_at(changed, "plan_id", t).select("plan_id", "customer_uid") for t in (since, run_ts)]
    moved = owners[0].exceptAll(owners[1]).union(owners[1].exceptAll(owners[0])).select("plan_id")
    rekeyed = keys[1].join(keys[0], ["user_id", "user_key"], "left_anti").select(F.col("user_id").alias("customer_uid"))
    theirs = plan_history.where(F.col("committed_at") <= wall_clock(run_ts)).join(rekeyed, "customer_uid", "left_semi").select("plan_id")
    plans = moved.union(theirs).distinct()
    known = txn_history.where(F.col("committed_at") <= wall_clock(run_ts))
    return txn_history.where(lately).select("txn_id").union(known.join(plans, "plan_id", "left_semi").select("txn_id")).distinct()


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(txn_id, change, values): rows added, removed or altered; a removed row has the values it had."""
    old = before.select("txn_id", *[F.col(c).alias(f"_old_{c}") for c in VALUES], F.lit(True).alias("_was"))
    joined = old.join(after.withColumn("_is", F.lit(True)), "txn_id", "full_outer")
    differs = reduce(Column.__or__, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in VALUES])
    change = F.when(F.col("_was").isNull(), "insert").when(F.col("_is").isNull(), "delete").when(differs, "update")
    values = [F.when(F.col("_is").isNull(), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) for c in VALUES]
    return joined.select("txn_id", change.alias("change"), *values).where("change is not null")


def apply_changes(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact after the changes of one run."""
    kept = fact.join(changes.select("txn_id"), "txn_id", "left_anti")
    return kept.unionByName(changes.where("change <> 'delete'").select(*fact.columns))


def feed_name(run_ts: datetime) -> str:
    return f"fact_changes_{run_ts:%Y%m%d%H%M%S}"


def refresh_fact(warehouse: Warehouse, plan_history: DataFrame, txn_history: DataFrame, user_keys: Callable[[datetime], DataFrame], runs) -> DataFrame:
    """Bring the fact in line with the sources at each run not done before; returns the feed of all runs.

    ``user_keys`` gives the user dimension as of a run. Fact and feed of a run become current together.
    """
    since = None
    for run_ts in runs:
        if not warehouse.has(feed_name(run_ts)):
            fact, txns = warehouse.table("fact", FACT), txn_history
            if since is not None:
                keys = tuple(user_keys(t).select("user_id", "user_key") for t in (since, run_ts))
                path = warehouse.stage("touched_transactions", touched_transactions(plan_history, txn_history, keys, since, run_ts))
                touched = warehouse.spark.read.parquet(path)
                fact, txns = fact.join(touched, "txn_id", "left_semi"), txns.join(touched, "txn_id", "left_semi")
            staged = models.stg_savings_transactions(models.raw_at(txns, "txn_id", run_ts), models.raw_at(plan_history, "plan_id", run_ts))
            feed = warehouse.stage(feed_name(run_ts), row_changes(fact, models.fact_savings_transactions(staged, user_keys(run_ts))))
            version = warehouse.stage_merge("fact", FACT, "txn_id", warehouse.spark.read.parquet(feed), apply_changes)
            warehouse.commit({"fact": version, feed_name(run_ts): feed}, run_ts)
        since = run_ts
    feeds = [warehouse.table(feed_name(t)).select(wall_clock(t).alias("run_ts"), "txn_id", "change", *VALUES) for t in runs]
    return union_all(*feeds)
