"""User history across exports: field-level changes, a true type-2 history and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.documents import LANDED_USER_FIELDS

FIELDS = list(LANDED_USER_FIELDS.values())


def _differs(a: str, b: str):
    return ~F.col(a).eqNullSafe(F.col(b))


def user_field_changes(winners: DataFrame) -> DataFrame:
    """Per user and pair of consecutive exports containing it, each landed field that changed.

    Each user has at most one row per export, so the window per user stays small.
    """
    by_user = Window.partitionBy("uid").orderBy("snapshot_at")
    prev = winners.select(
        "uid", "snapshot_at", *FIELDS, *[F.lag(f).over(by_user).alias(f"_old_{f}") for f in FIELDS],
        F.lag("snapshot_at").over(by_user).alias("_prev_at"),
    ).where(F.col("_prev_at").isNotNull())
    changes = F.explode(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_old_{f}").alias("old_value"), F.col(f).alias("new_value"), _differs(f, f"_old_{f}").alias("_changed")) for f in FIELDS])
    )
    return prev.select("uid", "snapshot_at", changes.alias("c")).where("c._changed").select(
        "uid", "snapshot_at", "c.field", "c.old_value", "c.new_value"
    )


def user_history_scd2(winners: DataFrame) -> DataFrame:
    """One version per change of the landed fields, with validity ranges.

    A user's first export starts a version, and so does every export whose landed fields
    differ (NULL-safely) from the export before it that carried the user; absence changes
    nothing.
    """
    by_user = Window.partitionBy("uid").orderBy("snapshot_at")
    changed = None
    for f in FIELDS:
        d = ~F.col(f).eqNullSafe(F.lag(f).over(by_user))
        changed = d if changed is None else changed | d
    first = F.lag("snapshot_at").over(by_user).isNull()
    starts = winners.select("uid", "snapshot_at", *FIELDS, (first | changed).alias("_start")).where("_start")
    valid_to = F.lead("snapshot_at").over(by_user)
    return starts.select(
        "uid",
        F.col("snapshot_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *FIELDS,
    )


def fact_with_historical_user(stg_txns: DataFrame, history: DataFrame) -> DataFrame:
    """Each live transaction with its owner's profile version valid at the transaction time.

    An as-of join expressed as an equi-join on the user plus a validity-range condition: a
    version covers [valid_from, valid_to), and a user's earliest version also covers all
    earlier times, so exactly one version matches each transaction of a known user.
    """
    live = stg_txns.where(~F.col("is_deleted")).select("txn_id", F.col("user_id").alias("uid"), "txn_timestamp")
    first_from = F.min("valid_from").over(Window.partitionBy("uid"))
    versions = history.select(
        F.col("uid").alias("_vuid"), "valid_from", "valid_to", (F.col("valid_from") == first_from).alias("_earliest"),
        "occupation", "state",
    )
    ts = live["txn_timestamp"]
    cond = (
        (live["uid"] == versions["_vuid"])
        & (versions["_earliest"] | (versions["valid_from"] <= ts))
        & (versions["valid_to"].isNull() | (ts < versions["valid_to"]) | (ts.isNull() & versions["_earliest"]))
    )
    joined = live.join(versions, cond, "left")
    return joined.select("txn_id", "uid", F.col("valid_from").alias("version_from"), "occupation", "state")
