"""The warehouse models: staging views, the star schema and the freshness report.

Each model is a function from DataFrames to a DataFrame; the caller decides whether it is a
view (evaluated on read), a table (replaced each run) or an incremental table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import date_names, date_parts, date_spine, event_date, staleness_seconds, wall_clock
from ..functions.keys import surrogate_key
from ..functions.text import clean_text, first_non_null, title_case
from ..operators.relational import (
    drop_soft_deleted,
    flag_soft_deleted,
    lookup_surrogate_key,
    project_rename,
    require_key,
    union_all,
)
from ..operators.snapshot import previous_value
from .schedule import CALENDAR_END, CALENDAR_START
from .table_sync import source_as_of

OPEN_END = "9999-12-31"


def raw_at(history: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """The raw table a first sync at ``as_of`` lands: the source as of then, every row with an
    update or delete stamp, extracted at ``as_of``."""
    landed = source_as_of(history, key, as_of).where("updated_at is not null or deleted_at is not null")
    return landed.withColumn("extracted_at", wall_clock(as_of))


def stg_users(raw_users: DataFrame) -> DataFrame:
    """Staged users: title-cased names, lower-cased occupation, upper-cased region name
    (``state_code``) and the record time (update time, else extraction time)."""
    return require_key(raw_users, "uid").select(
        F.col("uid").alias("user_id"),
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        clean_text("occupation", "lower").alias("occupation"),
        clean_text("state", "upper").alias("state_code"),
        first_non_null("updated_at", "extracted_at").alias("record_timestamp"),
    )


def dim_users(stg: DataFrame) -> DataFrame:
    """User dimension: surrogate key from user id and record time, validity from the previous
    record time of the user (else its own) to an open end, always current.

    With one staged row per user the previous time is always absent; the window keeps the
    model correct if staging ever carries history.
    """
    prev = previous_value("record_timestamp", "user_id", [F.col("record_timestamp").asc_nulls_last()])
    return stg.select(
        surrogate_key("user_id", "record_timestamp").alias("user_key"),
        "user_id",
        "first_name",
        "last_name",
        "occupation",
        "state_code",
        first_non_null(prev, "record_timestamp").alias("effective_start_date"),
        F.to_date(F.lit(OPEN_END)).alias("effective_end_date"),
        F.lit(True).alias("is_current"),
    )


def stg_savings_plan(raw_plans: DataFrame) -> DataFrame:
    """Staged live plans (a NULL ``deleted_at``, whatever the status), owner and type renamed."""
    columns = ["plan_id", "customer_uid", "product_type", "amount", "start_date", "end_date", "frequency", "status",
               "created_at", "updated_at", "extracted_at"]
    renames = {"customer_uid": "user_id", "product_type": "plan_type", "amount": "target_amount"}
    return project_rename(drop_soft_deleted(raw_plans), columns, renames)


def attach_plan_owner(txns: DataFrame, plans: DataFrame) -> DataFrame:
    """Left join on ``plan_id`` to the raw plans (soft-deleted plans still give their owner)."""
    owners = plans.select("plan_id", F.col("customer_uid").alias("user_id"))
    return txns.join(owners, "plan_id", "left")


def stg_savings_transactions(raw_txns: DataFrame, raw_plans: DataFrame) -> DataFrame:
    """Staged transactions with the plan owner, lower-cased side, upper-cased currency and a
    never-NULL delete flag; deleted transactions stay."""
    return _staged(attach_plan_owner(raw_txns, raw_plans))


def _staged(txns: DataFrame) -> DataFrame:
    return txns.select(
        "txn_id",
        "plan_id",
        "user_id",
        "amount",
        F.lower("side").alias("side"),
        F.upper("currency").alias("currency"),
        "rate",
        "txn_timestamp",
        "updated_at",
        "deleted_at",
        flag_soft_deleted("deleted_at").alias("is_deleted"),
    )


def fact_savings_transactions(stg_txns: DataFrame, dim: DataFrame) -> DataFrame:
    """The transaction fact: live staged transactions with the current user key and the date."""
    live = stg_txns.where(~F.col("is_deleted"))
    joined = lookup_surrogate_key(live, dim, "user_id", "user_key")
    return joined.select(
        "txn_id",
        "user_key",
        "plan_id",
        "amount",
        "currency",
        "side",
        "rate",
        "txn_timestamp",
        event_date("txn_timestamp").alias("transaction_date"),
    )


def fact_measures(raw_txns: DataFrame) -> DataFrame:
    """The transaction fact without its user key, for reports that need neither plans nor users."""
    live = _staged(raw_txns.withColumn("user_id", F.lit(None).cast("string"))).where(~F.col("is_deleted"))
    return live.select("txn_id", "plan_id", "amount", "currency", "side", "rate", "txn_timestamp", event_date("txn_timestamp").alias("transaction_date"))


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar: one row per day with year, month, day, padded weekday name and month name."""
    days = date_spine(spark, start, end)
    return days.select("date_day", *date_parts("date_day"), *date_names("date_day"))


def table_freshness(df: DataFrame, name: str, as_of: datetime) -> DataFrame:
    """Latest extraction time of a table and its age in whole seconds; one row even when empty."""
    latest = df.agg(F.max("extracted_at").alias("last_update"))
    return latest.select(
        F.lit(name).alias("table_name"),
        F.col("last_update").cast(schemas.TS).alias("last_update"),
        staleness_seconds("last_update", as_of).alias("staleness_seconds"),
    )


def data_freshness(tables: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    """One freshness row per raw table, in the given order. No threshold is applied."""
    return union_all(*[table_freshness(df, name, as_of) for name, df in tables.items()])
