"""Monthly quality of the sources: how many rows fail each rule that the syncs and models rely on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from .audits import transaction_rules, with_known_plan
from .user_documents import parse_lines, rejection_reason

PLAN_TYPES = ("fixed_savings", "target_savings", "flexible_savings", "naira_savings", "dollar_savings")
PLAN_FREQUENCIES = ("daily", "weekly", "monthly")
PLAN_STATUSES = ("active", "paused", "completed", "cancelled")


def document_rules() -> dict[str, Column]:
    """The reasons for which the user sync skips a line, over parsed lines."""
    return {reason: rejection_reason() == reason for reason in ("not_json", "no_key")}


def plan_rules() -> dict[str, Column]:
    """Rules of plan images; ``_owner`` says whether the owner is a synced user. NULL texts fail."""
    return {
        "amount_null": F.col("amount").isNull(),
        "product_type_invalid": ~F.coalesce(F.col("product_type").isin(*PLAN_TYPES), F.lit(False)),
        "frequency_invalid": ~F.coalesce(F.col("frequency").isin(*PLAN_FREQUENCIES), F.lit(False)),
        "status_invalid": ~F.coalesce(F.col("status").isin(*PLAN_STATUSES), F.lit(False)),
        "owner_unknown": F.col("_owner").isNull(),
        "period_invalid": F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(True)),
        "stamp_null": F.col("updated_at").isNull() & F.col("deleted_at").isNull(),
    }


def monthly_failures(rows: DataFrame, table_name: str, stamp: str, rules: dict[str, Column]) -> DataFrame:
    """Rows checked and failed per month and rule, all rules counted in one aggregation."""
    counts = rows.groupBy(month_start(stamp).alias("month")).agg(F.count(F.lit(1)).alias("checked"), *[F.count_if(fails).alias(rule) for rule, fails in rules.items()])
    per_rule = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("failed")) for rule in rules]))
    return counts.select("month", "checked", per_rule.alias("r")).select(F.lit(table_name).alias("table_name"), "month", "r.rule", "checked", "r.failed")


def source_quality_monthly(user_docs: DataFrame, plan_history: DataFrame, txn_history: DataFrame, users: DataFrame) -> DataFrame:
    """Different rows of each source checked and failed per month and rule.

    ``users`` is the synced user table. Only keys are joined to the histories, and counts are
    reduced per task before they are shuffled, however many rows a plan or an owner has.
    """
    owners = users.select(F.col("uid").alias("customer_uid")).distinct().withColumn("_owner", F.lit(True))
    return reduce(
        DataFrame.unionByName,
        [
            monthly_failures(parse_lines(user_docs.distinct()), "user_docs", "snapshot_at", document_rules()),
            monthly_failures(plan_history.distinct().join(owners, "customer_uid", "left"), "plan_history", "committed_at", plan_rules()),
            monthly_failures(with_known_plan(txn_history.distinct(), plan_history), "txn_history", "committed_at", transaction_rules()),
        ],
    )
