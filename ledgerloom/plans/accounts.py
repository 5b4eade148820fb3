"""Customer-facing reports on savings plans: monthly statements and missed contributions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, wall_clock
from ..functions.text import clean_text

LAST_DAY = date(2025, 12, 31)


def _until_next(months: DataFrame, keys: list[str], last_month: Column) -> DataFrame:
    """Repeat each row for the months up to the key's next row, and the last one up to ``last_month``.

    The row's own month is marked ``own``. There is a row per key and month at most, so the
    window holds a few rows however busy a key is.
    """
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    end = F.coalesce(F.add_months(following, -1), last_month)
    spread = months.withColumn("_every", F.sequence("month", end, F.expr("interval 1 month")))
    return spread.withColumn("_from", F.col("month")).withColumn("month", F.explode("_every")).withColumn("own", F.col("month") == F.col("_from")).drop("_every", "_from")


def month_end_rates(fact: DataFrame, last_day: date = LAST_DAY) -> DataFrame:
    """Per currency and month: the mean rate of the latest day with rates, up to the month's end."""
    last = F.lit(str(last_day)).cast("date")
    rated = fact.where(F.col("rate").isNotNull() & F.col("currency").isNotNull() & (F.col("transaction_date") <= last))
    daily = rated.groupBy("currency", "transaction_date").agg((F.sum("rate").cast("double") / F.count("rate")).alias("rate"))
    latest = daily.groupBy("currency", month_start("transaction_date").alias("month")).agg(F.max_by("rate", "transaction_date").alias("rate"))
    return _until_next(latest, ["currency"], F.trunc(last, "month")).select("currency", "month", "rate")


def monthly_plan_statements(fact: DataFrame, last_day: date = LAST_DAY) -> DataFrame:
    """Opening balance, payments in and out and closing balance per plan, currency and month.

    An account's months run without gaps from its first payment to the month of ``last_day``.
    Payments are summed per month before balances are carried forward.
    """
    last = F.lit(str(last_day)).cast("date")
    counted = fact.where(F.col("amount").isNotNull() & F.col("side").isin("buy", "sell") & (F.col("transaction_date") <= last))
    side = lambda name: F.coalesce(F.sum(F.when(F.col("side") == name, F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
    moved = counted.groupBy("plan_id", "currency", month_start("transaction_date").alias("month")).agg(side("buy").alias("paid_in"), side("sell").alias("paid_out"))
    account = Window.partitionBy("plan_id", "currency").orderBy("month")
    balances = moved.withColumn("closing", F.sum(F.col("paid_in") - F.col("paid_out")).over(account).cast("decimal(38,2)"))
    months = _until_next(balances, ["plan_id", "currency"], F.trunc(last, "month"))
    paid_in, paid_out = (F.when(F.col("own"), F.col(c)).otherwise(F.lit(0)).cast("decimal(38,2)") for c in ("paid_in", "paid_out"))
    lines = months.withColumn("paid_in", paid_in).withColumn("paid_out", paid_out)
    return lines.join(month_end_rates(fact, last_day), ["currency", "month"], "left").select(
        "plan_id",
        "currency",
        "month",
        (F.col("closing") - F.col("paid_in") + F.col("paid_out")).cast("decimal(38,2)").alias("opening"),
        "paid_in",
        "paid_out",
        "closing",
        (F.col("closing").cast("double") * F.col("rate")).alias("closing_ngn"),
    )


def owners_by_month(plan_history: DataFrame) -> DataFrame:
    """Per plan, the owner at the close of each month with a change, until the month ``_until`` (exclusive).

    A month closes when the next one begins. The first row of a plan also holds for all months
    before it, with the plan's very first owner. Images are reduced to one row per plan and month
    before they are ordered.
    """
    month = month_start(F.col("committed_at") - F.expr("interval 1 microsecond"))
    image = F.struct("committed_at", "customer_uid")
    monthly = plan_history.groupBy("plan_id", month.alias("_from")).agg(F.min(image).alias("_first"), F.max(image).alias("_last"))
    by_month = Window.partitionBy("plan_id").orderBy("_from")
    ranges = monthly.select("plan_id", "_from", F.lead("_from").over(by_month).alias("_until"), F.lag("_from").over(by_month).isNull().alias("_earliest"), "_first", "_last")
    later = ranges.select("plan_id", "_from", "_until", F.col("_last.customer_uid").alias("owner"))
    before = ranges.where("_earliest").select("plan_id", F.lit(None).cast("date").alias("_from"), F.col("_from").alias("_until"), F.col("_first.customer_uid").alias("owner"))
    return later.unionByName(before)


def monthly_holdings_by_region(statements: DataFrame, plan_history: DataFrame, user_history: DataFrame) -> DataFrame:
    """Naira held at each month's end per region, by who owned each plan and lived where at the time.

    Later owner changes and moves leave closed months as they were. Accounts are summed per owner
    and month before they meet the owners' versions, so an owner of many plans is one row a month.
    Sums are exact to a millionth of a naira, so a rerun gives the same figures in any order of rows.
    """
    held = statements.select("plan_id", "month", F.col("closing_ngn").cast("decimal(28,6)").alias("closing_ngn")).alias("s")
    owned = held.join(
        owners_by_month(plan_history).alias("o"),
        F.expr("s.plan_id = o.plan_id AND (o._from IS NULL OR o._from <= s.month) AND (o._until IS NULL OR s.month < o._until)"),
        "left",
    )
    totals = owned.groupBy("owner", "month").agg(F.count(F.lit(1)).alias("accounts"), F.sum("closing_ngn").alias("holdings"))
    earliest = F.lag("valid_from").over(Window.partitionBy("uid").orderBy("valid_from")).isNull()
    homes = user_history.select("uid", "valid_from", "valid_to", earliest.alias("earliest"), clean_text("state", "upper").alias("region"))
    closed = totals.withColumn("close", wall_clock(F.add_months("month", 1)))
    placed = closed.join(homes, F.expr("owner = uid AND (earliest OR valid_from <= close) AND (valid_to IS NULL OR close < valid_to)"), "left")
    return placed.groupBy("month", "region").agg(F.sum("accounts").alias("accounts"), F.count("owner").alias("owners"), F.sum("holdings").cast("double").alias("holdings_ngn"))


def periods_begun(start: Column, day: Column, frequency: Column) -> Column:
    """How many whole periods lie between ``start`` and ``day``; negative before the start.

    A month that lacks the start's day counts from its last day. NULL for other frequencies.
    """
    days = F.datediff(day, start)
    months = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    full = months - (F.add_months(start, months) > day).cast("int")
    return F.when(frequency == "daily", days).when(frequency == "weekly", F.floor(days / 7)).when(frequency == "monthly", full).cast("bigint")


def plan_missed_contributions(plans: DataFrame, fact: DataFrame, last_day: date = LAST_DAY) -> DataFrame:
    """Periods due, paid and missed in a row since the last payment, for each staged plan.

    A period is due once it has ended, by the plan's end and ``last_day``. Payments are reduced
    to one row per plan and day before they meet the plans.
    """
    until = F.when(F.col("end_date").isNotNull(), F.least("end_date", F.lit(str(last_day)).cast("date")))
    begun = periods_begun(F.col("start_date"), F.date_add(until, 1), F.col("frequency"))
    scheduled = plans.select("plan_id", "user_id", "start_date", "frequency", F.when(begun < 0, F.lit(0)).otherwise(begun).alias("due_periods"))
    days = fact.where((F.col("side") == "buy") & F.col("transaction_date").isNotNull()).select("plan_id", "transaction_date").distinct()
    period = periods_begun(F.col("start_date"), F.col("transaction_date"), F.col("frequency"))
    paid = scheduled.join(days, "plan_id").withColumn("period", period).where("period >= 0 and period < due_periods")
    totals = paid.groupBy("plan_id").agg(F.count_distinct("period").alias("paid"), F.max("period").alias("last_paid"))
    known = F.col("due_periods").isNotNull()
    return scheduled.join(totals, "plan_id", "left").select(
        "plan_id",
        "user_id",
        "due_periods",
        F.when(known, F.coalesce("paid", F.lit(0))).cast("bigint").alias("paid_periods"),
        (F.col("due_periods") - F.coalesce(F.col("last_paid") + 1, F.lit(0))).cast("bigint").alias("missed_in_a_row"),
    )
