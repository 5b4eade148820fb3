"""Reports on the star schema: volumes, users, plans, cohorts, sessions and sketches.

Naira amounts are ``amount * rate`` in exact decimals. Wherever a report joins the fact to
the user dimension it first aggregates the fact per user key, so a user with a large share of
all transactions becomes a handful of rows before the join shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import month_start
from ..functions.money import AMOUNT_SUM, NGN_SUM, ngn, side_ngn, sum_ngn
from ..operators.ordering import session_starts, top_n_per_group

SESSION_GAP_MINUTES = 30

# Size of the distinct-count sketches (log2 of their slots): estimates land within about 1%.
SKETCH_BITS = 14
# Rank accuracy of the percentile sketch (position error at most n / accuracy).
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group_cols: list, col: str, name: str) -> DataFrame:
    """Distinct non-NULL ``col`` per group, estimated by one HyperLogLog sketch for each."""
    return df.groupBy(*group_cols).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, F.lit(SKETCH_BITS))).alias(name))


def _per_user(fact: DataFrame, *group_cols) -> DataFrame:
    """Fact rows pre-aggregated per user key (and ``group_cols``): rows and naira sum."""
    return fact.groupBy("user_key", *group_cols).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(ngn()).alias("ngn_sum")
    )


def _with_user(per_user: DataFrame, dim: DataFrame, cols: list[str]) -> DataFrame:
    users = dim.select("user_key", *cols)
    return per_user.join(users, "user_key", "left")


def active_users_daily(fact: DataFrame) -> DataFrame:
    """Distinct users with at least one live transaction per day."""
    return fact.groupBy("transaction_date").agg(F.count_distinct("user_key").alias("active_users"))


def approx_active_users_daily(fact: DataFrame) -> DataFrame:
    """Distinct users per day estimated with a HyperLogLog++ sketch."""
    return approx_distinct(fact, ["transaction_date"], "user_key", "active_users")


def approx_distinct_users_by_state(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct transacting users per region (HyperLogLog++), unmatched users under NULL."""
    users = fact.select("user_key").distinct()
    with_state = _with_user(users, dim, ["state_code"])
    return approx_distinct(with_state, ["state_code"], "user_key", "users")


def amount_percentiles_by_currency(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per currency."""
    pct = F.percentile_approx("amount", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = fact.where(F.col("amount").isNotNull()).groupBy("currency").agg(pct.alias("p"))
    return agg.select("currency", *[F.col("p")[i].cast("decimal(15,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def currency_mix_monthly(fact: DataFrame) -> DataFrame:
    """Share of transactions per currency in each month (shares of a month sum to 1)."""
    counts = fact.groupBy(month_start("transaction_date").alias("month"), "currency").agg(F.count(F.lit(1)).alias("txn_count"))
    month_total = F.sum("txn_count").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("txn_count").cast("double") / month_total.cast("double"))


def daily_fx_rates(fact: DataFrame) -> DataFrame:
    """Lowest, highest and mean naira rate per currency and day."""
    return (
        fact.where(F.col("rate").isNotNull())
        .groupBy("transaction_date", "currency")
        .agg(
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.avg("rate").cast("double").alias("avg_rate"),
            F.count(F.lit(1)).alias("txn_count"),
        )
    )


def daily_transaction_volume(fact: DataFrame) -> DataFrame:
    """Daily counts and amounts per currency and side, in original currency and in naira."""
    return fact.groupBy("transaction_date", "currency", "side").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(AMOUNT_SUM).alias("total_amount"),
        sum_ngn(ngn()).alias("total_ngn"),
    )


def monthly_volume_by_state(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly naira volume and counts per user region."""
    per_user = _per_user(fact, month_start("transaction_date").alias("month"))
    with_state = _with_user(per_user, dim, ["state_code"])
    return with_state.groupBy("month", "state_code").agg(
        F.sum("txn_count").cast("bigint").alias("txn_count"), sum_ngn(F.col("ngn_sum")).alias("total_ngn")
    )


def occupation_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Users, live transactions and naira volume per occupation of the user dimension."""
    per_user = _per_user(fact)
    joined = dim.select("user_key", "occupation").join(per_user, "user_key", "left")
    return joined.groupBy("occupation").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        sum_ngn(F.col("ngn_sum")).alias("total_ngn"),
    )


def _plan_sides(fact: DataFrame) -> DataFrame:
    value = ngn()
    return fact.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(side_ngn("buy", value)).alias("buy_sum"),
        F.sum(side_ngn("sell", value)).alias("sell_sum"),
    )


def plan_activity(stg_plan: DataFrame, fact: DataFrame) -> DataFrame:
    """Per live plan: transactions and naira bought, sold and net (0 when none)."""
    joined = stg_plan.select("plan_id").join(_plan_sides(fact), "plan_id", "left")
    buy = F.coalesce(F.col("buy_sum"), F.lit(0)).cast(NGN_SUM)
    sell = F.coalesce(F.col("sell_sum"), F.lit(0)).cast(NGN_SUM)
    return joined.select(
        "plan_id",
        F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        buy.alias("buy_ngn"),
        sell.alias("sell_ngn"),
        (buy - sell).cast(NGN_SUM).alias("net_ngn"),
    )


def plan_goal_progress(stg_plan: DataFrame, fact: DataFrame) -> DataFrame:
    """Net naira paid into each live plan against its target amount."""
    joined = stg_plan.select("plan_id", "user_id", "target_amount").join(_plan_sides(fact), "plan_id", "left")
    net = (F.coalesce(F.col("buy_sum"), F.lit(0)) - F.coalesce(F.col("sell_sum"), F.lit(0))).cast(NGN_SUM)
    target = F.col("target_amount")
    progress = F.when(target.isNull() | (target == 0), F.lit(None).cast("double")).otherwise(
        net.cast("double") / target.cast("double")
    )
    return joined.select("plan_id", "user_id", "target_amount", net.alias("net_ngn"), progress.alias("progress")).withColumn(
        "reached", F.col("progress") >= 1
    )


def plan_running_net(fact: DataFrame) -> DataFrame:
    """Running naira net balance (buys minus sells) of each plan by day."""
    value = ngn()
    signed = F.when(F.col("side") == "buy", value).otherwise(-value)
    counted = fact.where(F.col("side").isin("buy", "sell") & value.isNotNull())
    daily = counted.groupBy("plan_id", "transaction_date").agg(F.sum(signed).cast(NGN_SUM).alias("day_net"))
    # Rows without a date are not "up to" any date: they run as their own sequence.
    running = (
        Window.partitionBy("plan_id", F.col("transaction_date").isNull())
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily.withColumn("cumulative_net", F.sum("day_net").over(running).cast(NGN_SUM))


def rolling_7day_volume_by_state(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Naira volume per region per day and over the seven days ending that day."""
    per_user = _per_user(fact, "transaction_date")
    with_state = _with_user(per_user, dim, ["state_code"])
    daily = with_state.groupBy("state_code", "transaction_date").agg(F.sum("ngn_sum").alias("day_sum"))
    days = F.unix_date("transaction_date")
    week = Window.partitionBy("state_code").orderBy(days).rangeBetween(-6, 0)
    return daily.select(
        "state_code",
        "transaction_date",
        F.col("day_sum").cast(NGN_SUM).alias("day_ngn"),
        F.sum("day_sum").over(week).cast(NGN_SUM).alias("ngn_7d"),
    )


def state_occupation_rollup(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Naira volume by region and occupation, with region subtotals and a grand total."""
    with_user = _with_user(_per_user(fact), dim, ["state_code", "occupation"])
    rolled = with_user.rollup("state_code", "occupation").agg(
        F.sum("txn_count").cast("bigint").alias("txn_count"),
        sum_ngn(F.col("ngn_sum")).alias("total_ngn"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "state_occupation").when(F.col("_gid") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state_code", "occupation", "txn_count", "total_ngn")


def top_plans_by_volume(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` plans with the largest naira volume, ties by plan id."""
    per_plan = fact.groupBy("plan_id").agg(F.count(F.lit(1)).alias("txn_count"), sum_ngn(ngn()).alias("total_ngn"))
    top = per_plan.where(F.col("total_ngn").isNotNull()).orderBy(F.col("total_ngn").desc(), F.col("plan_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total_ngn").desc(), F.col("plan_id").asc())).cast("int"))
    return ranked.select("rank", "plan_id", "txn_count", "total_ngn")


def top_users_by_volume_per_state(fact: DataFrame, dim: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` users with the largest naira volume in each region, ties by user id."""
    per_user = _per_user(fact)
    joined = dim.select("user_key", "user_id", "state_code").join(per_user, "user_key")
    totals = joined.where(F.col("state_code").isNotNull() & F.col("ngn_sum").isNotNull()).groupBy("state_code", "user_id").agg(
        sum_ngn(F.col("ngn_sum")).alias("total_ngn")
    )
    top = top_n_per_group(totals, ["state_code"], [F.col("total_ngn").desc(), F.col("user_id").asc()], n, spread_col="user_id")
    return top.select("state_code", "rank", "user_id", "total_ngn")


def user_cohorts(fact: DataFrame) -> DataFrame:
    """Users by month of first live transaction, counted active in each later month."""
    active = fact.where(F.col("user_key").isNotNull()).select("user_key", month_start("transaction_date").alias("month")).distinct()
    cohorts = active.groupBy("user_key").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "user_key")
    return joined.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )


def user_engagement(dim: DataFrame, stg_plan: DataFrame, fact: DataFrame) -> DataFrame:
    """Per user: plans held, live transactions, first and last transaction dates, naira volume."""
    plans = stg_plan.groupBy("user_id").agg(F.count(F.lit(1)).alias("plans"))
    txns = fact.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.min("transaction_date").alias("first_txn_date"),
        F.max("transaction_date").alias("last_txn_date"),
        sum_ngn(ngn()).alias("total_ngn"),
    )
    joined = dim.select("user_key", "user_id").join(plans, "user_id", "left").join(txns, "user_key", "left")
    return joined.select(
        "user_id",
        F.coalesce("plans", F.lit(0)).cast("bigint").alias("plans"),
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        "first_txn_date",
        "last_txn_date",
        "total_ngn",
    )


def user_transaction_sessions(fact: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Activity sessions per user: a gap of more than ``gap_minutes`` starts a new session.

    Session starts come from the skew-safe ordered operators (a user with a large share of all
    transactions is spread over many tasks); the sessions are then a partial aggregation.
    """
    rows = fact.where(F.col("user_key").isNotNull() & F.col("txn_timestamp").isNotNull()).select("user_key", "txn_timestamp")
    marked = session_starts(rows, ["user_key"], "txn_timestamp", gap_minutes * 60 * 1_000_000)
    return marked.groupBy("user_key", "session_start").agg(
        F.max("txn_timestamp").alias("session_end"), F.count(F.lit(1)).alias("txn_count")
    ).select("user_key", "session_start", "session_end", "txn_count")


def heavy_hitter_plans(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Plans holding at least ``share`` of the live transactions, with their counts.

    Counts are exact (a partial aggregation per plan); only the total reaches the driver.
    """
    total = fact.count()
    per_plan = fact.where("plan_id is not null").groupBy("plan_id").agg(F.count(F.lit(1)).alias("est_count"))
    return per_plan.where(F.col("est_count") >= F.lit(share * total))
