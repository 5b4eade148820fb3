"""Audits of the sources: orphans, repeats, profiles, version histories and validation rules."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import hours_between, micros_between, month_start, seconds_between, wall_clock
from ..functions.documents import json_type
from ..functions.money import NGN_SUM, ngn
from ..operators.merge import patch_by_key
from ..operators.ordering import previous_in_order
from ..operators.relational import order_changes, take_matching
from ..operators.snapshot import latest_per_key
from .user_documents import is_usable, parse_lines

LATE_AFTER_MICROS = 3_600_000_000  # a first image more than an hour after the event is late


def orphan_transactions(txn_source: DataFrame, plan_source: DataFrame) -> DataFrame:
    """Transactions whose plan id matches no plan of the source (exact text)."""
    plans = plan_source.select("plan_id").distinct()
    orphans = txn_source.join(plans, "plan_id", "left_anti")
    return orphans.select("txn_id", "plan_id", F.col("deleted_at").isNotNull().alias("is_deleted"))


def orphan_plans(plan_source: DataFrame, parsed_docs: DataFrame) -> DataFrame:
    """Plans whose owner is the ``Uid`` of no usable document in any export."""
    owners = parsed_docs.where(is_usable()).select(F.col("uid").alias("customer_uid")).distinct()
    orphans = plan_source.where(F.col("customer_uid").isNotNull()).join(owners, "customer_uid", "left_anti")
    return orphans.select("plan_id", "customer_uid", F.col("deleted_at").isNotNull().alias("is_deleted"))


def plain_key(key: Column | str) -> Column:
    """A user key without stray spaces; bare digits become ``user_`` and at least six digits."""
    rest = F.regexp_replace(key, r"\A +| +\z", "")
    digits = F.regexp_replace(rest, r"\A0+", "")
    padded = F.when(F.length(digits) < 6, F.lpad(digits, 6, "0")).otherwise(digits)
    return F.when(rest.rlike(r"\A[0-9]+\z"), F.concat(F.lit("user_"), padded)).otherwise(rest)


def recover_plan_owners(orphans: DataFrame, users: DataFrame) -> DataFrame:
    """Per orphan plan, how many users have the plain form of its owner's key, and which if just one."""
    forms = users.groupBy(plain_key("uid").alias("_form")).agg(F.count(F.lit(1)).alias("_n"), F.min("uid").alias("_uid"))
    found = orphans.withColumn("_form", plain_key("customer_uid")).join(forms, "_form", "left")
    return found.select(
        "plan_id", "customer_uid", F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidates"), F.when(F.col("_n") == 1, F.col("_uid")).alias("recovered_uid")
    )


def users_without_plans(winners: DataFrame, plan_source: DataFrame, export_at: datetime) -> DataFrame:
    """Winning users of one export that own no plan of the source (deleted plans included)."""
    users = winners.where(F.col("snapshot_at") == wall_clock(export_at)).select("uid")
    owners = plan_source.select(F.col("customer_uid").alias("uid")).where(F.col("uid").isNotNull()).distinct()
    return users.join(owners, "uid", "left_anti")


def hard_deleted_users(winners: DataFrame, exports: list[datetime]) -> DataFrame:
    """Users present in an export and absent from the next; ``returns`` when seen again later."""
    spark = winners.sparkSession
    pairs = spark.createDataFrame(list(zip(exports[:-1], exports[1:])), "last_seen timestamp_ntz, missing_at timestamp_ntz")
    present = winners.select("uid", F.col("snapshot_at")).distinct()
    seen = present.join(F.broadcast(pairs), present.snapshot_at == pairs.last_seen).select("uid", "last_seen", "missing_at")
    next_present = present.select("uid", F.col("snapshot_at").alias("missing_at"))
    gone = seen.join(next_present, ["uid", "missing_at"], "left_anti")
    latest = present.groupBy("uid").agg(F.max("snapshot_at").alias("_latest"))
    return gone.join(latest, "uid").select("uid", "last_seen", "missing_at", (F.col("_latest") > F.col("missing_at")).alias("returns"))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: all rows, distinct rows (all columns, NULLs equal) and the repeats."""
    out = None
    for name, df in tables.items():
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        row = counts.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs and distinct non-NULL values (compared as text).

    Every column is unpivoted to text and counted per value with map-side combining, so the
    shuffle carries one row per distinct value and column from each task.
    """
    out = None
    for name, df in tables.items():
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]))
        cells = df.select(pairs.alias("cell")).select("cell.column_name", "cell.value")
        per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        prof = per_value.groupBy("column_name").agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("nulls"),
            F.count("value").cast("bigint").alias("distinct_values"),
        )
        prof = prof.select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values")
        out = prof if out is None else out.unionByName(prof)
    return out


def document_schema_drift(user_docs: DataFrame) -> DataFrame:
    """Per export, top-level field and JSON type: the number of object lines carrying it."""
    objects = parse_lines(user_docs).where("is_object")
    fields = objects.select("snapshot_at", F.explode("doc").alias("field", "value"))
    typed = fields.select("snapshot_at", "field", json_type("value").alias("json_type"))
    return typed.groupBy("snapshot_at", "field", "json_type").agg(F.count(F.lit(1)).alias("documents"))


def plan_lifecycle(plan_history: DataFrame) -> DataFrame:
    """Per plan: distinct versions, first and last commit, final status and delete stamp."""
    versions = plan_history.dropDuplicates()
    agg = versions.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("committed_at").alias("first_committed"),
        F.max(F.struct("committed_at", "status", "deleted_at")).alias("_last"),
    )
    return agg.select(
        "plan_id", "versions", "first_committed", F.col("_last.committed_at").alias("last_committed"),
        F.col("_last.status").alias("final_status"), F.col("_last.deleted_at").alias("deleted_at"),
    )


def transaction_corrections(txn_history: DataFrame) -> DataFrame:
    """Transactions with two or more distinct amounts (NULL counts as a value)."""
    versions = txn_history.dropDuplicates()
    agg = versions.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("amount").alias("_lo"),
        F.max("amount").alias("_hi"),
        F.count("amount").alias("_valued"),
        F.min(F.struct("committed_at", "amount")).alias("_first"),
        F.max(F.struct("committed_at", "amount")).alias("_final"),
    )
    corrected = (F.col("_lo") != F.col("_hi")) | ((F.col("_valued") > 0) & (F.col("_valued") < F.col("versions")))
    return agg.where(corrected).select(
        "txn_id", "versions", F.col("_first.amount").alias("first_amount"), F.col("_final.amount").alias("final_amount")
    )


def change_kinds(history: DataFrame, key: str) -> DataFrame:
    """Each distinct row image labelled insert (first of its key), delete (delete stamp set
    while the previous image had none) or update."""
    versions = history.dropDuplicates()
    ordered = previous_in_order(versions, [key], ["committed_at"], ["deleted_at"])
    kind = (
        F.when(F.col("is_first"), F.lit("insert"))
        .when(F.col("deleted_at").isNotNull() & F.col("prev_deleted_at").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return ordered.select(key, "committed_at", kind.alias("kind"))


def change_volume_daily(histories: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Daily inserts, updates and soft deletes committed per source table."""
    out = None
    for name, (history, key) in histories.items():
        kinds = change_kinds(history, key)
        daily = kinds.groupBy(F.to_date("committed_at").alias("commit_date"), "kind").agg(F.count(F.lit(1)).alias("changes"))
        daily = daily.select(F.lit(name).alias("table_name"), "commit_date", "kind", "changes")
        out = daily if out is None else out.unionByName(daily)
    return out


def volume_alerts(histories: dict[str, tuple[DataFrame, str]], until: datetime) -> DataFrame:
    """Days on which a source table had far fewer or more changes than usual, and its silent days.

    Per table and day from its first change to the day before ``until``: the day's different row
    images, the days in a row without any, and the median of the same weekday in the eight weeks
    before. Below half of it the alert is 'low', above twice of it 'high'; in the first eight weeks
    there is none to give. Only one row per day and table is ordered, whatever a day's volume.
    """
    counts = []
    for name, (history, key) in histories.items():
        images = history.where(F.col("committed_at") < wall_clock(until)).select(key, "committed_at").distinct()
        daily = images.groupBy(F.to_date("committed_at").alias("day")).agg(F.count(F.lit(1)).alias("found"))
        counts.append(daily.select(F.lit(name).alias("table_name"), "day", "found"))
    found = reduce(DataFrame.unionByName, counts)
    last = F.date_sub(F.to_date(wall_clock(until)), 1)
    spans = found.groupBy("table_name").agg(F.min("day").alias("first"))
    calendar = spans.select("table_name", F.explode(F.sequence("first", last)).alias("day"))
    by_day = Window.partitionBy("table_name").orderBy("day")
    weeks = F.array_sort(F.array(*(F.lag("changes", 7 * week).over(by_day) for week in range(1, 9))))
    days = calendar.join(found, ["table_name", "day"], "left").withColumn("changes", F.coalesce("found", F.lit(0)))
    usual = days.select(
        "table_name",
        "day",
        "changes",
        F.date_diff("day", F.last(F.when(F.col("changes") > 0, F.col("day")), ignorenulls=True).over(by_day)).cast("bigint").alias("silent_days"),
        F.when(F.lag("changes", 56).over(by_day).isNotNull(), (weeks[3] + weeks[4]) / 2).alias("expected"),
    )
    low, high = F.col("changes") < F.col("expected") / 2, F.col("changes") > F.col("expected") * 2
    return usual.withColumn("alert", F.when(low, "low").when(high, "high").when(F.col("expected").isNotNull(), "none"))


def late_arrival_audit(txn_history: DataFrame) -> DataFrame:
    """Per event month: transactions whose first image came more than an hour after the event."""
    first = txn_history.groupBy("txn_id").agg(F.min(F.struct("committed_at", "txn_timestamp")).alias("_f"))
    delay = micros_between(F.col("_f.txn_timestamp"), F.col("_f.committed_at"))
    late = first.where(delay > F.lit(LATE_AFTER_MICROS)).select(
        month_start(F.col("_f.txn_timestamp")).alias("month"),
        seconds_between(F.col("_f.txn_timestamp"), F.col("_f.committed_at")).alias("delay_seconds"),
    )
    return late.groupBy("month").agg(F.count(F.lit(1)).alias("late_count"), F.max("delay_seconds").alias("max_delay_seconds"))


def deleted_transaction_audit(txn_source: DataFrame) -> DataFrame:
    """Soft-deleted transactions per day of deletion, with the delay after the event in hours."""
    deleted = txn_source.where(F.col("deleted_at").isNotNull())
    delay = hours_between("txn_timestamp", "deleted_at")
    return deleted.groupBy(F.to_date("deleted_at").alias("delete_date")).agg(
        F.count(F.lit(1)).alias("deleted"), F.avg(delay).alias("avg_delay_hours"), F.max(delay).alias("max_delay_hours")
    )


def plan_status_summary(plan_source: DataFrame) -> DataFrame:
    """Plans per product type and status, with deleted counts and total target amounts."""
    return plan_source.groupBy("product_type", "status").agg(
        F.count(F.lit(1)).alias("plans"),
        F.count_if(F.col("deleted_at").isNotNull()).alias("deleted_plans"),
        F.sum("amount").cast("decimal(38,2)").alias("total_target"),
    )


def soft_delete_summary(plan_source: DataFrame, txn_source: DataFrame) -> DataFrame:
    """Live plans, live transactions and soft-deleted transactions (status is ignored)."""
    flags = plan_source.select(F.lit(True).alias("_plan"), F.col("deleted_at").isNull().alias("_live")).unionByName(
        txn_source.select(F.lit(False).alias("_plan"), F.col("deleted_at").isNull().alias("_live"))
    )
    return flags.agg(
        F.count_if(F.col("_plan") & F.col("_live")).alias("live_plans"),
        F.count_if(~F.col("_plan") & F.col("_live")).alias("live_transactions"),
        F.count_if(~F.col("_plan") & ~F.col("_live")).alias("deleted_transactions"),
    )


def take_active_plans(plan_source: DataFrame, n: int = 50) -> DataFrame:
    """Up to ``n`` active, undeleted plans in plan-id order (the change simulator's targets)."""
    active = (F.col("status") == "active") & F.col("deleted_at").isNull()
    return take_matching(plan_source, active, n, ["plan_id"]).select("plan_id", "customer_uid", "start_date")


def order_change_batch(txn_source: DataFrame, since: datetime) -> DataFrame:
    """The change batch after ``since``, numbered by change stamp (update, else delete), then id."""
    ts = wall_clock(since)
    batch = txn_source.where((F.col("updated_at") > ts) | (F.col("deleted_at") > ts)).select("txn_id", "updated_at", "deleted_at")
    return order_changes(batch, "txn_id")


def plan_owner_reassignments(plan_history: DataFrame) -> DataFrame:
    """Consecutive plan images whose owner differs (NULL to a value, or back, counts)."""
    versions = plan_history.dropDuplicates()
    ordered = previous_in_order(versions, ["plan_id"], ["committed_at"], ["customer_uid"])
    changed = ordered.where(~F.col("is_first") & ~F.col("customer_uid").eqNullSafe(F.col("prev_customer_uid")))
    return changed.select("plan_id", "committed_at", F.col("prev_customer_uid").alias("old_owner"), F.col("customer_uid").alias("new_owner"))


def patch_plans(plan_history: DataFrame, as_of: datetime) -> DataFrame:
    """Plans as of ``as_of``, patched with the status and delete stamp of each plan's latest
    later image where those are non-NULL; later plans are not added."""
    target = latest_per_key(plan_history, "plan_id", "committed_at", as_of)
    later = plan_history.where(F.col("committed_at") > wall_clock(as_of))
    patches = latest_per_key(later.select("plan_id", "committed_at", "status", "deleted_at"), "plan_id")
    return patch_by_key(target, patches, "plan_id", ["status", "deleted_at"])


# Validation rules of transaction row images, by name.
TXN_SIDES = ("buy", "sell")
TXN_CURRENCIES = ("NGN", "USD", "GBP", "EUR")


def with_known_plan(txn_history: DataFrame, plan_history: DataFrame) -> DataFrame:
    """Transaction images with ``_known``, which is NULL where the plan source lacks their plan."""
    known = plan_history.select("plan_id").distinct().withColumn("_known", F.lit(True))
    return txn_history.join(known, "plan_id", "left")


def transaction_rules() -> dict[str, Column]:
    """What makes a transaction image fail, by rule, over images ``with_known_plan``."""
    side, currency = F.lower("side"), F.upper("currency")
    return {
        "amount_null": F.col("amount").isNull(),
        "side_invalid": side.isNull() | ~side.isin(*TXN_SIDES),
        "currency_invalid": currency.isNull() | ~currency.isin(*TXN_CURRENCIES),
        "rate_null": F.col("rate").isNull(),
        "plan_unknown": F.col("_known").isNull(),
        "stamp_null": F.col("updated_at").isNull() & F.col("deleted_at").isNull(),
        "stamped_ahead": F.col("txn_timestamp") > F.col("committed_at"),
    }


def transaction_rule_failures(txn_history: DataFrame, plan_history: DataFrame) -> DataFrame:
    """Distinct transaction images failing any rule, with every failed rule name (sorted)."""
    checked = with_known_plan(txn_history.dropDuplicates(), plan_history)
    reasons = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in transaction_rules().items()]))
    flagged = checked.select("txn_id", "committed_at", F.array_sort(reasons).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def month_close_restatement(txn_history: DataFrame, as_of: datetime) -> DataFrame:
    """Naira volume per closed month as known at its close and now, and what changed in between.

    A month closes when the next one begins. An image is what was known at the close of its own
    month if it was committed by then and the next image of its transaction was not.
    """
    following = F.lead("committed_at").over(Window.partitionBy("txn_id").orderBy("committed_at"))
    images = txn_history.where(F.col("committed_at") <= wall_clock(as_of)).distinct().withColumn("_next", following)
    month = month_start("txn_timestamp")
    close = wall_clock(F.add_months(month, 1))
    live = images.where(F.col("deleted_at").isNull() & (close <= wall_clock(as_of)))
    at_close = (F.col("committed_at") <= close) & (F.col("_next").isNull() | (F.col("_next") > close))
    value = F.coalesce(ngn(), F.lit(0))
    known = live.groupBy("txn_id", month.alias("month")).agg(
        F.max(F.when(at_close, value)).alias("closed"), F.max(F.when(F.col("_next").isNull(), value)).alias("current")
    )

    def total(amount, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast(NGN_SUM)

    closed, current = F.col("closed"), F.col("current")
    return known.where(closed.isNotNull() | current.isNotNull()).groupBy("month").agg(
        F.count("closed").alias("closed_count"),
        total(closed).alias("closed_ngn"),
        total(current, closed.isNull()).alias("added_ngn"),
        total(closed, current.isNull()).alias("removed_ngn"),
        total(current - closed).alias("corrected_ngn"),
        F.count("current").alias("current_count"),
        total(current).alias("current_ngn"),
    )
