"""Models: calendar, staging, dimension and freshness."""

import datetime as dt
import re
from decimal import Decimal

from ledgerloom.plans import incremental, models
from ledgerloom.plans.build import SavingsWarehouse
from ledgerloom.plans.schedule import LAST_RUN, PREVIOUS_RUN


def test_dim_date_spans_the_calendar(spark):
    cal = models.dim_date(spark)
    assert cal.count() == 4018
    row = cal.where("date_day = date'2020-01-06'").first()
    assert (row.year, row.month, row.day, row.day_name, row.month_name) == (2020, 1, 6, "Monday   ", "Jan")


def test_freshness_of_an_empty_table_is_one_null_row(spark):
    empty = spark.createDataFrame([], "extracted_at timestamp_ntz")
    full = spark.createDataFrame([(dt.datetime(2026, 1, 1),)], "extracted_at timestamp_ntz")
    rows = models.data_freshness({"e": empty, "f": full}, dt.datetime(2026, 1, 2)).collect()
    assert [(r.table_name, r.last_update, r.staleness_seconds) for r in rows] == [
        ("e", None, None),
        ("f", dt.datetime(2026, 1, 1), 86400),
    ]


def test_dim_users_history_starts_at_previous_version(spark):
    stg = spark.createDataFrame(
        [("u", "A", "B", "x", "S", dt.datetime(2024, 1, 1)), ("u", "A", "B", "y", "S", dt.datetime(2024, 1, 5))],
        "user_id string, first_name string, last_name string, occupation string, state_code string, record_timestamp timestamp_ntz",
    )
    rows = sorted((r.user_key, r.effective_start_date, r.is_current) for r in models.dim_users(stg).collect())
    assert rows == [
        ("u_20240101000000", dt.datetime(2024, 1, 1), True),
        ("u_20240105000000", dt.datetime(2024, 1, 1), True),
    ]


def test_fact_keeps_transactions_of_deleted_plans(spark):
    plans = spark.createDataFrame(
        [("p", "u", dt.datetime(2024, 2, 1))], "plan_id string, customer_uid string, deleted_at timestamp_ntz"
    )
    txns = spark.createDataFrame(
        [("t", "p", Decimal("1.00"), "Buy", "ngn", Decimal("1.00"), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), None)],
        "txn_id string, plan_id string, amount decimal(15,2), side string, currency string, rate decimal(10,2), "
        "txn_timestamp timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz",
    )
    stg = models.stg_savings_transactions(txns, plans)
    row = stg.first()
    assert (row.user_id, row.side, row.currency, row.is_deleted) == ("u", "buy", "NGN", False)


def test_incremental_staging_takes_only_images_since_the_last_change(spark, small_dir, monkeypatch):
    plans, replace = [], incremental.replace_by_key

    def planned(stored, rows, key):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return replace(stored, rows, key)

    monkeypatch.setattr(incremental, "replace_by_key", planned)
    wh = SavingsWarehouse(spark, small_dir)
    staged = wh.stg_savings_transactions_incremental(PREVIOUS_RUN, LAST_RUN)
    assert len(plans) == 1 and re.search(r"committed_at#\d+ >= ", plans[0])
    # The same rows as when the whole model is built and then filtered.
    first, last = (models.stg_savings_transactions(wh.raw_txns_at(t), wh.raw_plans_at(t)) for t in (PREVIOUS_RUN, LAST_RUN))
    fresh = incremental.changed_since_target(last, first.agg({"updated_at": "max"}).first()[0])
    wanted = replace(first, fresh, "txn_id")
    assert staged.exceptAll(wanted).isEmpty() and wanted.exceptAll(staged).isEmpty()
