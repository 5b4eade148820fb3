"""Hand-worked cases of audits and of the watermarked volume."""

import datetime as dt
from decimal import Decimal
from ledgerloom.plans.audits import profile_columns
from ledgerloom.plans.incremental import stale_owners


def test_stale_owners_compare_null_safely(spark):
    staged = [("same", "p1", "ann"), ("moved", "p1", "bob"), ("gained", "p1", None), ("lost", "p2", "bob"), ("never", "p2", None), ("no plan", "p3", "bob")]
    txns = spark.createDataFrame(staged, "txn_id string, plan_id string, user_id string")
    plans = spark.createDataFrame([("p1", "ann"), ("p2", None)], "plan_id string, customer_uid string")
    rows = {tuple(r) for r in stale_owners(txns, plans).collect()}
    assert rows == {("moved", "p1", "bob", "ann"), ("gained", "p1", None, "ann"), ("lost", "p2", "bob", None)}


def test_profile_counts_repeats_and_exact_text(spark):
    rows = [("a", Decimal("1.00")), ("a", Decimal("1.00")), ("A", None), (" a", None), (None, None)]
    table = spark.createDataFrame(rows, "name string, amount decimal(15,2)")
    profile = {tuple(r) for r in profile_columns({"t": table}).collect()}
    assert profile == {("t", "name", 5, 1, 3), ("t", "amount", 5, 3, 1)}
