"""The small relational operators the models are built from."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions.dates import staleness
from ledgerloom.operators.relational import (
    current_rows,
    drop_soft_deleted,
    lookup_surrogate_key,
    project_rename,
    require_key,
    take_matching,
    union_all,
)


def test_require_key(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "k string")
    assert sorted(r.k for r in require_key(df, "k").collect()) == ["", "a"]
    assert [r.k for r in require_key(df, "k", allow_empty=False).collect()] == ["a"]


def test_project_rename_and_union_all(spark):
    df = spark.createDataFrame([("p", "u")], "plan_id string, customer_uid string")
    out = project_rename(df, ["plan_id", "customer_uid"], {"customer_uid": "user_id"}, {"is_current": True})
    assert out.columns == ["plan_id", "user_id", "is_current"]
    assert union_all(out, out, out).count() == 3


def test_soft_delete_and_current_rows(spark):
    df = spark.createDataFrame([("a", None, True), ("b", dt.datetime(2030, 1, 1), False)], "k string, deleted_at timestamp_ntz, is_current boolean")
    assert [r.k for r in drop_soft_deleted(df).collect()] == ["a"]  # a future delete stamp already counts
    assert [r.k for r in current_rows(df).collect()] == ["a"]


def test_lookup_surrogate_key_uses_current_rows_only(spark):
    facts = spark.createDataFrame([("t1", "u1"), ("t2", None), ("t3", "u9")], "txn_id string, user_id string")
    dim = spark.createDataFrame([("u1", "u1_new", True), ("u1", "u1_old", False)], "user_id string, user_key string, is_current boolean")
    got = {r.txn_id: r.user_key for r in lookup_surrogate_key(facts, dim).collect()}
    assert got == {"t1": "u1_new", "t2": None, "t3": None}


def test_take_matching_orders_before_limiting(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("k"), (F.col("id") % 2 == 0).alias("even"))
    assert [r.k for r in take_matching(df, F.col("even"), 3, ["k"]).collect()] == ["0", "10", "12"]


def test_staleness_interval(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1),)], "ts timestamp_ntz")
    assert df.select(staleness("ts", dt.datetime(2026, 1, 2, 0, 0, 5)).alias("s")).first().s == dt.timedelta(days=1, seconds=5)
