"""Sketch-based reports stay within their stated bounds of brute-force exact answers."""

import math

from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.plans.build import SavingsWarehouse
from ledgerloom.plans.reports import approx_distinct


def _within(estimate, exact, rel=0.05):
    return estimate == 0 if exact == 0 else abs(estimate - exact) <= rel * exact


def test_distinct_estimates_within_five_percent(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        wh = SavingsWarehouse(spark, data_dir)
        fact, dim = wh.fact(), wh.dim_users()
        exact = {r.transaction_date: r.n for r in fact.groupBy("transaction_date").agg(F.count_distinct("user_key").alias("n")).collect()}
        got = {r.transaction_date: r.active_users for r in jobs.approx_active_users_daily(spark, data_dir).collect()}
        assert set(got) == set(exact) and all(_within(got[d], exact[d]) for d in exact)
        joined = fact.join(dim.select("user_key", "state_code"), "user_key", "left")
        exact = {r.state_code: r.n for r in joined.groupBy("state_code").agg(F.count_distinct("user_key").alias("n")).collect()}
        got = {r.state_code: r.users for r in jobs.approx_distinct_users_by_state(spark, data_dir).collect()}
        assert set(got) == set(exact) and all(_within(got[s], exact[s]) for s in exact)


def test_small_groups_are_exact_and_large_ones_close(spark):
    rows = [(g, f"u{i}") for g, n in (("tiny", 16), ("null_users", 0), ("big", 5000)) for i in range(n)]
    rows += [("null_users", None), (None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "g string, u string")
    got = {r.g: r.n for r in approx_distinct(df, ["g"], "u", "n").collect()}
    assert got["tiny"] == 16 and got["null_users"] == 0 and got[None] == 2
    assert _within(got["big"], 5000, 0.05)


def test_percentiles_pick_a_value_near_the_rank(spark, small_dir):
    fact = SavingsWarehouse(spark, small_dir).fact()
    amounts = {}
    for r in fact.where(F.col("amount").isNotNull()).select("currency", "amount").collect():
        amounts.setdefault(r.currency, []).append(r.amount)
    got = {r.currency: r for r in jobs.amount_percentiles_by_currency(spark, small_dir).collect()}
    assert set(got) == set(amounts)
    for cur, values in amounts.items():
        values.sort()
        n = len(values)
        for p, v in ((0.5, got[cur].p50), (0.9, got[cur].p90), (0.99, got[cur].p99)):
            target = math.ceil(p * n)
            assert any(abs(i + 1 - target) <= 0.01 * n + 1e-9 for i, x in enumerate(values) if x == v)
