"""Order-dependent operators agree with single-task brute force, also with a very busy key."""

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.operators.ordering import fill_forward, number_rows, previous_in_order, session_starts, top_n_per_group


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 200)}"
        rows.append((key, i, rnd.choice([None, "x", "y", "z"]), rnd.randint(0, 50)))
    return spark.createDataFrame(rows, "key string, ts int, v string, amount int").repartition(7)


def test_number_rows_matches_row_number(spark):
    df = _skewed(spark)
    got = {r.ts: r.position for r in number_rows(df, [F.col("amount").asc(), F.col("ts").asc()]).collect()}
    want = {r.ts: r.p for r in df.select("ts", F.row_number().over(Window.orderBy("amount", "ts")).alias("p")).collect()}
    assert got == want


def test_previous_in_order_matches_lag(spark):
    df = _skewed(spark)
    got = {(r.key, r.ts): (r.prev_v, r.is_first) for r in previous_in_order(df, ["key"], ["ts"], ["v"]).collect()}
    w = Window.partitionBy("key").orderBy("ts")
    want = {
        (r.key, r.ts): (r.p, r.first)
        for r in df.select("key", "ts", F.lag("v").over(w).alias("p"), F.lag("ts").over(w).isNull().alias("first")).collect()
    }
    assert got == want


def test_top_n_per_group_matches_brute_force(spark):
    df = _skewed(spark)
    got = sorted((r.key, r.rank, r.ts) for r in top_n_per_group(df, ["key"], [F.col("amount").desc(), F.col("ts").asc()], 3).collect())
    w = Window.partitionBy("key").orderBy(F.col("amount").desc(), F.col("ts").asc())
    want = sorted(
        (r.key, r.rank, r.ts) for r in df.select("key", "ts", F.row_number().over(w).alias("rank")).where("rank <= 3").collect()
    )
    assert got == want


def test_fill_forward_matches_last_non_null(spark):
    df = _skewed(spark)
    got = {(r.key, r.ts): r.filled for r in fill_forward(df, ["key"], ["ts"], "v", "filled").collect()}
    w = Window.partitionBy("key").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.key, r.ts): r.f for r in df.select("key", "ts", F.last("v", ignorenulls=True).over(w).alias("f")).collect()}
    assert got == want


def test_session_starts_match_a_single_task_scan(spark):
    import datetime as dt

    rnd = random.Random(5)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for _ in range(2000):
        key = "hot" if rnd.random() < 0.5 else f"u{rnd.randint(0, 30)}"
        rows.append((key, base + dt.timedelta(minutes=rnd.choice([0, 30, 31]) * rnd.randint(0, 400))))
    rows += [("edge", base), ("edge", base + dt.timedelta(minutes=30)), ("edge", base + dt.timedelta(minutes=60, microseconds=1))]
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz").repartition(5)
    got = sorted((r.key, r.ts, r.session_start) for r in session_starts(df, ["key"], "ts", 30 * 60 * 1_000_000).collect())
    want = []
    for key in sorted({k for k, _ in rows}):
        start = prev = None
        for ts in sorted(t for k, t in rows if k == key):
            if prev is None or (ts - prev) > dt.timedelta(minutes=30):
                start = ts
            want.append((key, ts, start))
            prev = ts
    assert got == sorted(want)
