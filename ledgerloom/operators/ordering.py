"""Order-dependent operators that stay parallel when one key holds a large share of the rows.

A plain window partitioned by key sends every row of a key to one task. These operators
range-partition on (key, order) instead, so a busy key is spread over many tasks, and then
repair the partition edges with one small row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import new_work_dir


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _sliced(df: DataFrame, sort: list) -> DataFrame:
    """The rows with ``_part``, the slice of the order they lie in.

    Written once and read back: every later use of a row sees the same slice, however often
    Spark computes the plan above.
    """
    path = new_work_dir(df.sparkSession, "ordered-slices")
    df.repartitionByRange(*sort).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, order_cols: list, name: str = "position") -> DataFrame:
    """1-based positions in a total order, computed without moving all rows to one task.

    Rows are range-partitioned on the order, numbered inside each partition, and shifted by
    the row counts of the partitions before them (one small row per partition).
    """
    sort = _cols(order_cols)
    ranged = _sliced(df, sort)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*sort)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_offset")
    )
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )


def previous_in_order(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Adds, per row, the ``value_cols`` of the previous row of the same key in ``order_cols``
    order (``prefix`` + name) and ``is_first`` (no previous row).

    Rows must be unique in (keys, order_cols). The work is range-partitioned on
    (keys, order_cols), so a key with a third of all rows is still split across tasks; the
    first row of each partition takes its predecessor from the last row of the previous
    non-empty partition (one row per partition, broadcast).
    """
    sort = [*keys, *order_cols]
    ranged = _sliced(df, _cols(sort))
    w = Window.partitionBy("_part", *keys).orderBy(*_cols(order_cols))
    carry = [*order_cols, *[c for c in value_cols if c not in order_cols]]
    local = ranged.withColumn("_prev", F.lag(F.struct(*_cols(carry))).over(w))
    extra = [c for c in value_cols if c not in sort]
    last = ranged.groupBy("_part").agg(F.max(F.struct(*_cols(sort), *_cols(extra))).alias("_last"))
    edges = last.select(
        "_part", F.lag("_last").over(Window.orderBy("_part")).alias("_edge")
    )
    joined = local.join(F.broadcast(edges), "_part", "left")
    same_key = None
    for k in keys:
        cond = F.col(f"_edge.{k}").eqNullSafe(F.col(k))
        same_key = cond if same_key is None else same_key & cond
    from_edge = F.col("_prev").isNull() & F.col("_edge").isNotNull() & same_key
    outs = []
    for c in value_cols:
        outs.append(F.when(from_edge, F.col(f"_edge.{c}")).otherwise(F.col(f"_prev.{c}")).alias(prefix + c))
    is_first = (F.col("_prev").isNull() & ~F.coalesce(from_edge, F.lit(False))).alias("is_first")
    return joined.select(*df.columns, *outs, is_first)


def top_n_per_group(df: DataFrame, group_cols: list[str], order_cols: list, n: int, rank_name: str = "rank", buckets: int = 64, spread_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order_cols`` order, ranked 1..n.

    Two passes: rank inside (group, bucket of ``spread_col``) and keep ``n``, then rank the at
    most ``buckets * n`` survivors of each group. A group holding a third of all rows is thus
    spread over ``buckets`` tasks before its final ranking. ``order_cols`` must be a total order.
    """
    order = _cols(order_cols)
    spread = F.col(spread_col) if spread_col else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_bucket").orderBy(*order)))
    survivors = first.where(F.col("_r") <= n).drop("_r", "_bucket")
    ranked = survivors.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("int"))
    return ranked.where(F.col(rank_name) <= n)


def fill_forward(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str, name: str) -> DataFrame:
    """Adds ``name``: the last non-NULL ``value_col`` of the same key up to each row in order.

    Rows must be unique in (keys, order_cols). Range-partitioned on (keys, order_cols); a
    partition's first key takes its carried-in value from the last valued row of the earlier
    partitions (one summary row per partition, broadcast), so a key spanning many partitions
    is filled without gathering it in one task.
    """
    sort = [*keys, *order_cols]
    ranged = _sliced(df, _cols(sort))
    upto = Window.partitionBy("_part", *keys).orderBy(*_cols(order_cols)).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last(value_col, ignorenulls=True).over(upto))
    valued = F.when(F.col(value_col).isNotNull(), F.struct(*_cols(sort), F.col(value_col).alias("_v")))
    summary = ranged.groupBy("_part").agg(F.min(F.struct(*_cols(keys))).alias("_first"), F.max(valued).alias("_last"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carries = summary.select("_part", "_first", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    joined = local.join(F.broadcast(carries), "_part", "left")
    same_key = None
    for k in keys:
        cond = F.col(f"_carry.{k}").eqNullSafe(F.col(k)) & F.col(f"_first.{k}").eqNullSafe(F.col(k))
        same_key = cond if same_key is None else same_key & cond
    carried = F.when(F.coalesce(same_key, F.lit(False)), F.col("_carry._v"))
    return joined.select(*df.columns, F.coalesce(F.col("_local"), carried).alias(name))


def session_starts(df: DataFrame, keys: list[str], ts_col: str, gap_micros: int, name: str = "session_start") -> DataFrame:
    """Adds ``name``: the start of each row's activity session per key.

    A session starts at a key's first timestamp and at every timestamp more than
    ``gap_micros`` after the previous one; equal timestamps stay together. Works on the
    distinct (key, timestamp) pairs with the range-partitioned operators above, so one very
    active key is still spread over many tasks, then joins the starts back to the rows.
    """
    stamps = df.select(*keys, ts_col).where(F.col(ts_col).isNotNull()).distinct()
    prev = previous_in_order(stamps, keys, [ts_col], [ts_col], prefix="_prev_")
    gap = F.timestamp_diff("MICROSECOND", F.col(f"_prev_{ts_col}"), F.col(ts_col))
    marked = prev.select(*keys, ts_col, F.when(F.col("is_first") | (gap > F.lit(gap_micros)), F.col(ts_col)).alias("_start"))
    filled = fill_forward(marked, keys, [ts_col], "_start", name).select(*keys, ts_col, name)
    return df.join(filled, [*keys, ts_col])
