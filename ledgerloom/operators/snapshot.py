"""Latest row image per key, and ordered version histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import wall_clock


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(history: DataFrame, key, order_col: str = "committed_at", as_of=None) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` (not after ``as_of`` when given).

    This is the source table as of a time, rebuilt from its row images. It is an aggregation
    of ``max(struct(order_col, ...))``, sorted by key on both sides of the shuffle; each map task
    first keeps one row per key (map-side combine): a very busy key costs no more than its number of map partitions
    in the shuffle. Rows equal in key and ``order_col`` must be copies.
    """
    keys = _keys(key)
    df = history if as_of is None else history.where(F.col(order_col) <= wall_clock(as_of))
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *others]]).select(*history.columns)


def previous_value(col: str, key, order_cols: list) -> Column:
    """The value of ``col`` on the previous row of the same key in the given order."""
    return F.lag(col).over(Window.partitionBy(*_keys(key)).orderBy(*order_cols))
