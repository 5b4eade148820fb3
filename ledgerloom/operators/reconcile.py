"""Finding the rows in which two keyed tables differ by digests of key groups, so that equal groups are never joined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 4096


def key_group(key: str, groups: int = GROUPS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")


def group_digests(table: DataFrame, key: str, columns: list[str], groups: int = GROUPS) -> DataFrame:
    """A digest of the rows of each group of keys, whatever their order; each task sends one row per group.

    Which columns are NULL is part of the digest, as the hash function itself passes over NULLs.
    """
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return table.groupBy(key_group(key, groups).alias("group")).agg(F.bit_xor(row).alias("digest"), F.count(F.lit(1)).alias("rows"))


def differing_groups(old: DataFrame, new: DataFrame, key: str, columns: list[str], groups: int = GROUPS) -> list[int]:
    """The groups of keys in which two tables of the same types differ; at most ``groups`` numbers."""
    a, b = (group_digests(table, key, columns, groups).alias(name) for table, name in ((old, "a"), (new, "b")))
    apart = ~(F.col("a.digest").eqNullSafe(F.col("b.digest")) & F.col("a.rows").eqNullSafe(F.col("b.rows")))
    return sorted(r.g for r in a.join(b, F.expr("a.group = b.group"), "full").where(apart).select(F.coalesce("a.group", "b.group").alias("g")).collect())


def changed_rows(old: DataFrame, new: DataFrame, key: str, groups: int = GROUPS) -> DataFrame:
    """The rows of ``new`` that ``old`` lacks or holds differently, and with ``gone`` the keys that only ``old`` has.

    Keys are unique in both; ``old`` has at least the columns of ``new``, with the same types. Only
    rows of differing groups are joined; the filter lies on the key, so Spark applies it at the scans.
    """
    columns = new.columns
    apart = differing_groups(old, new, key, columns, groups)
    held, wanted = (table.select(*columns).where(key_group(key, groups).isin(apart)).withColumn("_in", F.lit(True)).alias(name) for table, name in ((old, "held"), (new, "wanted")))
    both = held.join(wanted, F.col(f"held.{key}").eqNullSafe(F.col(f"wanted.{key}")), "full")
    same = reduce(Column.__and__, [F.col(f"held.{c}").eqNullSafe(F.col(f"wanted.{c}")) for c in ["_in", *columns]])
    gone = F.col("wanted._in").isNull()
    value = [F.when(gone, F.col(f"held.{c}")).otherwise(F.col(f"wanted.{c}")).alias(c) for c in columns]
    return both.where(~same).select(*value, gone.alias("gone"))
