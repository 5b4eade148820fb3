"""Keyed merges on DataFrames: upserts, insert-if-absent, patches and replace-by-key.

Parquet tables cannot be updated in place, so a merge returns the whole new table; the caller
writes it as a new version. Each merge is an anti join of the target against the batch keys
plus a union, so the target is shuffled once on the key and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import wall_clock

_PRESENT = "_target_present"


class RepeatedKeyError(ValueError):
    """A merge batch carries one key more than once and no ordering says which wins."""


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def assert_unique_keys(batch: DataFrame, key) -> None:
    """Raise when a batch repeats a key (counts only reach the driver)."""
    keys = _keys(key)
    repeated = batch.groupBy(*keys).count().where("count > 1").limit(1).count()
    if repeated:
        raise RepeatedKeyError(f"merge batch repeats key {keys}; give an ordering to pick one row per key")


def latest_by(batch: DataFrame, key, order_cols: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_cols`` (later columns break ties)."""
    keys = _keys(key)
    others = [c for c in batch.columns if c not in keys and c not in order_cols]
    packed = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others])).alias("_w")
    return batch.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order_cols + others]).select(
        *batch.columns
    )


def replace_by_key(target: DataFrame, rows: DataFrame, key) -> DataFrame:
    """Delete target rows whose key is in ``rows``, then insert ``rows``."""
    keys = _keys(key)
    kept = target.join(rows.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key,
    stamp_col: str | None = None,
    run_ts=None,
    order_cols: list[str] | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """Insert new keys; on a match overwrite every batch column (NULLs included).

    Columns of the target that the batch lacks keep their stored value on a match and are NULL
    on insert. ``stamp_col`` is set to ``run_ts`` on every merged row. A batch repeating a key
    raises unless ``order_cols`` picks the winner.
    """
    keys = _keys(key)
    if order_cols:
        batch = latest_by(batch, keys, order_cols)
    elif check_unique:
        assert_unique_keys(batch, keys)
    if stamp_col is not None:
        batch = batch.withColumn(stamp_col, wall_clock(run_ts).cast(target.schema[stamp_col].dataType))
    extra = [c for c in batch.columns if c not in target.columns]
    if extra:
        raise ValueError(f"batch columns {extra} are not in the target")
    missing = [c for c in target.columns if c not in batch.columns]
    if missing:
        stored = target.select(*keys, *missing)
        batch = batch.join(stored, keys, "left")
    incoming = batch.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    return replace_by_key(target, incoming, keys)


def upsert_preserving(target: DataFrame, batch: DataFrame, key, keep: list[str]) -> DataFrame:
    """Upsert that leaves the ``keep`` columns of matched rows as stored (a first-seen stamp)."""
    keys = _keys(key)
    stored = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in keep]).withColumn(_PRESENT, F.lit(True))
    joined = batch.join(stored, keys, "left")
    for c in keep:
        joined = joined.withColumn(c, F.when(F.col(_PRESENT), F.col(f"_old_{c}")).otherwise(F.col(c)))
    incoming = joined.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])
    return replace_by_key(target, incoming, keys)


def insert_if_absent(target: DataFrame, rows: DataFrame, key) -> DataFrame:
    """Add only rows whose key the target does not hold; existing rows stay as they are."""
    keys = _keys(key)
    fresh = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def patch_by_key(target: DataFrame, patches: DataFrame, key, fields: list[str]) -> DataFrame:
    """Set only the supplied (non-NULL) ``fields`` of existing rows; insert nothing.

    ``patches`` must hold one row per key.
    """
    keys = _keys(key)
    renamed = patches.select(*keys, *[F.col(f).alias(f"_patch_{f}") for f in fields])
    joined = target.join(renamed, keys, "left")
    out = [F.coalesce(F.col(f"_patch_{c}"), F.col(c)).alias(c) if c in fields else F.col(c) for c in target.columns]
    return joined.select(*out)
