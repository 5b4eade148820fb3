"""Small relational operators the models are composed of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_key(df: DataFrame, key: str, allow_empty: bool = True) -> DataFrame:
    """Drop rows without a key: NULL always, and the empty string unless ``allow_empty``."""
    cond = F.col(key).isNotNull()
    if not allow_empty:
        cond = cond & (F.col(key) != F.lit(""))
    return df.where(cond)


def project_rename(df: DataFrame, columns: list, renames: dict[str, str] | None = None, constants: dict | None = None) -> DataFrame:
    """Select ``columns`` in order, renaming by ``renames`` (old -> new) and adding constant columns."""
    renames = renames or {}
    out: list[Column] = [F.col(c).alias(renames.get(c, c)) if isinstance(c, str) else c for c in columns]
    out += [F.lit(v).alias(name) for name, v in (constants or {}).items()]
    return df.select(*out)


def drop_soft_deleted(df: DataFrame, col: str = "deleted_at") -> DataFrame:
    """Keep live rows; a delete stamp in the future already counts as deleted."""
    return df.where(F.col(col).isNull())


def flag_soft_deleted(col: str = "deleted_at") -> Column:
    """A never-NULL delete flag."""
    return F.col(col).isNotNull()


def current_rows(dim: DataFrame, flag: str = "is_current") -> DataFrame:
    """Dimension rows marked current."""
    return dim.where(F.col(flag))


def lookup_surrogate_key(facts: DataFrame, dim: DataFrame, id_col: str = "user_id", key_col: str = "user_key") -> DataFrame:
    """Left join facts to the current dimension rows on the business id; no match gives NULL.

    An equality lookup, not an as-of join: every fact takes the current key.
    """
    keys = current_rows(dim).select(id_col, key_col)
    return facts.join(keys, id_col, "left")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def take_matching(df: DataFrame, predicate: Column, n: int, order: list) -> DataFrame:
    """Up to ``n`` matching rows in a required order (a per-task top-n, then a merge)."""
    return df.where(predicate).orderBy(*order).limit(n)


def order_changes(df: DataFrame, key: str, updated_col: str = "updated_at", deleted_col: str = "deleted_at", name: str = "position") -> DataFrame:
    """Number a change batch in change order: the update stamp, else the delete stamp, then the key."""
    from .ordering import number_rows

    return number_rows(df, [F.coalesce(updated_col, deleted_col).asc_nulls_last(), F.col(key).asc()], name)
