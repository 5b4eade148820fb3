"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(id_col, ts_col) -> Column:
    """Id, underscore and the timestamp as ``yyyyMMddHHmmss`` (24-hour, fraction dropped).

    NULL when either part is NULL.
    """
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.concat(ident, F.lit("_"), F.date_format(ts, "yyyyMMddHHmmss"))


def key_prefix(key_col, sep: str = "_") -> Column:
    """The part of a surrogate key before its last separator."""
    k = F.col(key_col) if isinstance(key_col, str) else key_col
    return F.regexp_extract(k, r"^(.*)" + sep + r"[^" + sep + r"]*$", 1)
