"""Naira amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

NGN_SUM = DecimalType(38, 4)
AMOUNT_SUM = DecimalType(38, 2)


def ngn(amount: str = "amount", rate: str = "rate") -> Column:
    """Amount in naira: ``amount * rate``, exact decimal; NULL when either is NULL."""
    return F.col(amount) * F.col(rate)


def sum_ngn(c) -> Column:
    """Sum of naira amounts as decimal(38,4); NULL over no non-NULL value."""
    return F.sum(c).cast(NGN_SUM)


def side_ngn(side: str, value: Column, side_col: str = "side") -> Column:
    """Naira amount of rows whose side is exactly ``side``, else NULL."""
    return F.when(F.col(side_col) == F.lit(side), value)
