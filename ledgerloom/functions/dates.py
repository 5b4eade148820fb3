"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_spine(spark: SparkSession, start: str, end: str, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))).alias(name)
    )


def date_parts(c) -> list[Column]:
    """Integer year, month and day."""
    d = _col(c)
    return [F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"), F.dayofmonth(d).cast("int").alias("day")]


def day_name(c) -> Column:
    """Full weekday name blank-padded to 9 characters, as report calendars print it."""
    return F.rpad(F.date_format(_col(c), "EEEE"), 9, " ")


def month_name(c) -> Column:
    """Three-letter month name."""
    return F.date_format(_col(c), "MMM")


def date_names(c) -> list[Column]:
    """Padded weekday name and three-letter month name."""
    return [day_name(c).alias("day_name"), month_name(c).alias("month_name")]


def wall_clock(ts) -> Column:
    """A moment without a zone as a column: a Python datetime goes in as text, whatever zone the driver is in."""
    return (ts if isinstance(ts, Column) else F.lit(str(ts))).cast("timestamp_ntz")


def staleness(ts, as_of) -> Column:
    """Interval from a timestamp to ``as_of`` (day-time interval)."""
    return wall_clock(as_of) - _col(ts)


def event_date(c) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = micros_between(start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (time-zone free for wall-clock timestamps)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def staleness_seconds(ts, as_of) -> Column:
    """Age in whole seconds of a timestamp at ``as_of``."""
    return seconds_between(_col(ts), wall_clock(as_of))
