"""Instants, look-backs and the `as_of` convention.

Every "recent" predicate takes an explicit `as_of` instant instead of reading
the wall clock, so a run can be replayed exactly.  Instants are carried as
epoch microseconds so that they do not depend on the Python process's local
time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(instant: datetime) -> int:
    """Epoch microseconds of a datetime; a naive datetime is read as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: datetime | int) -> Column:
    """A TIMESTAMP literal for a datetime or epoch microseconds."""
    micros = value if isinstance(value, int) else to_micros(value)
    return F.timestamp_micros(F.lit(micros))


def minus(value: datetime | int, span: timedelta) -> Column:
    """TIMESTAMP literal `value - span`, folded to a constant by the optimizer."""
    micros = value if isinstance(value, int) else to_micros(value)
    return instant(micros - _span_micros(span))


def _span_micros(span: timedelta) -> int:
    return (span.days * 86_400 + span.seconds) * 1_000_000 + span.microseconds


def latest(df: DataFrame, column: str) -> int | None:
    """Greatest value of a TIMESTAMP column as epoch microseconds.

    This is one scalar aggregate: only the maximum travels to the driver.
    Returns None on an empty table.
    """
    row = df.agg(F.max(F.unix_micros(F.col(column))).alias("m")).first()
    return None if row is None else row["m"]


def resolve_as_of(as_of: datetime | int | None, df: DataFrame, column: str) -> int | None:
    """Epoch microseconds of `as_of`, defaulting to the latest `column` of `df`."""
    if as_of is None:
        return latest(df, column)
    return as_of if isinstance(as_of, int) else to_micros(as_of)


def since(column: str | Column, as_of: int | None, span: timedelta | None) -> Column:
    """`column >= as_of - span` (no upper bound); all rows when span is None.

    With as_of None (an empty table to measure from) nothing is recent.
    """
    col = F.col(column) if isinstance(column, str) else column
    if span is None:
        return F.lit(True)
    if as_of is None:
        return F.lit(False)
    return col >= minus(as_of, span)
