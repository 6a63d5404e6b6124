"""Stable row ids.

Ids minted by this library are a pure function of a row's natural key: the
same key gets the same id in every run, in any partitioning and on any subset
of the input, so replays and upserts never mint new ids.  They start at 2**62, so
they never meet ids from an external sequence below that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINTED_ID_BASE = 1 << 62


def _part(col: Column) -> Column:
    """Encode one key part as `<length>:<text>`, or `~` for NULL."""
    text = col.cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def key_part(col: str | Column, timestamp: bool = False) -> Column:
    """A key part; timestamps are encoded as epoch microseconds."""
    c = F.col(col) if isinstance(col, str) else col
    if timestamp:
        c = F.unix_micros(c)
    return c


def mint_id(kind: str, *parts: Column) -> Column:
    """BIGINT id of (kind, parts...), stable across runs."""
    encoded = F.concat_ws("|", F.lit(kind), *[_part(p) for p in parts])
    digest = F.substring(F.md5(encoded), 1, 15)
    return (F.conv(digest, 16, 10).cast("bigint") + F.lit(MINTED_ID_BASE)).alias("id")


def metric_id(service: str | Column = "service", window_start: str | Column = "window_start") -> Column:
    """Id of a one-minute metric window: the minute's number in 26 bits, then 36
    bits of the service's digest.  Windows of different minutes never share an
    id; only services can collide, so the chance doesn't grow with the history."""
    minute = F.pmod(F.floor(F.unix_micros(key_part(window_start)) / 60_000_000), F.lit(1 << 26))
    digest = F.conv(F.substring(F.md5(_part(key_part(service))), 1, 9), 16, 10).cast("bigint")
    return (F.shiftleft(F.coalesce(minute, F.lit(0)).cast("bigint"), 36) + digest + F.lit(MINTED_ID_BASE)).alias("id")
