"""Text formatting and white-space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: ASCII and Unicode white space
# plus the information separators U+001C..U+001F.
WHITESPACE_CLASS = (
    "[\\t\\n\\u000B\\f\\r \\u001C-\\u001F\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def fixed(col: Column, decimals: int) -> Column:
    """Number as text with `decimals` places, rounded half to even on the
    exact double and without thousands separators; NULL stays NULL."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return F.call_function("format_number", col.cast("double"), F.lit(pattern))


def percent(col: Column, decimals: int = 2) -> Column:
    """Fraction as a percentage: 0.25 -> '25.00%'."""
    return F.concat(fixed(col.cast("double") * F.lit(100.0), decimals), F.lit("%"))


def or_na(text: Column) -> Column:
    """Render NULL as 'n/a'."""
    return F.coalesce(text, F.lit("n/a"))


def utc_text(col: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """TIMESTAMP as UTC text; fractions of a second are cut, not rounded.

    date_format renders in the session time zone, so sessions must run in UTC
    (see pulsemark.session)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, pattern)
