"""Display formats for headline figures.

Rounding is half to even on the exact value (``bround``) before formatting,
because ``format_string`` alone rounds half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fixed_text(col: Column | str, places: int) -> Column:
    """A number as fixed-point text with ``places`` decimals."""
    return F.format_string(f"%.{places}f", F.bround(_c(col).cast("double"), places))


def percent_text(rate: Column | str, places: int = 1) -> Column:
    """A rate such as 0.4035 as '40.4%'."""
    return F.concat(fixed_text(_c(rate).cast("double") * 100, places), F.lit("%"))


def currency_text(amount: Column | str, symbol: str = "$", places: int = 2) -> Column:
    """An amount as '$32.20'."""
    return F.concat(F.lit(symbol), fixed_text(amount, places))


def count_text(count: Column | str) -> Column:
    """An integer without thousands separators."""
    return _c(count).cast("bigint").cast("string")


def minute_text(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm' in the session time zone."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm")


def epoch_minute_text(seconds: Column | str) -> Column:
    """Epoch seconds as minute-resolution text."""
    return minute_text(F.timestamp_seconds(_c(seconds)))
