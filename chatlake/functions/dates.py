"""Column expressions for message dates.

Raw dates count nanoseconds since 2001-01-01 00:00:00 UTC.  The conversion uses
a TIMESTAMP_NTZ literal plus an integer number of microseconds, which does not
depend on the session time zone (``timestamp_micros`` and ``date_format`` do).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_2001 = "2001-01-01 00:00:00"
# Seconds from 1970-01-01 to 2001-01-01.
EPOCH_2001_UNIX_SECONDS = 978307200
# A raw date equal to this is Unix time zero, which counts as unknown.
UNIX_ZERO_NS = -EPOCH_2001_UNIX_SECONDS * 1_000_000_000
UNKNOWN_DATE = "Unknown"
ONE_DAY_NS = 86_400 * 1_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(date_ns: Column | str) -> Column:
    """Whole microseconds of a nanosecond count, rounded toward minus infinity.

    The subtraction makes the value an exact multiple of 1000, and decimal
    division keeps all 19 digits exact (a double would not).
    """
    d = _col(date_ns)
    whole = (d - F.pmod(d, F.lit(1000))).cast("decimal(20,0)")
    return (whole / F.lit(1000)).cast("long")


def epoch_timestamp(date_ns: Column | str = "date_ns") -> Column:
    """The raw date as a TIMESTAMP_NTZ holding UTC wall time; NULL stays NULL."""
    return F.lit(EPOCH_2001).cast("timestamp_ntz") + floor_micros(date_ns) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def utc_wall_time(unix_micros: Column | str) -> Column:
    """Microseconds since 1970-01-01 UTC as a TIMESTAMP_NTZ of UTC wall time."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + _col(unix_micros) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def is_unknown_date(date_ns: Column | str = "date_ns") -> Column:
    """NULL, zero and Unix time zero are shown as unknown."""
    d = _col(date_ns)
    return d.isNull() | (d == 0) | (d == F.lit(UNIX_ZERO_NS))


def readable_date(date_ns: Column | str = "date_ns", tz: str = "UTC") -> Column:
    """'yyyy-MM-dd HH:mm:ss' in zone ``tz`` (fractions dropped), or 'Unknown'."""
    ts = epoch_timestamp(date_ns)
    if tz.upper() not in ("UTC", "Z", "GMT", "ETC/UTC"):
        ts = F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)
    formatted = F.substring(ts.cast("string"), 1, 19)
    return F.when(is_unknown_date(date_ns), F.lit(UNKNOWN_DATE)).otherwise(formatted)
