"""UTC calendar fields that do not depend on the session time zone.

Timestamps are instants; ``year`` and ``month`` read them in the session's
zone. Shifting the instant by the session zone first makes the fields those
of UTC whatever the session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_utc_wall_clock(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_year(ts: Column | str) -> Column:
    return F.year(_as_utc_wall_clock(ts))


def utc_month(ts: Column | str) -> Column:
    return F.month(_as_utc_wall_clock(ts))


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC wall-clock time 'YYYY-MM-DD HH:MM:SS'."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def utc_month_range(year: int, month: int) -> tuple[Column, Column]:
    """[start, end) instants of one UTC calendar month."""
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return (utc_instant(f"{year:04d}-{month:02d}-01 00:00:00"),
            utc_instant(f"{ny:04d}-{nm:02d}-01 00:00:00"))


def parse_utc(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' read as UTC; NULL when it does not parse."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")
