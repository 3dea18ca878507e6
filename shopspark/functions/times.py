"""Timestamps without time zone.

Raw times are text ``YYYY-MM-DD HH:MM:SS`` naming a wall-clock time. They are
parsed to ``timestamp_ntz`` so no session time zone ever shifts them, and any
other text fails the job instead of silently becoming null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_SHAPE = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_EPOCH = _dt.datetime(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, name: str | None = None) -> Column:
    """Parse text to ``timestamp_ntz``; null stays null, malformed or impossible text raises."""
    s = _as_col(c)
    label = name or (c if isinstance(c, str) else "time")
    parsed = F.when(s.rlike(_TIME_SHAPE), s.try_cast("timestamp_ntz"))
    bad = F.raise_error(F.concat(F.lit(f"malformed time in {label}: "), s))
    return F.when(s.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(F.coalesce(parsed, bad))


def epoch_ntz() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def to_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` (bigint)."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _as_col(c))


def add_micros(micros: Column) -> Column:
    """Inverse of :func:`to_micros`."""
    return F.timestamp_add("MICROSECOND", micros.cast("bigint"), epoch_ntz())


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down (not calendar days)."""
    diff = F.timestamp_diff("MICROSECOND", _as_col(start), _as_col(end))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")
