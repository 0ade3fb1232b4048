"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted for an event time: date, a space or 'T', time.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """Read ``YYYY-MM-DD HH:MM:SS`` (or with ``T``) as a zone-less timestamp.

    Lenient: any other layout, an impossible calendar date or time, an
    empty string or NULL gives NULL instead of failing the job.
    """
    t = _col(text)
    return F.when(t.rlike(TIMESTAMP_TEXT_PATTERN),
                  F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed fractional days from ``start`` to ``end`` (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def purchase_year(ts: str | Column) -> Column:
    return F.year(_col(ts))


def purchase_hour(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def purchase_dow(ts: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def is_delayed(delay_days: str | Column) -> Column:
    """1 when the delivery was late (delay > 0); a missing delay counts as 0."""
    return F.when(_col(delay_days) > 0, F.lit(1)).otherwise(F.lit(0))


def is_canceled(status: str | Column, canceled_value: str = "canceled") -> Column:
    """1 when the status is exactly ``canceled`` (case and spaces count)."""
    return F.when(_col(status) == F.lit(canceled_value), F.lit(1)).otherwise(F.lit(0))


def total_to_value_ratio(total: str | Column, value: str | Column) -> Column:
    """Order total over payment value; NULL on a zero or missing divisor."""
    return F.try_divide(_col(total), F.when(_col(value) != 0, _col(value)))
