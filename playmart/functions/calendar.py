"""Date and timestamp helpers that represent event times as UTC wall-clock values.

These helpers use ``timestamp_ntz`` or ``date`` and avoid ``date_trunc``, ``timestamp_diff`` and
``timestamp_millis``, which depend on the session time zone and shift values that fall in a daylight-saving gap.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MS_PER_DAY = SECONDS_PER_DAY * 1000

# The timestamp_ntz range (about 292,000 years either side of 1970), minus a year of headroom for adding windows.
MAX_EPOCH_MS = (1 << 63) // 1000 - 366 * MS_PER_DAY
MIN_EPOCH_MS = -MAX_EPOCH_MS


def date_to_epoch_ms(day: date) -> int:
    """Return midnight UTC of ``day`` in epoch milliseconds."""
    return int(datetime(day.year, day.month, day.day, tzinfo=UTC).timestamp()) * 1000


def start_of_day(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def is_valid_epoch_ms(epoch_ms: Column) -> Column:
    return epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def year_fits_smallint(epoch_ms: Column) -> Column:
    """Check whether the year fits a smallint (-32768 to 32767). The bounds use the 400-year Gregorian cycle."""
    cycle_ms = 146_097 * MS_PER_DAY
    return epoch_ms.between(
        date_to_epoch_ms(date(2032, 1, 1)) - 87 * cycle_ms,
        date_to_epoch_ms(date(1968, 1, 1)) + 77 * cycle_ms - 1,
    )


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down so that buckets have the same width before and after the epoch."""
    return truncating_divide(dividend - F.pmod(dividend, divisor), divisor)


def from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, _epoch())


def to_epoch_seconds(timestamp: Column) -> Column:
    return (timestamp - _epoch()).cast("bigint")


def epoch_ms_to_truncated_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating toward zero to whole seconds."""
    return F.when(
        is_valid_epoch_ms(epoch_ms),
        from_epoch_seconds(truncating_divide(epoch_ms, 1000)),
    )


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp with millisecond precision."""
    return F.when(
        is_valid_epoch_ms(epoch_ms), F.timestamp_add("MILLISECOND", epoch_ms, _epoch())
    )


def epoch_ms_to_date(epoch_ms: Column) -> Column:
    return F.when(
        is_valid_epoch_ms(epoch_ms),
        F.date_from_unix_date(floor_divide(epoch_ms, MS_PER_DAY).cast("int")),
    )


def hour_start(timestamp: Column, hours: int = 1) -> Column:
    """Truncate ``timestamp`` to the start of its bucket of ``hours`` hours, with buckets aligned to midnight."""
    hour = F.hour(timestamp)
    return F.timestamp_add(
        "HOUR", hour - hour % hours, timestamp.cast("date").cast("timestamp_ntz")
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    return F.trunc(timestamp.cast("date"), "week")


def extract_date_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the hour, day of month, ISO week, month, calendar year and weekday (Sunday is 0).

    The year is null if it overflows a smallint.
    """
    parts = {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": F.dayofweek(timestamp) - 1,
    }
    return {name: part.try_cast("smallint") for name, part in parts.items()}


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
