"""Date and time arithmetic on wall-clock (``timestamp_ntz``) values.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` all convert through the session time zone, where a DST
transition would shift a trip or change its duration. These helpers are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    elt,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    trunc,
    unix_date,
    weekday,
)

# English day names, in ``dayofweek`` order.
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit(moment)`` would apply the system time zone."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def hours(num_hours: int | Column) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))


def to_calendar_date(moment: Column) -> Column:
    """Cast a timestamp or timestamp string to a date."""
    return moment.cast("date")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(moment).cast("timestamp_ntz") + hours(hour(moment))


def minute_number(moment: Column) -> Column:
    """Return minutes since the Unix epoch, rounded down, as a cheap key that preserves time order."""
    return (
        unix_date(to_calendar_date(moment)).cast("long") * 1440
        + hour(moment) * 60
        + minute(moment)
    )


def minute_number_to_timestamp(epoch_minute: int) -> Column:
    """Convert a ``minute_number`` value to the timestamp at the start of that minute."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '{epoch_minute:d}' MINUTE"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a double with microsecond precision."""
    return (end - start).cast("decimal(20,6)").cast("double")


def weekday_name(day: Column) -> Column:
    """Return the full English weekday name, regardless of locale."""
    return elt(dayofweek(day), *map(lit, WEEKDAY_NAMES))


def is_weekend(day: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5
