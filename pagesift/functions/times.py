"""UTC calendar expressions that do not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)


def microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of the given duration between the epoch and the timestamp."""
    micros = unix_micros(timestamp)
    period_micros = lit(microseconds(duration))
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(period_number(timestamp, duration) * microseconds(duration))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))
