"""Date and time expressions, evaluated in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
)

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

# Pensions are paid on the 20th of each month, or the day before if the 20th is a Friday.
PENSION_DAY_OF_MONTH = 20
FRIDAY = 4


def floor_to_units(micros: Column, unit_micros: int) -> Column:
    """Convert microseconds to a whole number of units using floor division."""
    return call_function("div", micros - pmod(micros, unit_micros), lit(unit_micros))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_to_units(unix_micros(timestamp), DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor_to_units(unix_micros(timestamp), HOUR), 24).cast("int")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_micros(floor_to_units(unix_micros(timestamp), HOUR) * HOUR)


def reference_pension_date(date: Column) -> Column:
    """Return the previous month's pension pay date, or two months back if ``date`` is the 1st."""
    month_start = add_months(trunc(date_sub(date, 1), "month"), -1)
    due_date = date_add(month_start, PENSION_DAY_OF_MONTH - 1)
    return date_sub(due_date, (weekday(due_date) == FRIDAY).cast("int"))
