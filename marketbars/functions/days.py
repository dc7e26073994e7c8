"""UTC date helpers. They use integer arithmetic, so the session time zone has no effect."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, least, lit, pmod, substring_index, unix_date

from marketbars.functions.numbers import floor_div

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Monday 1970-01-05, in days since the Unix epoch.
FIRST_MONDAY = 4

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def day_of(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    epoch_days = f"try_subtract({epoch_ms}, pmod({epoch_ms}, {DAY_MS})) div {DAY_MS}"
    return expr(f"date_from_unix_date(try_cast({epoch_days} AS int))")


def month_of(epoch_ms: str) -> Column:
    """Convert epoch milliseconds to a UTC month, formatted as `yyyy-MM`."""
    return substring_index(day_of(epoch_ms).cast("string"), "-", 2)


def start_ms(day: Column | str) -> Column:
    """Return the start of a day (00:00:00.000 UTC) in epoch milliseconds."""
    return unix_date(day).cast("bigint") * DAY_MS


def end_ms(day: Column | str) -> Column:
    """Return the end of a day (23:59:59.999 UTC) in epoch milliseconds."""
    return start_ms(day) + (DAY_MS - 1)


def parse_day(date_str: str) -> Column:
    """Parse a strict `yyyy-MM-dd` string, returning null if it is not a valid date."""
    return expr(
        rf"IF({date_str} RLIKE r'\A(?!0000){DAY_PATTERN}\z', try_cast({date_str} AS date), NULL)"
    )


def format_date_range(separator: str) -> Column:
    """Concatenate the `from_day` and `to_day` columns with `separator`."""
    return expr(f"concat(string(from_day), {separator!r}, string(to_day))")


def weekdays_before(day: Column) -> Column:
    """Return a running count of weekdays (Monday to Friday). Subtract two counts for the weekdays between dates."""
    day_offset = unix_date(day) - FIRST_MONDAY
    return floor_div(day_offset, 7) * 5 + least(pmod(day_offset, lit(7)), lit(5))


def years_before(day: date, years: int) -> date:
    """Subtract `years` from a date. 29 February rolls over to 1 March if the target year is not a leap year."""
    return date(day.year - years, day.month, 1) + timedelta(days=day.day - 1)
