"""Date and timestamp expressions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    octet_length,
    pmod,
    substring,
    unix_date,
    unix_micros,
    when,
)

from lodgeclime.functions.columns import ColumnOrName, as_column

# Durations in microseconds, the unit of `unix_micros`.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date (year 0001 or later), returning null for anything else.

    A plain cast also accepts `2024-1-5` or a time component. The format check runs on every
    reading, so it avoids a regex, which would cost more than the rest of the scan.
    """
    text = as_column(text)
    has_dashes = (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    ends_in_digit = text.substr(10, 1).between("0", "9")
    is_iso_format = (
        (octet_length(text) == 10) & (text >= "0001") & has_dashes & ends_in_digit
    )
    return when(is_iso_format, text.try_cast("date"))


def year_month(date: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return substring(as_column(date).cast("string"), 1, 7)


def day_number(micros: Column) -> Column:
    """Convert epoch microseconds to days since 1970-01-01 UTC, rounding down."""
    return ((micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")


def to_utc_date(instant: ColumnOrName) -> Column:
    return date_from_unix_date(day_number(unix_micros(instant)))


def hours_since_midnight(date: ColumnOrName, instant: ColumnOrName) -> Column:
    """Return the fractional hours from 00:00 UTC on `date` to `instant`."""
    return (
        unix_micros(instant) - unix_date(date).cast("long") * MICROS_PER_DAY
    ) / MICROS_PER_HOUR
