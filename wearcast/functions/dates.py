"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Serial numbers in Excel's 1900 date system: the Unix epoch, the nonexistent 1900-02-29 (Excel
# treats 1900 as a leap year), and the first day after the year 9999.
EPOCH_SERIAL = 25_569
PHANTOM_LEAP_DAY_SERIAL = 60
END_SERIAL = 2_958_466


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def to_utc_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.trunc(to_utc_date(timestamp), "month")


def from_date_serial(serial: Column) -> Column:
    """Convert an Excel date serial to a UTC timestamp rounded to seconds; null if out of range."""
    days = serial - EPOCH_SERIAL + (serial < PHANTOM_LEAP_DAY_SERIAL).cast("int")
    seconds = F.floor(days * SECONDS_PER_DAY + 0.5)
    return F.when((serial >= 0) & (serial < END_SERIAL), F.timestamp_seconds(seconds))
