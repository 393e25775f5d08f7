"""Date parsing and UTC time bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgweave.functions.text import ColumnOrName, matches

# Date range of a nanosecond timestamp. Out-of-range dates, such as 0001-01-01, are placeholders.
FIRST_DAY, LAST_DAY = "1677-09-22", "2262-04-11"

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def parse_date(name: str) -> Column:
    """Parse a strict yyyy-MM-dd date. Return null if it is malformed, invalid or out of range."""
    text = F.col(name)
    is_plausible = matches(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}") & text.between(
        FIRST_DAY, LAST_DAY
    )
    return F.when(is_plausible, text.try_cast("date"))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the number of complete `bucket_seconds` intervals since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the start date (Monday) of the timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")
