"""Event time and calendar expressions. Results are in UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmart.functions.columns import ColumnOrName, as_column, parse_digits

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY


def epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to Unix epoch seconds. Naive datetimes are treated as UTC."""
    return int(dt.replace(tzinfo=dt.tzinfo or timezone.utc).timestamp())


def event_time(raw_timestamp: ColumnOrName) -> Column:
    """Parse the tracker's epoch seconds as a timestamp, or NULL for milliseconds and bad input."""
    return F.timestamp_seconds(parse_digits(raw_timestamp, max_digits=10))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def week_start(date: ColumnOrName) -> Column:
    """Return the Sunday on or before the date."""
    return F.date_sub(date, F.dayofweek(date) - 1)


def date_key(date: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast(
        "bigint"
    )


def calendar_columns(date: ColumnOrName) -> list[Column]:
    """Build the columns of the date dimension.

    Weeks start on Sunday, and the days before a year's first Sunday are week 0. This differs from
    the ISO week returned by `weekofyear`.
    """
    week = F.floor((F.dayofyear(date) + 7 - F.dayofweek(date)) / 7)
    return [
        date_key(date).alias("date_key"),
        as_column(date).alias("full_date"),
        F.year(date).cast("bigint").alias("year"),
        F.quarter(date).cast("bigint").alias("quarter"),
        F.month(date).cast("bigint").alias("month"),
        F.date_format(date, "MMMM").alias("month_name"),
        week.alias("week_of_year"),
        F.dayofmonth(date).cast("bigint").alias("day_of_month"),
        F.dayofweek(date).cast("bigint").alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
    ]
