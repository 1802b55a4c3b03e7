"""Date and time arithmetic on `timestamp_ntz` values in UTC.

Unlike Spark's `date_trunc` and `date_format`, these do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def timestamp_literal(text: str) -> Column:
    """Create a UTC timestamp literal from a string like `2024-03-25` or `2024-03-25 06:00:00`."""
    return F.lit(text).cast("timestamp_ntz")


def interval_seconds(seconds: int | Column) -> Column:
    """Create an interval to add to a timestamp or compare with a timestamp difference."""
    return F.expr("INTERVAL '1' SECOND") * seconds


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    is_rounded_up = (time < timestamp_literal("1970-01-01")) & (
        F.extract(F.lit("SECOND"), time) % 1 > 0
    )
    return F.unix_timestamp(time) - is_rounded_up.cast("int")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal("1970-01-01") + F.expr("INTERVAL 1 MICROSECOND") * micros


def time_bucket_index(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of `bucket_seconds` that contains `time`."""
    return F.floor(epoch_seconds(time) / bucket_seconds)


def time_bucket_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_literal("1970-01-01") + interval_seconds(
        bucket_index * bucket_seconds
    )


def week_start(time: Column) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    return F.trunc(F.to_date(time), "week")


def listen_date() -> Column:
    """Derive `listen_date` from `listen_time`."""
    return F.to_date("listen_time").alias("listen_date")


def listen_hour() -> Column:
    """Derive `listen_hour` (0 to 23) from `listen_time`."""
    return F.hour("listen_time").alias("listen_hour")
