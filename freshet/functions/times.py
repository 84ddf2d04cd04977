"""Date and time helpers that use UTC regardless of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.functions.reuse import reusable

FIVE_SECONDS = timedelta(seconds=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. A naive ``dt`` is interpreted as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - EPOCH)))


def day_literal(day: date) -> Column:
    """Return a date literal. Plain ``lit`` fails on years before 1000, which uninitialized clocks produce."""
    return F.lit(day.isoformat()).cast("date")


@reusable
def processing_time() -> Column:
    """Return the query's current timestamp, truncated to milliseconds."""
    return F.date_trunc("millisecond", F.current_timestamp())


def shift_timestamp(time: Column | str, offset: timedelta) -> Column:
    """Shift ``time`` by ``offset``, which may be negative."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(offset))


@reusable
def window_start(time: Column | str, size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window ``[start, start + size)`` containing ``time``."""
    if size <= timedelta(0):
        raise ValueError(f"a window must be longer than zero, got {size}")
    epoch_micros = F.unix_micros(time)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(size)))
    )


@reusable
def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def is_on_dates(time: str, dates: Collection[date]) -> Column:
    """Return true if ``time`` falls on one of the UTC ``dates``. Uses ranges to allow Parquet predicate pushdown."""
    epoch_days = {(day - EPOCH.date()).days for day in dates}
    starts = sorted(
        epoch_day for epoch_day in epoch_days if epoch_day - 1 not in epoch_days
    )
    ends = sorted(
        epoch_day + 1 for epoch_day in epoch_days if epoch_day + 1 not in epoch_days
    )

    def midnight(epoch_day: int) -> Column:
        return F.timestamp_micros(F.lit(epoch_day * to_micros(DAY)))

    value = F.col(time)
    ranges = [
        (value >= midnight(start)) & (value < midnight(end))
        for start, end in zip(starts, ends, strict=True)
    ]
    while len(ranges) > 1:
        # Combine pairwise to keep the expression tree shallow.
        ranges = [*ranges[2:], ranges[0] | ranges[1]]
    return ranges[0] if ranges else F.lit(False)


@reusable
def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(time) / HOUR.total_seconds()), F.lit(24)).cast(
        "int"
    )


@reusable
def utc_text(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    millis = F.pmod(F.unix_millis(time), F.lit(1000))
    return F.concat(
        timestamp_ntz.cast("string"), F.lit("."), F.lpad(millis.cast("string"), 3, "0")
    )


def parse_utc(text: Column, max_fraction_digits: int | None = None) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with optional fractional seconds, as a UTC timestamp.

    Other formats and invalid timestamps return null; a plain cast would accept many of them.
    """
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{{1,{max_fraction_digits or ''}}})?\z"
    return F.when(text.rlike(pattern), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / 1e6
