"""UTC timestamp arithmetic, computed on epoch microseconds to avoid daylight saving time effects."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickweir.defaults import DAY
from tickweir.functions import to_column

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Epoch millisecond bounds for years 1 to 9999, the range representable as an ISO-8601 string.
MIN_MILLIS = -62_135_596_800_000
MAX_MILLIS = 253_402_300_799_999

# Matches extended (all separators) or basic (no separators) ISO-8601 format.
# Groups: year, month, day, hour, minute, optional second and fraction, and UTC offset.
_ZONED_ISO_PATTERN = (
    r"\A(?=\d{4}-\d\d-\d\d[T ]\d\d:\d\d\D|\d{8}T\d{4}[^:])"
    r"(\d{4})-?(\d\d)-?(\d\d).(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_to(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, micros(interval)))


def ceil_to(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(epoch_micros + F.pmod(-epoch_micros, micros(interval)))


def period_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the ``interval``-long period containing the timestamp. Period 0 starts at the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, micros(interval)),
        F.lit(micros(interval)),
    )


def period_start(index: Column | str, interval: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(to_column(index) * micros(interval))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY))


def from_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside years 1 to 9999."""
    return F.when(
        to_column(millis).between(MIN_MILLIS, MAX_MILLIS), F.timestamp_millis(millis)
    )


def to_iso(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2024-01-01T00:00:00.123000+00:00``, omitting the fraction for whole seconds."""
    epoch_micros = F.unix_micros(timestamp)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    datetime_str = F.replace(
        F.timestamp_add("MICROSECOND", epoch_micros, epoch).cast("string"),
        F.lit(" "),
        F.lit("T"),
    )
    length = F.when(F.pmod(epoch_micros, 1_000_000) == 0, 19).otherwise(26)
    return F.concat(F.rpad(datetime_str, length, "0"), F.lit("+00:00"))


def from_iso(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with a UTC offset, returning null for any other string."""
    text = to_column(text)
    normalized = F.replace(
        F.regexp_replace(text, _ZONED_ISO_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"),
        F.lit(":."),
        F.lit(":00."),
    )
    return F.when(
        text.rlike(_ZONED_ISO_PATTERN),
        F.coalesce(text.try_cast("timestamp"), normalized.try_cast("timestamp")),
    )
