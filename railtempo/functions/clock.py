"""Timestamp arithmetic that is independent of the session time zone.

Timestamps are `timestamp_ntz` values in UTC. Casting them to `timestamp`, as `unix_timestamp` and
`timestampdiff` do, would shift values near DST transitions in the session time zone, so these functions
use day-time intervals instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Paris"
MINUTE, HOUR, DAY = 60, 3600, 86400
MICROS_PER_SECOND = 1_000_000

# Minimum and maximum epoch seconds for the years 1 to 9999.
_EARLIEST = -62_135_596_800
_LATEST = 253_402_300_799
_TIMETABLE_TIME_PATTERN = r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch() -> Column:
    """Return the Unix epoch, which is also the default for snapshots with no header timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_interval(seconds: Column | str | int) -> Column:
    """Convert a number of seconds to an interval."""
    return F.expr("INTERVAL '1' SECOND") * _to_column(seconds)


def microsecond_interval() -> Column:
    """Return an interval of one microsecond, the smallest supported unit."""
    return F.expr("INTERVAL '0.000001' SECOND")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds, truncating any fractional part."""
    return F.call_function("div", interval, seconds_interval(1))


def from_epoch(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    seconds = _to_column(epoch_seconds)
    return F.when(
        seconds.between(_EARLIEST, _LATEST), epoch() + seconds_interval(seconds)
    )


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.call_function(
        "div", _to_column(timestamp) - epoch(), microsecond_interval()
    )


def slot(timestamp: Column | str, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    micros = epoch_micros(timestamp)
    width_micros = F.lit(width_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, width_micros), width_micros)


def local_time(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to local wall-clock time."""
    # With a constant zone, `from_utc_timestamp` resolves it once, whereas `convert_timezone` resolves it per row.
    local_timestamp = F.from_utc_timestamp(
        F.timestamp_micros(epoch_micros(timestamp)), LOCAL_ZONE
    )
    return epoch() + microsecond_interval() * F.unix_micros(local_timestamp)


def timetable_seconds(time: Column | str) -> Column:
    """Parse a GTFS time (`H:MM:SS` or `HH:MM:SS`) into seconds, or null if malformed. Hours may exceed 23."""
    text = _to_column(time)
    hours, minutes, seconds = (
        part.try_cast("bigint")
        for part in (
            F.substring_index(text, ":", 1),
            F.substring(text, -5, 2),
            F.substring(text, -2, 2),
        )
    )
    return F.when(
        text.rlike(_TIMETABLE_TIME_PATTERN), hours * HOUR + minutes * MINUTE + seconds
    )


def service_day_start(service_date: Column | str) -> Column:
    """Return the UTC timestamp that GTFS times are relative to: local noon minus 12 hours.

    This is local midnight, except on the two DST transition days each year.
    """
    local_noon = F.timestamp_seconds(
        F.unix_date(service_date).cast("bigint") * DAY + 12 * HOUR
    )
    return epoch() + seconds_interval(
        F.unix_seconds(F.to_utc_timestamp(local_noon, LOCAL_ZONE)) - 12 * HOUR
    )
