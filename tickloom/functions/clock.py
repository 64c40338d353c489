"""Time buckets and market hours.

Everything here is arithmetic on epoch microseconds, so no result depends on the session's
time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    current_timestamp,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HALF_HOUR = 30 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The regular session: 09:30 up to 16:00 in New York, Monday to Friday.
EXCHANGE_ZONE = "America/New_York"
SESSION_OPEN = 9 * HOUR + HALF_HOUR
SESSION_LENGTH = 6 * HOUR + HALF_HOUR
SESSION_SLOTS = SESSION_LENGTH // HALF_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(moment: datetime | date) -> int:
    """Epoch microseconds of a moment. Dates and naive times are taken as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    return (moment - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(moment: datetime | date | None) -> Column:
    """A timestamp constant; ``None`` stands for the time at which the query runs."""
    if moment is None:
        return current_timestamp()
    return timestamp_micros(lit(epoch_micros(moment)))


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """``time`` moved by a number of microseconds."""
    return timestamp_micros(unix_micros(time) + micros)


def floor_div(value: Column, width: Column | int) -> Column:
    """Integer division that rounds down, also for negative values."""
    width = lit(width)
    return call_function("div", value - pmod(value, width), width)


def bucket_index(time: Column | str, width: int) -> Column:
    """Number of the ``width``-long interval, counted from the epoch, that holds ``time``."""
    return floor_div(unix_micros(time), width)


def bucket_start(time: Column | str, width: Column | int) -> Column:
    """Start of the ``width``-long interval that holds ``time``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(width)))


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of ``time``."""
    return date_from_unix_date(bucket_index(time, DAY).cast("int"))


def get_time_range(rows: DataFrame, time: str) -> tuple[int, int] | None:
    """The earliest and the latest time in epoch microseconds, if there are rows."""
    first, last = rows.agg(F.min(unix_micros(time)), F.max(unix_micros(time))).first()
    return None if first is None else (first, last)


def is_between(time: str, first: int, last: int) -> Column:
    """Whether ``time`` lies from ``first`` to ``last`` epoch microseconds, as a scan filter."""
    return col(time).between(*(timestamp_micros(lit(end)) for end in (first, last)))


def is_market_open(time: Column | str) -> Column:
    """Whether ``time`` lies within market hours, following daylight saving."""
    weekday = F.weekday(_exchange_date(time)) < 5
    return weekday & _micros_since_open(time).between(0, SESSION_LENGTH - 1)


def session_elapsed_fraction(time: Column | str) -> Column:
    """How much of the day's session has passed: 0 at the open and 1 at the close."""
    return _micros_since_open(time) / SESSION_LENGTH


def filter_to_session(rows: DataFrame, time: str) -> DataFrame:
    """Keep the rows inside market hours and add ``session_date``, ``session_start``, ``slot``.

    ``slot`` numbers the session's half hours from 0. Sessions start and end on UTC half hours,
    so callers aggregate to half hours or minutes first and convert zones on far fewer rows.
    """
    return rows.filter(is_market_open(time)).withColumns(
        {
            "session_date": _exchange_date(time),
            "session_start": add_micros(time, -_micros_since_open(time)),
            "slot": floor_div(_micros_since_open(time), HALF_HOUR).cast("int"),
        }
    )


def _exchange_date(time: Column | str) -> Column:
    return utc_date(from_utc_timestamp(time, EXCHANGE_ZONE))


def _micros_since_open(time: Column | str) -> Column:
    wall_clock = unix_micros(from_utc_timestamp(time, EXCHANGE_ZONE))
    return pmod(wall_clock, lit(DAY)) - SESSION_OPEN
