"""Date and timestamp functions that use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_date,
    month,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    trunc,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_YEAR = "(?!0000)[0-9]{4}"
_ISO_TIME = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z\z"
_DAY_FIRST_DATE = rf"[0-9]{{2}}-[0-9]{{2}}-{_YEAR}"
_PERIOD = rf"^({_DAY_FIRST_DATE}) - ({_DAY_FIRST_DATE}|open-ended)\z"
END_OF_TIME = "9999-12-31"


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide bucket containing ``time``, counted from the Unix epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(time, SECONDS_PER_DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(time), "month")


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(date) * 12 + month(date) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` result back to the first day of that month."""
    return make_date(
        floor(month_index / 12).cast("int"), (month_index % 12 + 1).cast("int"), lit(1)
    )


def iso_time(text: Column | str) -> Column:
    """A real time written like ``2025-07-01T04:10:56Z``, else null."""
    return regexp_substr(text, lit(_ISO_TIME)).try_cast("timestamp")


def parse_availability_period(text: Column | str) -> tuple[Column, Column]:
    """First and last day of ``01-07-2025 - 31-12-2025`` or ``01-07-2025 - open-ended``.

    An open-ended period lasts until ``END_OF_TIME``. Other texts and impossible dates give null.
    """
    start_text, end_text = (regexp_extract(text, _PERIOD, group) for group in (1, 2))
    end_date = when(end_text == "open-ended", lit(END_OF_TIME).cast("date")).otherwise(
        _parse_day_first_date(end_text)
    )
    return _parse_day_first_date(start_text), end_date


def _parse_day_first_date(text: Column) -> Column:
    return regexp_replace(text, "(..)-(..)-(....)", "$3-$2-$1").try_cast("date")
