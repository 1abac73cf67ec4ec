"""Calendar arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

Spark's ``date_trunc``, ``date_format`` and ``to_timestamp`` convert through the session time zone, which shifts
times that fall into a daylight-saving gap. These functions do not, so results are the same in every time zone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numeric import as_column

MICROS_PER_SECOND = 1_000_000

# Regexes for "M/d/yyyy H:mm" and "yyyy-MM-dd HH:mm:ss". Year 0000 is rejected because the calendar has no year 0.
US_TIMESTAMP_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4} \d{1,2}:\d{2}\z"
ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """Return the date of a timestamp."""
    return as_column(time).cast("date")


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(day_of(time), "week")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return _start_of_day(day_of(time)) + F.make_dt_interval(hours=F.hour(time))


def epoch_micros(time: Column | str) -> Column:
    """Return the microseconds since 1970-01-01 00:00 in wall-clock time."""
    time = as_column(time)
    minutes = (
        F.unix_date(day_of(time)).cast("long") * 24 + F.hour(time)
    ) * 60 + F.minute(time)
    micros = (F.extract(F.lit("SECOND"), time) * MICROS_PER_SECOND).cast("long")
    return minutes * 60 * MICROS_PER_SECOND + micros


def in_lookback_window(time: Column | str, as_of: date, days: int) -> Column:
    """Return true if ``time`` falls within the ``days`` full days before ``as_of``, excluding ``as_of`` itself."""
    time = as_column(time)
    return (time >= timestamp_literal(as_of - timedelta(days))) & (
        time < timestamp_literal(as_of)
    )


def calendar_fields(day: Column | str) -> dict[str, Column]:
    """Return the year, quarter, month, day of month, ISO week number and weekday (Monday is 0) of a date."""
    return {
        "calendar_year": F.year(day),
        "quarter_no": F.quarter(day),
        "month_no": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "iso_week": F.weekofyear(day),
        "weekday_no": F.weekday(day),
    }


def parse_us_timestamp(text: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm``. Return null for any other format or an invalid timestamp."""
    text = as_column(text)
    date_part = F.substring_index(text, " ", 1)
    time_part = F.substring_index(text, " ", -1)
    month_and_day = F.replace(
        F.substring_index(date_part, "/", 2), F.lit("/"), F.lit("-")
    )
    reordered = F.concat(
        F.substring_index(date_part, "/", -1),
        F.lit("-"),
        month_and_day,
        F.lit(" "),
        time_part,
    )
    return F.when(text.rlike(US_TIMESTAMP_PATTERN), reordered.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``. Return null for any other format or an invalid timestamp."""
    text = as_column(text)
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


@dataclass(frozen=True)
class TimeGrain:
    """A calendar granularity that maps consecutive periods to consecutive integer indices."""

    number_of: Callable[[Column | str], Column]
    start_of: Callable[[Column], Column]


def _start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def _date_from_epoch_days(days: Column) -> Column:
    return F.date_from_unix_date(days.cast("int"))


TIME_GRAINS = {
    "hour": TimeGrain(
        lambda time: F.unix_date(day_of(time)) * 24 + F.hour(time),
        lambda index: timestamp_literal(date(1970, 1, 1))
        + F.make_dt_interval(hours=index.cast("int")),
    ),
    "day": TimeGrain(lambda time: F.unix_date(day_of(time)), _date_from_epoch_days),
    # The Unix epoch was a Thursday, so shift by three days to start weeks on Monday.
    "week": TimeGrain(
        lambda time: F.floor((F.unix_date(day_of(time)) + 3) / 7),
        lambda index: _date_from_epoch_days(index * 7 - 3),
    ),
    "month": TimeGrain(
        lambda time: (F.year(time) - 1970) * 12 + F.month(time) - 1,
        lambda index: F.add_months(_date_from_epoch_days(F.lit(0)), index.cast("int")),
    ),
}


def get_time_grain(name: str) -> TimeGrain:
    """Look up a time grain by name: ``hour``, ``day``, ``week`` or ``month``."""
    if name not in TIME_GRAINS:
        raise ValueError(f"grain must be one of {', '.join(TIME_GRAINS)}, not {name!r}")
    return TIME_GRAINS[name]


def period_start(time: Column | str, grain: str) -> Column:
    """Return the start of the period: a timestamp for the ``hour`` grain, otherwise a date."""
    time_grain = get_time_grain(grain)
    return time_grain.start_of(time_grain.number_of(time))
