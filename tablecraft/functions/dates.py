"""Date and time expressions that are independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.columns import ColumnOrName, column

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# Northern hemisphere meteorological seasons: three months each, starting in December.
SEASONS = ["Winter", "Spring", "Summer", "Autumn"]

SECONDS_PER_HOUR = 3600
_HOUR_MS = 1000 * SECONDS_PER_HOUR
_DAY_MS = 24 * _HOUR_MS
# The Gregorian calendar repeats every 400 years, and so do time zone rules.
_GREGORIAN_CYCLE_MS = 146_097 * _DAY_MS
# Timestamps are 64-bit microsecond counts, covering about 292,000 years before and after 1970.
_MAX_TIMESTAMP_MS = 2**63 // 1000


def epoch_ms_to_timestamp(epoch_ms: ColumnOrName, step_seconds: int = 1) -> Column:
    """Convert epoch milliseconds to UTC ``timestamp_ntz``, floored to ``step_seconds`` intervals.

    Non-null input returns null only if it is outside the timestamp range.
    """
    value = column(epoch_ms)
    floored_ms = F.try_subtract(value, F.pmod(value, 1000 * step_seconds))
    millis = F.when(
        floored_ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), floored_ms
    )
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 MILLISECOND") * millis
    )


def hour_of_day(epoch_ms: ColumnOrName, time_zone: str = "UTC") -> Column:
    """Return the local hour (0-23) in ``time_zone``, even for times outside the timestamp range."""
    ms = column(epoch_ms)
    if time_zone == "UTC":
        return (F.pmod(ms, _DAY_MS) / _HOUR_MS).cast("int")
    wrapped = (
        ms % _GREGORIAN_CYCLE_MS + F.signum(ms).cast("bigint") * _GREGORIAN_CYCLE_MS
    )
    safe_ms = F.when(
        ms.between(-_GREGORIAN_CYCLE_MS, _GREGORIAN_CYCLE_MS), ms
    ).otherwise(wrapped)
    return F.hour(
        F.convert_timezone(
            F.lit("UTC"), F.lit(time_zone), epoch_ms_to_timestamp(safe_ms)
        )
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse strict ``yyyy-MM-dd``. Other formats and invalid dates like 30 February return null."""
    value = column(text)
    return F.when(value.rlike(r"^\d{4}-\d{2}-\d{2}\z"), value.try_cast("date"))


def time_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Extract hour, day, ISO week, month, calendar year and weekday (Sunday=0 to Saturday=6)."""
    value = column(timestamp)
    return {
        "hour": F.hour(value),
        "day": F.dayofmonth(value),
        "week": F.weekofyear(value),
        "month": F.month(value),
        "year": F.year(value),
        "weekday": F.dayofweek(value) - 1,
    }


def season(date: ColumnOrName) -> Column:
    """Return the season: Winter (December to February), Spring, Summer or Autumn."""
    return F.get(F.lit(SEASONS), (F.month(column(date)) % 12 / 3).cast("int"))


def weekend_flag(date: ColumnOrName) -> Column:
    """Return ``Yes`` for Saturday and Sunday, and ``No`` for other days."""
    weekday = F.weekday(column(date))
    return F.when(weekday >= 5, "Yes").when(weekday < 5, "No")


def calendar_features(date: ColumnOrName) -> dict[str, Column]:
    """Derive year, day of year, month, full English month name, season and weekend flag."""
    value = column(date)
    return {
        "year": F.year(value),
        "day_of_year": F.dayofyear(value),
        "month": F.month(value),
        "month_name": F.get(F.lit(MONTH_NAMES), F.month(value) - 1),
        "season": season(value),
        "weekend": weekend_flag(value),
    }
