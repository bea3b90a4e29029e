"""Time expressions that never depend on the session time zone.

The air feed writes its hour as Korean wall-clock text ('yyyy-MM-dd HH:mm'),
with midnight sometimes written as '24:00' of the previous day.  Search and
form tables carry UTC instants and are reported by the Korean calendar day.
Every helper here works on epoch microseconds, so the same instant and the
same calendar day come out whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TZ = "Asia/Seoul"

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

_WALL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_text_to_instant(text: Column | str, tz: str = FEED_TZ) -> Column:
    """Parse 'yyyy-MM-dd HH:mm' wall-clock text of ``tz`` into a timestamp.

    Hour 24 with minute 00 means 00:00 of the next day.  Any other text,
    an impossible date or an out-of-range hour or minute gives null.
    """
    t = _col(text)
    shaped = t.rlike(_WALL_TIME_PATTERN)
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    # try_cast: Spark may evaluate these before the shape test that guards them.
    hour = F.substring(t, 12, 2).try_cast("int")
    minute = F.substring(t, 15, 2).try_cast("int")
    valid = (
        shaped
        & day.isNotNull()
        & (((hour <= 23) & (minute <= 59)) | ((hour == 24) & (minute == 0)))
    )
    wall_micros = (
        F.unix_date(day).cast("bigint") * F.lit(_MICROS_PER_DAY)
        + hour.cast("bigint") * F.lit(_MICROS_PER_HOUR)
        + minute.cast("bigint") * F.lit(_MICROS_PER_MINUTE)
    )
    instant = F.to_utc_timestamp(F.timestamp_micros(wall_micros), tz)
    return F.when(valid, instant)


def wall_micros(ts: Column | str, tz: str = FEED_TZ) -> Column:
    """Wall-clock reading of instant ``ts`` in ``tz``, as epoch microseconds."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def local_date(ts: Column | str, tz: str = FEED_TZ) -> Column:
    """Calendar date of instant ``ts`` in ``tz``."""
    days = F.floor(wall_micros(ts, tz) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day(ts: Column | str) -> Column:
    """UTC day of an instant as text, the same in every session time zone; "none" for null."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.coalesce(day.cast("string"), F.lit("none"))


def local_hour(ts: Column | str, tz: str = FEED_TZ) -> Column:
    """Hour of day, 0 to 23, of instant ``ts`` in ``tz``."""
    in_day = F.pmod(wall_micros(ts, tz), F.lit(_MICROS_PER_DAY))
    return F.floor(in_day / F.lit(_MICROS_PER_HOUR)).cast("int")


def local_hour_start(ts: Column | str, tz: str = FEED_TZ) -> Column:
    """Instant at which the ``tz`` wall-clock hour holding ``ts`` began."""
    w = wall_micros(ts, tz)
    start = w - F.pmod(w, F.lit(_MICROS_PER_HOUR))
    return F.to_utc_timestamp(F.timestamp_micros(start), tz)


def month_text(day: Column | str) -> Column:
    """'yyyy-MM' of a date column (dates carry no time zone)."""
    d = _col(day)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def week_monday(day: Column | str) -> Column:
    """Monday that starts the ISO week of a date."""
    d = _col(day)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def month_first(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def day_bounds_utc(start: str, end: str, tz: str = FEED_TZ) -> tuple[_dt.datetime | None, _dt.datetime | None]:
    """UTC instants [lo, hi) covering the ``tz`` calendar days start..end.

    A bound outside the years 1 to 9999 is None: there is nothing beyond it.

    Used to add a range predicate on a raw timestamp column that Parquet can
    use to skip row groups, next to the exact calendar-day filter.
    """
    zone = ZoneInfo(tz)

    def midnight(day: str, later: int) -> _dt.datetime | None:
        try:
            return _dt.datetime.combine(_dt.date.fromisoformat(day) + _dt.timedelta(days=later), _dt.time(), zone).astimezone(_dt.timezone.utc)
        except OverflowError:
            return None

    return midnight(start, 0), midnight(end, 1)
