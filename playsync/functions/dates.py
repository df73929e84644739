"""Play dates: RFC 3339 text on the wire, epoch seconds in the cache."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zero time 0001-01-01T00:00:00Z in epoch seconds; it means "never played".
ZERO_TIME_SECONDS = -62135596800

# RFC 3339 date-time: 'T' separator, optional fraction of up to 9 digits and a
# mandatory offset ('Z' or +hh:mm / -hh:mm).
_RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def played_instant(text: Column | str) -> Column:
    """The instant of an RFC 3339 date-time, truncated to microseconds.

    NULL when the text is not an RFC 3339 date-time with an offset (a bare
    date, ``junk``, an impossible month) or is NULL.
    """
    t = _col(text)
    return F.when(t.rlike(_RFC3339), t.try_cast("timestamp"))


def is_rfc3339(text: Column | str) -> Column:
    """True when the text is a valid RFC 3339 date-time with offset."""
    return played_instant(text).isNotNull()


def played_epoch(text: Column | str) -> Column:
    """Epoch seconds of a last-played text, floored; 0 for absent or zero time.

    Offsets are applied and fractions dropped toward the past, so
    ``2024-03-09T08:30:00.1234567Z`` and ``2024-03-09T10:30:00+02:00`` both
    give 1709973000.  Invalid text gives NULL; callers reject such pages.
    """
    t = _col(text)
    secs = F.unix_seconds(played_instant(t))
    return (F.when(t.isNull(), F.lit(0).cast("bigint"))
            .when(secs == ZERO_TIME_SECONDS, F.lit(0).cast("bigint"))
            .otherwise(secs))


def format_played_date(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as RFC 3339 in UTC to the second, like 2024-03-09T08:30:00Z.

    Built from day number and time of day, so the result does not depend on
    the session time zone.
    """
    s = _col(epoch_seconds).cast("bigint")
    day = F.floor(s / 86400)
    sec_of_day = (s - day * 86400).cast("int")
    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        F.format_string("%02d:%02d:%02d", (sec_of_day / 3600).cast("int"),
                        ((sec_of_day % 3600) / 60).cast("int"), sec_of_day % 60),
        F.lit("Z"),
    )
