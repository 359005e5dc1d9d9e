"""UTC time helpers that give the same answer under any session time zone.

Formatting works from epoch microseconds, so no step depends on
``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Event time text: date, time and an optional fraction of one to six digits.
EVENT_TIME_REGEX = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.f{1,6}]' read as UTC; null when not in that form."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    return F.when(t.rlike(EVENT_TIME_REGEX), parsed)


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def utc_text(ts, fraction: bool = True) -> Column:
    """Render a timestamp as UTC 'yyyy-MM-dd HH:mm:ss.SSSSSS' (always six digits)."""
    us = F.unix_micros(_col(ts))
    tod = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((us - tod) / F.lit(MICROS_PER_DAY)).cast("int"))
    secs = (tod / F.lit(MICROS_PER_SECOND)).cast("long")
    parts = [
        day.cast("string"), F.lit(" "),
        _two((secs / 3600).cast("long")), F.lit(":"),
        _two(F.pmod(secs / 60, F.lit(60)).cast("long")), F.lit(":"),
        _two(F.pmod(secs, F.lit(60))),
    ]
    if fraction:
        parts += [F.lit("."), F.lpad(F.pmod(tod, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")]
    text = F.concat(*parts)
    return F.when(us.isNotNull(), text)


def floor_to(ts, micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``micros`` since the epoch (UTC)."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def utc_hour(ts) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_millis(ts) -> Column:
    """Epoch milliseconds, truncated toward negative infinity like an instant's millis."""
    us = F.unix_micros(_col(ts))
    return ((us - F.pmod(us, F.lit(1000))) / F.lit(1000)).cast("long")


def seconds_between(later, earlier) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
