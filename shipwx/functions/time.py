"""Time functions. All times are UTC and typed TIMESTAMP_NTZ, so results never
depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Seconds since the epoch of 10000-01-01 00:00:00, the first instant past year 9999.
END_OF_YEAR_9999_SECONDS = 253402300800

_EPOCH_TEXT = r"^[0-9]+([.][0-9]+)?\z"
_WHOLE_SECONDS = r"^[0-9]{1,11}\z"  # up to the year 5138
_SURROUNDING_BLANKS = r"^\s+|\s+$"
_HOUR_KEY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}):([0-9]{2})\z"


def epoch_text_to_timestamp(text: Column) -> Column:
    """Epoch-seconds text to a zoneless UTC time, or null when invalid.

    Surrounding white space is ignored; the rest must be digits with an
    optional fraction, of which the first six digits (microseconds) are kept.
    The time must fall in years 1 to 9999. ISO texts, signs, exponents and
    words give null. Most texts are whole seconds, which are read without the
    patterns that the others need.
    """
    plain = F.timestamp_add("SECOND", text.try_cast("bigint"), F.expr(EPOCH_NTZ))
    s = F.regexp_replace(text, _SURROUNDING_BLANKS, "")
    whole = F.regexp_replace(F.regexp_extract(s, r"^([0-9]+)", 1), r"^0+(?=[0-9])", "")
    frac = F.regexp_extract(s, r"[.]([0-9]{1,6})", 1)
    seconds = F.concat(whole, F.lit("."), F.rpad(frac, 6, "0")).try_cast("decimal(38,6)")
    valid = s.rlike(_EPOCH_TEXT) & (seconds < F.lit(END_OF_YEAR_9999_SECONDS))
    interval = F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )
    return F.when(text.rlike(_WHOLE_SECONDS), plain).when(valid, F.expr(EPOCH_NTZ) + interval)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def hour_key_to_timestamp(text: Column) -> Column:
    """An hour key ``yyyy-MM-dd:HH`` to the start of that hour, or null.

    Null when the text is malformed or not a real date with hour 0 to 23.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _HOUR_KEY, i).try_cast("int")

    return F.when(
        text.rlike(_HOUR_KEY),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), F.lit(0), F.lit(0)),
    )


def iso_text_to_timestamp(text: Column) -> Column:
    """ISO-8601 text to a zoneless time, null when invalid."""
    return text.try_cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The start of the hour holding a TIMESTAMP_NTZ value."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def ntz_to_instant(ts: Column) -> Column:
    """A UTC wall time (TIMESTAMP_NTZ) as the zoned instant it denotes.

    Goes through epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_micros(epoch_micros(ts))


def instant_to_ntz(ts: Column) -> Column:
    """A zoned instant as its UTC wall time (TIMESTAMP_NTZ), zone-independent."""
    seconds = (F.unix_micros(ts).cast("decimal(38,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ``date``, independent of
    the session and process time zones (it goes through ISO text)."""
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
