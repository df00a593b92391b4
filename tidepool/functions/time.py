"""Time helpers: epoch-aligned buckets and strict stamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DDMMYYYY = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_HHMMSS = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def floor_ms(epoch_ms: Column, size_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned bucket of ``size_ms`` holding ``epoch_ms``."""
    return epoch_ms - F.pmod(epoch_ms, F.lit(size_ms))


def floor_ts(ts: Column, size_seconds: float) -> Column:
    """Start of the epoch-aligned, half-open window of ``size_seconds`` holding ``ts``."""
    size_us = int(round(size_seconds * 1_000_000))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_us)))


def parse_day_first(date_text: Column, time_text: Column) -> Column:
    """UTC instant from ``dd/MM/yyyy`` and ``HH:mm:ss`` texts, null unless both are exact and real.

    The shape is checked by pattern (two-digit day and month, four-digit year,
    24-hour clock) and the calendar by ``try_make_timestamp`` with an explicit
    UTC zone, so the result does not depend on the session time zone.
    """
    shaped = date_text.rlike(_DDMMYYYY) & time_text.rlike(_HHMMSS)
    stamp = F.try_make_timestamp(
        years=F.substring(date_text, 7, 4).cast("int"),
        months=F.substring(date_text, 4, 2).cast("int"),
        days=F.substring(date_text, 1, 2).cast("int"),
        hours=F.substring(time_text, 1, 2).cast("int"),
        mins=F.substring(time_text, 4, 2).cast("int"),
        secs=F.substring(time_text, 7, 2).cast("int"),
        timezone=F.lit("UTC"),
    )
    return F.when(shaped, stamp)


def day_first_text(ts: Column) -> Column:
    """``ts`` in UTC as ``dd/MM/yyyy:HH:mm:ss``, whatever the session's time zone; null stays null."""
    seconds = F.unix_seconds(ts)
    day, rest = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), F.pmod(seconds, F.lit(86400))
    text = F.format_string("%02d/%02d/%04d:%02d:%02d:%02d", F.day(day), F.month(day), F.year(day),
                           F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)
    return F.when(ts.isNotNull(), text)
