"""String parsing helpers, all JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_INT = r"^[+-]?[0-9]+\z"


def plain_int(text: Column) -> Column:
    """``text`` as a 32-bit integer when it is a plain integer, else null.

    Plain means an optional sign followed by ASCII digits only: no spaces,
    decimals or words. Values outside the 32-bit range are null too.
    """
    return F.when(text.rlike(_PLAIN_INT), text.try_cast("int"))


def space_tokens(text: Column, drop_empty: bool = False) -> Column:
    """Split at every single space, dropping only trailing empty tokens.

    Leading and inner empty tokens are kept (``" a  b "`` gives ``["", "a",
    "", "b"]``) unless ``drop_empty``. A text that is empty or only spaces
    gives an empty array.
    """
    trimmed = F.rtrim(text)
    tokens = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))
    return F.filter(tokens, lambda t: t != "") if drop_empty else tokens


def hour_label(created_at: Column) -> Column:
    """The hour of a ``Mon Feb 02 15:24:15 +0000 2026`` stamp as ``15th hour``.

    Takes the fourth single-space-separated field up to its first colon; no
    zone conversion. Null when the stamp is null.
    """
    clock = F.split_part(created_at, F.lit(" "), F.lit(4))
    return F.concat(F.substring_index(clock, ":", 1), F.lit("th hour"))


def contains_any(text: Column, needles: list[str]) -> Column:
    """True when ``text`` contains any of ``needles`` (null when text is null)."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | text.contains(needle)
    return cond


def two_decimals(number: Column) -> Column:
    """A double with a point and exactly two decimals, such as ``-0.00`` for -0.001.

    The shortest decimal form of the number is rounded, halves away from zero, so
    0.125 gives ``0.13`` and 1.005 gives ``1.01``. Null stays null.
    """
    return F.when(number.isNotNull(), F.format_string("%.2f", number.cast("double")))
