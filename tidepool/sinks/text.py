"""Text and delimited-text writers for batch results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def tuple_line(*cols: str | Column) -> Column:
    """``(a,b,...)`` rendering of the given columns; nulls print as ``null``."""
    parts = [_text(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def write_lines(df: DataFrame, out: str, line: Column, mode: str = "overwrite") -> None:
    """Write one UTF-8 text line per row; row order within the frame is kept."""
    df.select(line.alias("value")).write.mode(mode).text(out)


def write_delimited(df: DataFrame, out: str, sep: str = " ", line_sep: str = "\n",
                    mode: str = "overwrite") -> None:
    """Write delimited text with chosen field and row separators, no header.

    Fields holding the separator, a quote or nothing at all are quoted, so
    the files read back to the same values.
    """
    df.write.mode(mode).csv(out, sep=sep, lineSep=line_sep, header=False)
