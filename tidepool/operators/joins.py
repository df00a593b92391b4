"""Equi-joins, watch-list lookups and lookups against lists that grow over time.

Watch lists are joined as semi or anti joins. Spark broadcasts a side only
when its size, known from file statistics or measured at run time by adaptive
execution, is under ``spark.sql.autoBroadcastJoinThreshold``; above that the
same plan falls back to a shuffled join, so a list that grows never
overflows executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equi_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner",
              fill: str | None = None, fill_cols: list[str] | None = None) -> DataFrame:
    """Join on one key; for outer joins the key comes from whichever side has it.

    ``fill`` replaces nulls in ``fill_cols`` (missing sides and stored nulls)
    with a text such as ``"NULL"``.
    """
    l, r = left.alias("l"), right.alias("r")
    joined = l.join(r, F.col(f"l.{on}") == F.col(f"r.{on}"), how)
    key = F.coalesce(F.col(f"l.{on}"), F.col(f"r.{on}")).alias(on)
    others = [F.col(f"l.{c}") for c in left.columns if c != on]
    others += [F.col(f"r.{c}") for c in right.columns if c != on]
    out = joined.select(key, *others)
    if fill is not None:
        out = out.fillna(fill, subset=fill_cols or [c for c in out.columns if c != on])
    return out


def hinted_join(left: DataFrame, right: DataFrame, on: str, strategy: str = "merge",
                build_side: str = "right") -> DataFrame:
    """Inner join under a chosen strategy: ``broadcast``, ``shuffle_hash`` or ``merge``.

    ``build_side`` (``left`` or ``right``) is the side that is broadcast or
    hashed; for ``merge`` it has no effect. The rows never depend on the choice.
    """
    if strategy not in ("broadcast", "shuffle_hash", "merge"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    if build_side not in ("left", "right"):
        raise ValueError("build_side must be 'left' or 'right'")
    if build_side == "left":
        left = left.hint(strategy)
    else:
        right = right.hint(strategy)
    return left.join(right, on, "inner")


def on_list(df: DataFrame, listed: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``listed`` (each row at most once)."""
    return df.join(listed, on, "left_semi")


def off_list(df: DataFrame, listed: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key appears nowhere in ``listed``."""
    return df.join(listed, on, "left_anti")


def first_listed(listed: DataFrame, key: str, since: str) -> DataFrame:
    """Earliest non-null ``since`` per key: when an upsert-only list first held the key."""
    return (listed.where(F.col(since).isNotNull())
            .groupBy(key).agg(F.min(since).alias("__since")))


def listed_before(df: DataFrame, listed: DataFrame, key: str, df_time: str, since: str,
                  strict: bool = False, keep: bool = True) -> DataFrame:
    """Rows of ``df`` matched (``keep``) or unmatched against a list as it stood at ``df_time``.

    An entry is in force from its ``since`` onward (strictly after with
    ``strict``). Entries are never removed, so only each key's first entry
    matters; the list is reduced to it before the join, which keeps the
    lookup side to one row per key.
    """
    firsts = first_listed(listed, key, since).withColumnRenamed(key, "__key")
    when: Column = (F.col("__since") < F.col(df_time)) if strict else (F.col("__since") <= F.col(df_time))
    cond = (F.col(key) == F.col("__key")) & when
    return df.join(firsts, cond, "left_semi" if keep else "left_anti")
