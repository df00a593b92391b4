"""Fixed-point iteration of a column expression, row by row, inside one projection."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Steps that are taken together before the next look at whether a row is done.
_BLOCK = 10


def iterate_until(value: Column, step: Callable[[Column], Column],
                  until: Callable[[Column], Column], max_iterations: int) -> Column:
    """Apply ``step`` until ``until`` holds, at most ``max_iterations`` times.

    Returns a struct ``(final_value, n_steps, converged)``. The loop is a
    higher-order ``aggregate``, so it runs in the JVM next to the data, needs no
    shuffle and no driver loop. It goes by blocks of steps and skips the blocks after
    the one in which a row is done; a row that is done at the start enters none.
    """
    start = F.struct(value.alias("v"), F.lit(0).alias("n"))

    def done(acc: Column) -> Column:
        return until(acc.getField("v")) | (acc.getField("n") >= max_iterations)

    def advance(acc: Column, _i: Column) -> Column:
        moved = F.struct(step(acc.getField("v")).alias("v"), (acc.getField("n") + 1).alias("n"))
        return F.when(done(acc), acc).otherwise(moved)

    def block(acc: Column, _i: Column) -> Column:
        return F.when(done(acc), acc).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(_BLOCK)), acc, advance))

    blocks = F.sequence(F.lit(1), F.lit(max(1, -(-max_iterations // _BLOCK))))
    final = F.when(done(start), start).otherwise(F.aggregate(blocks, start, block))
    return F.struct(final.getField("v").alias("final_value"),
                    final.getField("n").alias("n_steps"),
                    until(final.getField("v")).alias("converged"))
