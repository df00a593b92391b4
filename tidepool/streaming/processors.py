"""Stateful processors for ``transformWithStateInPandas``.

Each processor receives one key's new rows of a micro-batch, sorts them by
arrival order, combines them with the key's stored state, emits its rows and
stores the new state. Files must arrive in arrival order for results to match
the batch jobs; within a micro-batch the sort restores the order.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Processors are shipped to executors by value, so executors need only
# pyspark, pandas and numpy installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows(rows, order: list[str]) -> pd.DataFrame:
    frames = [f for f in rows if len(f)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").reset_index(drop=True)


class CountBatches(StatefulProcessor):
    """Per key: the sum of each full group of ``size`` consecutive values, then start over.

    State ``tail`` holds the open group (rows, sum) and ``groups`` the number
    of groups emitted so far; both can be read back from the checkpoint with
    the state data source.
    """

    def __init__(self, size: int = 10):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.tail = handle.getValueState("tail", "tail_rows long, tail_sum long")
        self.groups = handle.getValueState("groups", "done long")

    def handleInputRows(self, key, rows, timerValues):
        pdf = _rows(rows, ["seq"])
        if pdf.empty:
            return
        n0, t0 = self.tail.get() if self.tail.exists() else (0, 0)
        done = self.groups.get()[0] if self.groups.exists() else 0
        v = pdf["value"].astype("int64").to_numpy()
        seq = pdf["seq"].astype("int64").to_numpy()
        position = n0 + np.arange(1, len(v) + 1)
        running = t0 + np.cumsum(v)
        ends = np.flatnonzero(position % self.size == 0)
        if len(ends):
            sums = np.diff(np.concatenate([[0], running[ends]]))
            rest_rows, rest_sum = len(v) - 1 - int(ends[-1]), int(running[-1] - running[ends[-1]])
        else:
            sums = np.array([], dtype="int64")
            rest_rows, rest_sum = n0 + len(v), int(running[-1])
        if rest_rows:
            self.tail.update((rest_rows, rest_sum))
        else:
            self.tail.clear()
        self.groups.update((done + len(ends),))
        if len(ends):
            yield pd.DataFrame({"key": np.full(len(ends), key[0], dtype="int64"),
                                "batch": np.arange(done + 1, done + len(ends) + 1, dtype="int64"),
                                "sum": sums.astype("int64"), "last_seq": seq[ends]})

    def close(self) -> None:
        pass
