"""A message topic kept as Parquet segments, read as a stream by offset.

The topic is a folder with one folder ``partition=<n>`` per partition; its Parquet files hold
``msg_offset`` (long, rising and unique within the partition), ``msg_key`` and ``value`` (strings). New
segments may be added at any time with larger offsets. The position of a stream is the last
offset of every partition, which Spark keeps in the query's checkpoint.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "partition long, msg_offset long, msg_key string, value string"
_COLUMNS = ["msg_offset", "msg_key", "value"]

# The reader runs in Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def topic_stream(spark: SparkSession, topic_dir: str, until: dict[int, int] | None = None) -> DataFrame:
    """Stream the messages of ``topic_dir``, each once: ``partition``, ``msg_offset``, ``msg_key``, ``value``.

    ``until`` stops at an offset per partition, included; partitions that it doesn't name are
    read to their end. A later query with the same checkpoint goes on from there. The folder must be on a file
    system that pyarrow can open on every executor.
    """
    spark.dataSource.register(TopicLog)
    return spark.readStream.format("topic_log").option("path", topic_dir).option("until", json.dumps(until or {})).load()


class TopicLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return TopicReader(self.options["path"], json.loads(self.options.get("until", "{}")))


@dataclass
class Segment(InputPartition):
    """One row group of a file, and the offsets to take from it: after ``after``, up to ``upto``."""

    partition: int
    file: str
    group: int
    after: int
    upto: int


class TopicReader(DataSourceStreamReader):
    def __init__(self, path: str, until: dict[str, int]):
        self.path, self.until = path, until

    def _groups(self) -> Iterator[tuple[str, str, int, int, int]]:
        """Partition, file, row group and first and last offset, from the files' footers."""
        files, top = FileSystem.from_uri(self.path)
        for info in files.get_file_info(FileSelector(top, recursive=True)):
            folder, _, name = info.path.rpartition("/")
            partition = folder.rpartition("/")[2].removeprefix("partition=")
            if not name.endswith(".parquet") or name[0] in "._" or not partition.isdigit():
                continue
            footer = pq.ParquetFile(info.path, filesystem=files).metadata
            at = footer.schema.names.index("msg_offset")
            for group in range(footer.num_row_groups):
                if footer.row_group(group).num_rows:
                    span = footer.row_group(group).column(at).statistics
                    yield partition, info.path, group, span.min, span.max

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        last: dict[str, int] = {}
        for partition, _, _, _, top in self._groups():
            last[partition] = max(top, last.get(partition, top))
        return {p: min(top, self.until.get(p, top)) for p, top in last.items()}

    def partitions(self, start: dict, end: dict) -> list[Segment]:
        for p, at in start.items():
            if end.get(p, at) < at:
                raise ValueError(f"partition {p} was already read up to {at}, beyond {end[p]}")
        found = []
        for p, file, group, low, top in self._groups():
            after, upto = start.get(p, -1), end.get(p, -1)
            if low <= upto and top > after:
                found.append(Segment(int(p), file, group, after, upto))
        return found

    def read(self, partition: Segment) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(self.path)
        with pq.ParquetFile(partition.file, filesystem=files) as file:
            for batch in file.iter_batches(10_000, [partition.group], _COLUMNS):
                offset = batch.column("msg_offset")
                batch = batch.filter(pc.and_(pc.greater(offset, partition.after), pc.less_equal(offset, partition.upto)))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(partition.partition, pa.int64()), len(batch)), *(batch.column(c) for c in _COLUMNS)],
                    ["partition", *_COLUMNS])
