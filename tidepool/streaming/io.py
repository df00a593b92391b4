"""Stream sources and sinks with checkpoints, and bounded runs.

A job reads a folder as a file stream (each file taken once, tracked in the
checkpoint), writes through a sink that commits with the checkpoint, and can
run bounded (``availableNow``: process what is there, then stop) or
continuously. Restarting with the same checkpoint resumes with no lost or
repeated output.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidepool.session import DEFAULT_CONF, work_dir

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state of the stateful processors lives in RocksDB (required by them).

    Changelog checkpointing commits only each batch's changes instead of a
    snapshot of the whole store.
    """
    spark.conf.set(_STATE_PROVIDER, DEFAULT_CONF[_STATE_PROVIDER])
    spark.conf.set(_CHANGELOG, "true")


def file_stream(spark: SparkSession, folder: str, fmt: str = "parquet",
                schema: StructType | str | None = None, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``folder`` (optionally only names matching ``glob``), each once.

    Without ``schema`` it is taken from the files present now (Parquet).
    """
    if schema is None:
        reader = spark.read.format(fmt)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        schema = reader.load(folder).schema
    rs = spark.readStream.format(fmt).schema(schema)
    if glob:
        rs = rs.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        rs = rs.option("maxFilesPerTrigger", max_files_per_trigger)
    return rs.load(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system that Spark reads, is a folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.sc().hadoopConfiguration())
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of a tables folder: its file(s) ``<name>.parquet``."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    if is_folder(spark, path):
        return file_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, tables_dir, glob=f"{name}.parquet",
                       max_files_per_trigger=max_files_per_trigger)


def start_file_sink(df: DataFrame, out: str, checkpoint: str, fmt: str = "parquet",
                    once: bool = True, mode: str = "append", options: dict | None = None,
                    interval: str | None = None) -> StreamingQuery:
    """Write a stream to files committed with its checkpoint (exactly once)."""
    w = (df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint)
         .options(**(options or {})))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval or "10 seconds")
    return w.start(out)


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``handler(batch_df, batch_id)``.

    Handlers here write to folders keyed by ``batch_id`` and overwrite them, so
    a batch replayed after a failure replaces its own output instead of adding
    to it.
    """
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval or "10 seconds")
    return w.start()


def run(query: StreamingQuery) -> None:
    """Wait for a bounded query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")


def job_dirs(spark: SparkSession, job: str, root: str | None = None) -> dict[str, str]:
    """Output and checkpoint folders of one job run (new ones unless ``root`` is given)."""
    base = root or work_dir(spark, job)
    return {"root": base, "out": os.path.join(base, "out"), "checkpoint": os.path.join(base, "checkpoint")}


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet",
                options: dict | None = None) -> None:
    """Idempotent per-batch write: ``folder/batch_id=<n>`` is replaced on replay."""
    (df.write.mode("overwrite").format(fmt).options(**(options or {}))
     .save(os.path.join(folder, f"batch_id={batch_id}")))


def read_batches(spark: SparkSession, folder: str, fmt: str = "parquet",
                 schema: StructType | str | None = None) -> DataFrame:
    """Everything written by :func:`write_batch` into ``folder``, without the batch column."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(folder)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def earlier_batches(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What :func:`write_batch` wrote into ``folder`` before ``batch_id`` (nothing at first)."""
    if not is_folder(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id long").parquet(folder).where(F.col("batch_id") < batch_id).drop("batch_id")


def previous_batch(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What :func:`write_batch` wrote into ``folder`` for the batch before ``batch_id`` (nothing at first)."""
    if not batch_id:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(folder, f"batch_id={batch_id - 1}"))


def next_batch_id(spark: SparkSession, folder: str, prefix: str = "batch_id=") -> int:
    """One more than the last batch that has a folder in ``folder``, named ``prefix`` and its id."""
    if not is_folder(spark, folder):
        return 0
    where = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [f.getPath().getName() for f in where.getFileSystem(spark._jsc.sc().hadoopConfiguration()).listStatus(where)]
    return max((int(n.removeprefix(prefix)) + 1 for n in names if n.startswith(prefix) and n.removeprefix(prefix).isdigit()), default=0)


class BatchLog:
    """Rows that micro-batches leave for later ones, folded together as they age.

    Each batch adds its rows as one block. When ``every`` blocks of a size are full they are
    also written as one block of the next size, after ``fold`` has combined their rows.
    A batch reads the fewest blocks that cover all batches before it, so the number of
    blocks read grows with the logarithm of the batches. A block depends only on
    its own batches, so one that a replay writes again has the same rows. Smaller blocks stay, since a
    replayed batch may need them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str,
                 fold: Callable[[DataFrame], DataFrame] = lambda rows: rows, every: int = 8):
        self.spark, self.folder, self.schema, self.fold, self.every = spark, folder, schema, fold, every

    def _path(self, size: int, start: int) -> str:
        return os.path.join(self.folder, f"{size}-batches", str(start))

    def blocks(self, batch_id: int) -> list[str]:
        """The folders that together hold the rows of all batches before ``batch_id``."""
        found, start, size = [], 0, 1
        while size * self.every <= batch_id:
            size *= self.every
        while start < batch_id:
            while start + size > batch_id:
                size //= self.every
            found.append(self._path(size, start))
            start += size
        return found

    def before(self, batch_id: int) -> DataFrame:
        """Rows of all batches before ``batch_id``, combined as far as they have been folded."""
        blocks = self.blocks(batch_id)
        return self.spark.read.schema(self.schema).parquet(*blocks) if blocks else self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Leave ``rows`` as those of ``batch_id``; on replay they replace what it left before."""
        rows.write.mode("overwrite").parquet(self._path(1, batch_id))
        size = self.every
        while (batch_id + 1) % size == 0:
            start, part = batch_id + 1 - size, size // self.every
            parts = self.spark.read.schema(self.schema).parquet(*[self._path(part, start + k * part) for k in range(self.every)])
            self.fold(parts).write.mode("overwrite").parquet(self._path(size, start))
            size *= self.every

    def all(self) -> DataFrame:
        """Rows of all batches so far."""
        return self.before(next_batch_id(self.spark, os.path.join(self.folder, "1-batches"), ""))
