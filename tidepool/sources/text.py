"""Text-file lines with stable line numbers, in batch and as a stream.

Spark's text reader gives lines but no positions. Lines of one file split are
read in order, so a row id that grows by one per row inside a task,
minus the smallest id of its split, is the line's position in that split;
split sizes summed in (file, offset) order give each split's first line
number. Only the per-split counts (one row per split) are ordered globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.streaming.io import job_dirs, read_batches, run, start_batches, write_batch


def _positions(lines: DataFrame) -> DataFrame:
    """Add ``line_in_split`` (0-based) from row ids that grow by one within a task."""
    tagged = lines.withColumn("__id", F.monotonically_increasing_id())
    first = tagged.groupBy("file", "block").agg(F.min("__id").alias("__first"),
                                                F.count("*").alias("__rows"))
    return tagged, first


def _number(tagged: DataFrame, splits: DataFrame) -> DataFrame:
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "block", "__first",
                            F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    return (tagged.join(offsets, ["file", "block"])
            .select("file", (F.col("__offset") + F.col("__id") - F.col("__first") + 1).alias("line_no"),
                    "line"))


def read_lines(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every line of the UTF-8 text files in ``folder``, numbered from 1 in (file name, line) order."""
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.load(folder).select(F.col("value").alias("line"),
                                       F.col("_metadata.file_name").alias("file"),
                                       F.col("_metadata.file_block_start").alias("block"))
    tagged, splits = _positions(lines)
    return _number(tagged, splits)


def stream_lines(spark: SparkSession, folder: str, root: str | None = None, once: bool = True,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files landing in ``folder``, each file taken once, numbered as :func:`read_lines`.

    Every micro-batch writes its files' lines with their in-file positions;
    numbering across files happens when the result is read back, so files
    may land in any number of batches and restarts.
    """
    d = job_dirs(spark, "line_stream", root)
    rs = spark.readStream.format("text")
    if max_files_per_trigger:
        rs = rs.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = rs.load(folder).select(F.col("value").alias("line"),
                                    F.col("_metadata.file_name").alias("file"),
                                    F.col("_metadata.file_block_start").alias("block"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        tagged, splits = _positions(batch)
        in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = splits.select("file", "block", "__first",
                                F.coalesce(F.sum("__rows").over(in_file), F.lit(0)).alias("__offset"))
        rows = (tagged.join(offsets, ["file", "block"])
                .select("file", (F.col("__offset") + F.col("__id") - F.col("__first")).alias("pos"),
                        "line"))
        write_batch(rows, d["out"], batch_id)

    run(start_batches(stream, deliver, d["checkpoint"], once))
    got = read_batches(spark, d["out"], schema="file string, pos long, line string, batch_id long")
    sizes = got.groupBy("file").agg(F.count("*").alias("__rows"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    return (got.join(offsets, "file")
            .select("file", (F.col("__offset") + F.col("pos") + 1).alias("line_no"), "line"))
