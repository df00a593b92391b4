"""Writing tables and streams through a chosen format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import work_dir
from tidepool.sources.tables import read_table
from tidepool.streaming.io import job_dirs, run, start_file_sink, table_stream


def write_format(df: DataFrame, out: str, fmt: str = "parquet", options: dict | None = None,
                 checkpoint: str | None = None) -> None:
    """Write ``df`` through ``fmt`` unchanged; a stream needs ``checkpoint`` and runs bounded."""
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a stream needs a checkpoint folder")
        run(start_file_sink(df, out, checkpoint, fmt=fmt, options=options))
    else:
        df.write.mode("overwrite").format(fmt).options(**(options or {})).save(out)


def format_sink(spark: SparkSession, tables_dir: str, fmt: str = "orc", stream: bool = False,
                root: str | None = None) -> DataFrame:
    """Write the price ticks through ``fmt`` (in batch or as a stream) and read them back."""
    if stream:
        d = job_dirs(spark, "format_sink", root)
        ticks = table_stream(spark, tables_dir, "price_ticks")
        write_format(ticks, d["out"], fmt, checkpoint=d["checkpoint"])
        out, schema = d["out"], ticks.schema
    else:
        ticks = read_table(spark, tables_dir, "price_ticks")
        out, schema = root or work_dir(spark, "format_sink"), ticks.schema
        write_format(ticks, out, fmt)
    return spark.read.format(fmt).schema(schema).load(out).select(*schema.fieldNames())
