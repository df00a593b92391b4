"""Ingestion-time stamping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root


def stamp_ingestion(df: DataFrame, name: str = "ingest_ts") -> DataFrame:
    """Add ``name``, the instant the rows entered the job, fixed for every later use.

    On a stream the stamp is the micro-batch time and is fixed once the batch
    is committed to its sink. In batch it is materialised with a reliable
    checkpoint under ``spark.checkpoint.dir``, so re-running downstream plans
    (or losing executors) never re-stamps a row.
    """
    stamped = df.withColumn(name, F.current_timestamp())
    if df.isStreaming:
        return stamped
    checkpoint_root(df.sparkSession)
    return stamped.checkpoint(eager=True)
