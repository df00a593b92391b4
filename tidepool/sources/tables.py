"""Access to the named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder) from ``folder``.

    Columns are pruned and filters pushed into the scan by Catalyst, so callers
    simply select what they need.
    """
    return spark.read.parquet(table_path(folder, name))
