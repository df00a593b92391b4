"""Hadoop key-value files (sequence files and other input formats) as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value",
                       schema: str | None = None) -> DataFrame:
    """Key-value records of a Hadoop sequence file as a two-column table.

    Writables are converted to Python values by Spark; the records never pass
    through the driver.
    """
    rdd = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(rdd, schema or f"{key} long, {value} string")


def read_hadoop_file(spark: SparkSession, path: str, input_format: str, key_class: str,
                     value_class: str, schema: str, conf: dict | None = None) -> DataFrame:
    """Records of any new-API Hadoop ``input_format`` as a table with ``schema``."""
    rdd = spark.sparkContext.newAPIHadoopFile(path, input_format, key_class, value_class,
                                              conf=conf or {})
    return spark.createDataFrame(rdd, schema)
