"""Message topics: Kafka values as strings with their offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_messages(spark: SparkSession, servers: str, topic: str,
                   starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Stream ``topic``'s messages as ``(partition, msg_offset, value)`` strings.

    Offsets are tracked in the consuming query's checkpoint, so a restarted
    query resumes after the last committed batch. Needs the Spark Kafka
    connector (``spark-sql-kafka``) on the classpath.
    """
    stream = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .options(**(options or {}))
              .load())
    return stream.select("partition", F.col("offset").alias("msg_offset"),
                         F.col("value").cast("string").alias("value"))
