"""Directed graphs as edge tables, and single-source shortest paths by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import uuid

from tidepool.session import checkpoint_root, work_dir


def weighted_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                   weight: float = 1.0) -> DataFrame:
    """One edge per input row, directed ``src`` to ``dst``, with a constant weight."""
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                        F.lit(float(weight)).alias("weight"))


def vertices(edges: DataFrame) -> DataFrame:
    """Every distinct endpoint of ``edges(src, dst, ...)`` once, as ``vertex``."""
    return (edges.select(F.col("src").alias("vertex"))
            .union(edges.select(F.col("dst").alias("vertex"))).distinct())


def bucketed_links(edges: DataFrame, buckets: int | None = None) -> tuple[DataFrame, str]:
    """Distinct non-loop edges with their least weight, written once as a table bucketed by ``src``.

    The table's files live under the checkpoint root. Joins on ``src`` read it
    without a shuffle: a round that cannot broadcast its frontier shuffles
    only the frontier, never the edges. Returns the table and its catalog name.
    """
    spark = edges.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    name = f"tidepool_links_{uuid.uuid4().hex[:12]}"
    (edges.where(F.col("src") != F.col("dst"))
     .groupBy("src", "dst").agg(F.min("weight").alias("weight"))
     .repartition(n, "src")  # one file per bucket
     .write.bucketBy(n, "src").sortBy("src")
     .option("path", work_dir(spark, "links")).saveAsTable(name))
    return spark.table(name), name


def shortest_paths(edges: DataFrame, source: str, max_rounds: int = 10) -> DataFrame:
    """Least total weight from ``source`` to every vertex over paths of at most ``max_rounds`` edges.

    ``edges`` has ``src``, ``dst`` and non-negative ``weight``. Each round joins
    the vertices improved in the previous round (the frontier) to their
    out-edges, keeps the best candidate per target, and keeps only real
    improvements. Distances and the frontier stay distributed; each round's
    merged distance table (with a changed flag that gives the next frontier)
    is written to the checkpoint folder once, so lineage stays short and a
    lost executor costs one round, not the whole loop. The loop ends early when a
    round improves nothing. Unreached vertices get a null distance.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links, table = bucketed_links(edges)
    dist = spark.createDataFrame([(source, 0.0)], "vertex string, distance double")
    frontier = dist
    for _ in range(max_rounds):
        reach = (frontier.join(links, frontier["vertex"] == links["src"])
                 .select(F.col("dst").alias("vertex"),
                         (F.col("distance") + F.col("weight")).alias("cand"))
                 .groupBy("vertex").agg(F.min("cand").alias("cand")))
        better = F.col("cand").isNotNull() & (F.col("distance").isNull() | (F.col("cand") < F.col("distance")))
        merged = (dist.join(reach, "vertex", "full")
                  .select("vertex", F.least("distance", "cand").alias("distance"),
                          better.alias("changed"))
                  .checkpoint())
        frontier = merged.where("changed").select("vertex", "distance")
        dist = merged.select("vertex", "distance")
        if frontier.isEmpty():
            break
    # Distances are checkpointed; the edge table's catalog entry is no longer needed.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return vertices(edges).join(dist, "vertex", "left")
