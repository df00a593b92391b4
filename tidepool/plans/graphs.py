"""Follow-graph application: build the graph, shortest paths, friends of friends.

Input ``follow_edges`` (``src`` follows ``dst``). Handles compare exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.graph import shortest_paths as paths
from tidepool.operators.graph import vertices, weighted_edges
from tidepool.session import work_dir
from tidepool.sources.tables import read_table

EDGES = "follow_edges"
DEFAULT_SOURCE = "ouro_hub"


def graph_from_edges(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Directed, weight-1.0 edges, one per input row; the vertex table is written to ``out``."""
    edges = weighted_edges(read_table(spark, tables_dir, EDGES))
    out = out or work_dir(spark, "graph")
    vertices(edges).write.mode("overwrite").parquet(os.path.join(out, "vertices"))
    return edges


def shortest_paths(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE,
                   max_rounds: int = 10) -> DataFrame:
    """Least number of follow steps (as a weight sum) from ``source`` to every handle, within ten rounds."""
    edges = weighted_edges(read_table(spark, tables_dir, EDGES))
    return paths(edges, source, max_rounds)


def friends_of_friends(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Handles exactly two follow steps from ``source`` and no closer."""
    edges = weighted_edges(read_table(spark, tables_dir, EDGES))
    return paths(edges, source, 2).where(F.col("distance") == 2.0).select("vertex")


# Reference SQL (DuckDB dialect) stating what each job returns.

GRAPH_FROM_EDGES_SQL = "SELECT src, dst, 1.0::DOUBLE AS weight FROM follow_edges"

SHORTEST_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM follow_edges),
bfs(vertex, d) AS (
  SELECT 'ouro_hub', 0
  UNION
  SELECT e.dst, bfs.d + 1 FROM bfs JOIN e ON e.src = bfs.vertex WHERE bfs.d < 10),
best AS (SELECT vertex, MIN(d) AS d FROM bfs GROUP BY vertex),
v AS (SELECT src AS vertex FROM follow_edges UNION SELECT dst FROM follow_edges)
SELECT v.vertex, CAST(best.d AS DOUBLE) AS distance FROM v LEFT JOIN best USING (vertex)
"""

FRIENDS_OF_FRIENDS_SQL = f"SELECT vertex FROM ({SHORTEST_PATHS_SQL}) WHERE distance = 2"
