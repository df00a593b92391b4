"""Exact top-k search by inner product over integer vectors.

Query and candidate rows meet in blocks. Inside a block the search goes term by
term: a term's posting list (the candidates that have it, with their weights) is
scattered, scaled by the query's weight, into one dense row of scores per query.
The best of each block are cut out by partition selection and merged by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidepool.llm.store import stored

QUERY_BLOCK, CANDIDATE_BLOCK = 512, 4096


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``terms``: each component x as floor(scale * x).

    Rows whose vector or id is null, or whose vector holds a null or a
    non-finite component, are left out.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        x.isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("terms"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` best other rows for every query row of ``vectors`` (``vec_id``,
    ``terms``: array of long, missing places count as 0).

    Scores are integer inner products, in 64 bits. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller vec_id, and fewer
    than ``k`` rows come back when there are fewer others. Rows that repeat a
    vec_id count as one vector, the first in the order of their terms. Every query is
    scored against every candidate; nothing is sampled or pruned.
    """
    vectors = stored(vectors.groupBy("vec_id").agg(F.min("terms").alias("terms")), "vectors")
    queries = vectors.where(is_query)
    rows, asked = vectors.count(), queries.count()
    if not asked:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                              F.lit(0).cast("long").alias("score")).limit(0)
    across, down = -(-asked // QUERY_BLOCK), -(-rows // CANDIDATE_BLOCK)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("q", block(across)).withColumn("c", every(down))
    right = vectors.withColumn("c", block(down)).withColumn("q", every(across))
    best = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(
        lambda a, b: _search(a, b, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(terms: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    lengths = terms.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(terms), width), np.int64)
    row = np.repeat(np.arange(len(terms)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = terms.flatten().to_numpy()
    return out


def _width(table: pa.Table) -> int:
    return max(table["terms"].combine_chunks().value_lengths().to_pylist(), default=0)


def _search(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    candidates = candidates.sort_by("vec_id")
    width = max(_width(queries), _width(candidates))
    weights, columns = _matrix(queries["terms"], width), _matrix(candidates["terms"], width).T.copy()
    ids = candidates["vec_id"].to_numpy()
    found = [rows for query_id, weight in zip(queries["vec_id"].to_pylist(), weights, strict=True)
             for rows in _best(query_id, _scores(weight, columns), ids, k)]
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [[]] * 3, schema=schema)


def _scores(weight: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """One dense score per candidate, gathered over the terms of a query."""
    scores = np.zeros(columns.shape[1], np.int64)
    for term in np.flatnonzero(weight):
        scores += weight[term] * columns[term]
    return scores


def _best(query_id: int, scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """The k highest scores besides the query's own; of equal ones the first ids."""
    other = ids != query_id
    scores, ids = scores[other], ids[other]
    if len(scores) > k:
        bar = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > bar)
        keep = np.concatenate((above, np.flatnonzero(scores == bar)[:k - len(above)]))
        scores, ids = scores[keep], ids[keep]
    yield from zip([query_id] * len(ids), ids.tolist(), scores.tolist(), strict=True)
