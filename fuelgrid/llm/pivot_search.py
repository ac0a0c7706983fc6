"""Exact top-k inner-product search with a table of distances to pivots.

The distances from every vector to a few pivots are computed once.  For a
query, the largest difference between its own pivot distances and a candidate's is a
lower bound of their distance, which with both norms gives an upper bound of
the inner product.  Candidates are evaluated in the order of that bound until
no remaining one can reach the k-th best score, so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.llm.common import stored
from fuelgrid.llm.vectors import by_length, usable

#: Pivots are picked from this many rows, the ones with the lowest id hashes.
PIVOT_SAMPLE = 2048
PIVOTS = 24
BLOCK = 4096
QUERY_BLOCK = 512
#: Candidates evaluated at a time between two looks at the bound.
STEP = 256


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """The origin, then sample rows that each lie farthest from the pivots before them."""
    pivots = [np.zeros(sample.shape[1])]
    nearest = np.sqrt((sample ** 2).sum(axis=1))
    for _ in range(count - 1):
        pivots.append(sample[int(nearest.argmax())])
        nearest = np.minimum(nearest, np.sqrt(((sample - pivots[-1]) ** 2).sum(axis=1)))
    return np.array(pivots)


def best_candidates(query: np.ndarray, query_id: int, query_table: np.ndarray, vectors: np.ndarray,
                    ids: np.ndarray, table: np.ndarray, norms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates, ties to the smaller id; the query's own row takes no part."""
    gap = np.zeros(len(ids))
    for p in range(len(query_table)):
        np.maximum(gap, np.abs(table[p] - query_table[p]), out=gap)
    gap = np.maximum(gap - 1e-6, 0)  # rounding must never lower the bound
    bound = np.where(ids == query_id, -np.inf, (query @ query + norms - gap ** 2) / 2 + 1e-3)
    order = np.argsort(-bound)
    scores, seen = np.empty(0), 0
    end = len(ids) - int((ids == query_id).sum())
    while seen < end:
        step = order[seen:min(seen + STEP, end)]
        scores = np.concatenate((scores, vectors[step] @ query))
        seen += len(step)
        if seen < end and len(scores) >= k and bound[order[seen]] < np.partition(scores, -k)[-k]:
            break
    found = ids[order[:seen]]
    best = np.lexsort((found, -scores))[:k]
    return found[best], scores[best]


def top_k(vectors: DataFrame, k: int = 5, query_every: int = 50, scale: int = 256,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows for each query, by integer inner product.

    Queries are the rows whose id is divisible by ``query_every``; every other row is a
    candidate.  Components become ``floor(scale * x)``.  Vectors that are NULL,
    empty or hold NULL or non-finite components take no part, and vectors of different
    lengths are not compared.  Queries and candidates meet as blocks of many rows.
    """
    spark = vectors.sparkSession
    clean = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(usable("vector"))
    by_size: dict[int, list[list[float]]] = {}
    for row in clean.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).collect():
        by_size.setdefault(len(row.vector), []).append(row.vector)
    pivots = {n: choose_pivots(np.floor(scale * np.array(rows, np.float64))) for n, rows in by_size.items()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in by_length(batch.column(0), batch.column(1)):
                matrix = np.floor(scale * matrix)
                size = matrix.shape[1]
                table = np.sqrt(np.maximum([((matrix - p) ** 2).sum(axis=1)
                                            for p in pivots.get(size, np.zeros((1, size)))], 0))
                for query, rows, most in ((False, np.arange(len(ids)), BLOCK),
                                          (True, np.flatnonzero(ids % query_every == 0), QUERY_BLOCK)):
                    for s in range(0, len(rows), most):
                        part = rows[s:s + most]
                        yield pa.RecordBatch.from_pylist([{
                            "query": query, "size": size, "ids": ids[part].tobytes(),
                            "data": matrix[part].astype(np.int32).tobytes(), "table": table[:, part].tobytes()}], schema=packed)

    packed = pa.schema([("query", pa.bool_()), ("size", pa.int32()), ("ids", pa.binary()),
                        ("data", pa.binary()), ("table", pa.binary())])
    blocks = stored(clean.mapInArrow(pack, "query boolean, size int, ids binary, data binary, table binary"), "vector-blocks")

    def unpack(batch: pa.RecordBatch, row: int, first: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, data, table = (batch.column(first + c)[row].as_buffer() for c in range(3))
        ids = np.frombuffer(ids, np.int64)
        return ids, np.frombuffer(data, np.int32).reshape(-1, size).astype(np.float64), np.frombuffer(table).reshape(-1, len(ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch.column(0)[row].as_py()
                query_ids, queries, query_table = unpack(batch, row, 1, size)
                ids, data, table = unpack(batch, row, 4, size)
                norms = (data ** 2).sum(axis=1)
                found = [(q, best_candidates(queries[i], q, query_table[:, i], data, ids, table, norms, k))
                         for i, q in enumerate(query_ids)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _ in found], [len(f[0]) for _, f in found]), pa.int64()),
                     pa.array(np.concatenate([f[0] for _, f in found]), pa.int64()),
                     pa.array(np.concatenate([f[1] for _, f in found]).astype(np.int64), pa.int64())],
                    names=["query_id", "vec_id", "score"])

    asked, offered = blocks.where("query").alias("q"), blocks.where("not query").alias("c")
    # A block pair is a unit of work; the pairs are dealt out evenly.
    pairs = (offered.crossJoin(asked).where("q.size = c.size")
             .select("c.size", "q.ids", "q.data", "q.table", F.col("c.ids").alias("ids2"),
                     F.col("c.data").alias("data2"), F.col("c.table").alias("table2")))
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
