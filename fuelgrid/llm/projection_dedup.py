"""Near-duplicate vectors by sorted random projections.

Each pass hashes every vector to the signs of random projections and sorts
by the concatenated hashes, so that similar vectors tend to stand close together.
Each vector is compared with a bounded window of its neighbours, and what is near
is united into components across all passes, of which larger tables get more.
The links within a component are then counted exactly, by comparing all its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.common import stored
from fuelgrid.llm.components import connected_components
from fuelgrid.llm.vectors import by_length, usable
from fuelgrid.operators.ordering import with_position

#: Fewest passes, and the chance of missing a lone pair at the threshold that larger tables get more passes for.
PASSES = 12
MISSED = 0.001
HASHES = 48
WINDOW = 256
#: Rows that a task compares at a time; the window's rows are copied from the next chunk.
CHUNK = 8192
#: A component is dealt into blocks of the small size, up to ``SPREAD`` of them, which then grow to the large size.
SMALL_BLOCK = 1024
SPREAD = 16
LARGE_BLOCK = 16_384


def projections(number: int, length: int, hashes: int = HASHES) -> np.ndarray:
    """The random directions of one pass, the same on every machine."""
    return np.random.default_rng([number, length]).standard_normal((length, hashes))


def _sorted_rows(passes: int):
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in by_length(batch.column(0), batch.column(1)):
                unit = matrix / np.sqrt((matrix ** 2).sum(axis=1))[:, None]
                data = pa.array([row.tobytes() for row in unit], pa.binary())
                for number in range(passes):
                    signs = unit @ projections(number, matrix.shape[1]) > 0
                    code = signs @ (1 << np.arange(HASHES - 1, -1, -1, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), matrix.shape[1] * 1000 + number)), pa.array(code), pa.array(ids), data],
                        names=["pass", "code", "id", "unit"])
    return per_batch


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of equal values in the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in range(keys)], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for begin, end in zip(cuts, cuts[1:]):
            key = tuple(values[begin])
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            current = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _window_links(threshold: float, window: int):
    """Links that join what is near within chunks of sorted rows; a row is compared with up to ``window`` rows after it."""
    def link(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, passes = chunk["id"].to_numpy(), chunk["pass"].to_numpy()
        for number in np.unique(passes):
            rows = np.flatnonzero(passes == number)
            unit = _matrix(chunk["unit"].take(pa.array(rows)))
            group = np.arange(len(rows))
            for s in range(0, len(rows), window):
                i, j = np.nonzero(unit[s:s + window] @ unit[s:s + 2 * window].T >= threshold)
                near = (j > i) & (j - i <= window)
                i, j = s + i[near], s + j[near]
                while (group[i] != group[j]).any():
                    # The larger of two groups' first rows points at the smaller, then every row at its group's first.
                    a, b = group[i], group[j]
                    np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
                    while (group[group] != group).any():
                        group = group[group]
            joined = np.flatnonzero(group != np.arange(len(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows[group[joined]]]), pa.array(ids[rows[joined]])], names=["a", "b"])

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _runs(batches, 1):
            yield from link(chunk)

    return per_partition


def passes_for(rows: int, threshold: float, window: int = WINDOW) -> int:
    """Passes after which a lone pair at the threshold is missed with a chance of ``MISSED``, whatever the number of rows.

    A pass finds a pair whose leading hashes agree, as many as it takes to
    divide the rows into groups no larger than the window.
    """
    leading = max(math.ceil(math.log2(max(rows, 1) / window)), 0)
    found = (1 - math.acos(threshold) / math.pi) ** leading
    return PASSES if found == 1 else max(PASSES, math.ceil(math.log(MISSED) / math.log1p(-found)))


def near_links(vectors: DataFrame, threshold: float, passes: int, window: int = WINDOW) -> DataFrame:
    """Links (a, b) that connect the ``vectors(id, vector)`` found with a cosine of at least ``threshold``.

    A chunk of sorted rows gives fewer links than it has rows, however many of its pairs are near.
    """
    rows = vectors.mapInArrow(_sorted_rows(passes), "pass long, code long, id long, unit binary")
    placed = with_position(rows, [F.col("pass"), F.col("code"), F.col("id")])
    at = F.col("position") - 1
    own = placed.select(F.floor(at / CHUNK).alias("chunk"), "position", "pass", "id", "unit")
    # The first rows of a chunk are also the last neighbours of the chunk before it.
    lent = placed.where((at >= CHUNK) & (at % CHUNK < window)).select(
        (F.floor(at / CHUNK) - 1).alias("chunk"), "position", "pass", "id", "unit")
    return (own.union(lent).repartition("chunk").sortWithinPartitions("chunk", "position")
            .mapInArrow(_window_links(threshold, window), "a long, b long"))


def _count_near(threshold: float):
    """(first, others): how many vectors, copies included, are near each one within two blocks of a component."""
    def sums(unit: np.ndarray, others: np.ndarray, copies: np.ndarray) -> np.ndarray:
        return np.concatenate([(unit[s:s + 512] @ others.T >= threshold) @ copies for s in range(0, len(unit), 512)])

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 3):
            first, copies, block = (table[c].to_numpy() for c in ("first", "copies", "block"))
            unit = np.array(table["vector"].combine_chunks().flatten(), np.float64).reshape(len(first), -1)
            unit /= np.sqrt((unit ** 2).sum(axis=1))[:, None]
            low = block == table["low"][0].as_py()
            near = np.zeros(len(first), np.int64)
            if low.all():
                # Each vector is near itself, which is no link.
                near = sums(unit, unit, copies) - copies * ((unit * unit).sum(axis=1) >= threshold)
            elif low.any():
                near[low] = sums(unit[low], unit[~low], copies[~low])
                near[~low] = sums(unit[~low], unit[low], copies[low])
            yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(near)], names=["first", "others"])

    return per_partition


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """(first, others): the exact number of near vectors of each of ``members(first, copies, vector, component)``.

    A component's vectors are dealt into blocks, and every two blocks are compared in a
    task of their own, which returns counts and no pairs.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > SMALL_BLOCK)
    blocks = F.greatest(F.least(F.ceil(F.col("size") / SMALL_BLOCK), F.lit(SPREAD)), F.ceil(F.col("size") / LARGE_BLOCK))
    # Only components of several blocks are listed, so the list is short.
    dealt = (members.join(F.broadcast(sizes.select("component", blocks.alias("blocks"))), "component", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64("first"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    keys = ["component", "low", "high"]
    return (dealt.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "first", "copies", "vector")
            .repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_count_near(threshold), "first long, others long")
            .groupBy("first").agg(F.sum("others").alias("others")))


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component): each row's number of near duplicates and the smallest id its links reach.

    Equal vectors are compared once and counted as often as they occur, so any number of
    copies takes one place in a window.  Vectors that are NULL, empty or
    zero, or hold NULL or non-finite components, link with nothing, and
    vectors of different lengths are not compared.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(usable("vector") & F.exists("vector", lambda x: x != 0))
    distinct = stored(good.groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    links = near_links(distinct.select(F.col("first").alias("id"), "vector"), threshold, passes_for(distinct.count(), threshold))
    groups = stored(connected_components(links).withColumnRenamed("node", "first"), "vector-groups")
    counted = count_links(distinct.join(groups, "first"), threshold)
    known = (distinct.join(counted, "first", "left").join(groups, "first", "left")
             .select("vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "first").alias("component")))
    found = good.join(known, "vector").select("id", "n_links", "component")
    others = rows.where(~(usable("vector") & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))))
    return found.union(others.select("id", F.lit(0).cast("long"), "id"))
