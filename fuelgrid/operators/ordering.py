"""Sorting, ranking and top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.session import ensure_checkpoint_dir


def measure_order(measure: str, keys: Sequence[str]) -> list[Column]:
    """Measure descending with NULL last, then keys ascending with NULL first."""
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]


def keys_order(keys: Sequence[str], measure: str | None = None,
               tie_keys: Sequence[str] = ()) -> list[Column]:
    """Keys ascending with NULL first, then the measure descending, then tie keys ascending."""
    order = [F.col(k).asc_nulls_first() for k in keys]
    if measure:
        order.append(F.col(measure).desc_nulls_last())
    order.extend(F.col(k).asc_nulls_first() for k in tie_keys)
    return order


def sort_by_measure(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Rows ordered by ``measure`` descending (NULL last), ties by ``keys``."""
    return df.orderBy(*measure_order(measure, keys))


def sort_by_keys(df: DataFrame, keys: Sequence[str], measure: str | None = None,
                 tie_keys: Sequence[str] = ()) -> DataFrame:
    """Rows ordered by ``keys`` (NULL first), then ``measure`` descending, then ``tie_keys``."""
    return df.orderBy(*keys_order(keys, measure, tie_keys))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based rank of each row in a total ``order``, without a single-partition window.

    The rows are range-sorted in parallel and materialised once with a
    reliable checkpoint, so both passes below see the same partitions.  A
    tiny per-partition count table (one row per partition) gives each
    partition its starting offset, which is broadcast back; a row's position
    is its offset plus its index within the partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    # One row per partition, so this window stays small at any data size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    positioned = ranked.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long").alias(name)
    # The broadcast join keeps each sorted partition in place, so the rows
    # already come out in position order; no second sort is needed.
    return positioned.select(position, *df.columns)


def top_n(df: DataFrame, order: Sequence[Column], n: int = 20, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged on one
    task, so only ``n`` rows per partition travel; the ranking window then
    runs over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(name), *df.columns)
