"""Shares of a total, as chart labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.numbers import percent_half_up


def with_share(counts: DataFrame, count_col: str = "count", name: str = "share_pct") -> DataFrame:
    """Add each row's percentage of the column total, rounded half up to one decimal.

    The total is a scalar subquery, evaluated once and shipped to every task;
    no window collapses the rows into one partition.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(name, percent_half_up(F.col(count_col), total))
