"""The labelled numbers behind the report charts, as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.functions.numbers import percent_half_up
from fuelgrid.operators.labels import fuel_labels, stack_offsets, state_fuel_dense, state_labels

CHART_SCHEMA = {"chart": "string", "category": "string", "label": "string", "series": "string", "series_label": "string",
                "position": "bigint", "count": "bigint", "share_pct": "double", "stack_bottom": "bigint"}


def _in_shape(rows: DataFrame) -> DataFrame:
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in CHART_SCHEMA.items()])


def _from_map(report: DataFrame, column: str, chart: str) -> DataFrame:
    """One row per label of a report's count map."""
    return report.select(F.lit(chart).alias("chart"), F.explode(column).alias("category", "count")).withColumn("label", F.col("category"))


def _with_position(rows: DataFrame) -> DataFrame:
    """Places by count, largest first; a chart has one row per label."""
    return rows.withColumn("position", F.row_number().over(Window.partitionBy("chart").orderBy(F.desc("count"), "category")))


def _with_share(rows: DataFrame) -> DataFrame:
    return rows.withColumn("share_pct", percent_half_up("count", F.sum("count").over(Window.partitionBy("chart"))))


def chart_tables(summary: DataFrame, states: DataFrame, electric: DataFrame, state_names: DataFrame, fuel_names: DataFrame) -> DataFrame:
    """One row per bar, slice or segment of the seven charts drawn from the three reports.

    Bar charts have a ``position``, pies a ``share_pct`` to one decimal, and the stacked chart a
    ``stack_bottom`` for each fuel, in ``series``, of a state.
    """
    bars = _with_position(_from_map(summary, "access_type_counts", "access_type_distribution")
                          .union(_from_map(summary, "fuel_type_counts", "fuel_type_distribution")))
    pies = _with_share(_from_map(summary, "state_counts", "state_distribution_pie")
                       .union(_from_map(electric, "ev_access_type_counts", "ev_access_pie")))
    plain = _from_map(electric, "ev_access_type_counts", "ev_access_bar")
    by_state = _with_position(state_labels(states.select(
        F.lit("stations_by_state").alias("chart"), F.col("state").alias("category"), F.col("station_count").alias("count")),
        state_names, "category").withColumnRenamed("state_name", "label"))
    segments = fuel_labels(stack_offsets(state_fuel_dense(states, fuel_names), fuel_names), fuel_names)
    stacked = (segments.join(by_state.select(F.col("category").alias("state"), "label", "position"), "state")
               .select(F.lit("fuel_breakdown_by_state").alias("chart"), F.col("state").alias("category"), "label",
                       F.col("fuel").alias("series"), F.col("fuel_name").alias("series_label"), "position", "count", "stack_bottom"))
    charts = [_in_shape(rows) for rows in (bars, pies, plain, by_state, stacked)]
    result = charts[0]
    for rows in charts[1:]:
        result = result.union(rows)
    return result
