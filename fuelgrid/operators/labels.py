"""Chart tables: readable labels, zero-filled state-by-fuel grids and stack offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.functions.maps import explode_count_map
from fuelgrid.operators.broadcast import checked_broadcast
from fuelgrid.operators.ordering import measure_order
from fuelgrid.session import ensure_checkpoint_dir


def state_labels(state_counts: DataFrame, state_names: DataFrame, state_col: str = "state") -> DataFrame:
    """Add ``state_name``; a code missing from the lookup falls back to its upper-cased form."""
    lookup = checked_broadcast(state_names.select(
        F.col("state_code").alias("_code"), F.col("state_name").alias("_name")))
    joined = state_counts.join(lookup, state_counts[state_col] == lookup["_code"], "left")
    return joined.select(*state_counts.columns,
                         F.coalesce(F.col("_name"), F.upper(F.col(state_col))).alias("state_name"))


def fuel_labels(rows: DataFrame, fuel_names: DataFrame, fuel_col: str = "fuel") -> DataFrame:
    """Add ``fuel_name``; a code missing from the lookup falls back to itself, unchanged."""
    lookup = checked_broadcast(fuel_names.select(
        F.col("fuel_code").alias("_code"), F.col("fuel_name").alias("_name")))
    joined = rows.join(lookup, rows[fuel_col] == lookup["_code"], "left")
    return joined.select(*rows.columns, F.coalesce(F.col("_name"), F.col(fuel_col)).alias("fuel_name"))


def state_fuel_dense(state_report: DataFrame, fuel_names: DataFrame) -> DataFrame:
    """Every state key by every fuel (listed or observed anywhere), 0 where a state has none.

    The fuel list is one small array computed by a scalar subquery and read
    by every task; each state row then expands into its own grid row set, so
    the grid is made without a join and without gathering the states.
    """
    observed = state_report.select(F.explode(F.map_keys("fuel_type_counts")).alias("fuel"))
    listed = fuel_names.select(F.col("fuel_code").alias("fuel"))
    fuels = listed.union(observed).agg(F.sort_array(F.collect_set("fuel")).alias("fuels")).scalar()
    grid = state_report.select("state", "fuel_type_counts", F.explode(fuels).alias("fuel"))
    count = F.coalesce(F.try_element_at("fuel_type_counts", F.col("fuel")), F.lit(0)).cast("long")
    return grid.select("state", "fuel", count.alias("count"))


def fuel_stack_order(fuel_names: DataFrame) -> DataFrame:
    """(fuel code, stacking position) pairs of the fuel lookup."""
    return fuel_names.select(F.col("fuel_code").alias("_code"), F.col("stack_order").alias("_stack"))


def stack_offsets(dense: DataFrame, fuel_names: DataFrame) -> DataFrame:
    """Per state, the running count before each fuel (``stack_bottom``) and after it (``stack_top``).

    Fuels stack in lookup order, then unlisted codes by code point.  The
    window is partitioned by state and holds one row per fuel.
    """
    order = checked_broadcast(fuel_stack_order(fuel_names))
    ranked = dense.join(order, dense["fuel"] == order["_code"], "left")
    before = (Window.partitionBy("state")
              .orderBy(F.col("_stack").asc_nulls_last(), F.col("fuel").asc())
              .rowsBetween(Window.unboundedPreceding, -1))
    bottom = F.coalesce(F.sum("count").over(before), F.lit(0)).cast("long")
    return (ranked.select("state", "fuel", "count", bottom.alias("stack_bottom"))
            .withColumn("stack_top", F.col("stack_bottom") + F.col("count")))


def unique_labels(labels: list[str], taken: tuple[str, ...] = ()) -> list[str]:
    """Column labels made unique under Spark's case-insensitive name resolution, apart from the ``taken`` names too."""
    seen: dict[str, int] = {name.lower(): 1 for name in taken}
    out = []
    for label in labels:
        n = seen.get(label.lower(), 0)
        seen[label.lower()] = n + 1
        out.append(label if n == 0 else f"{label} ({n + 1})")
    return out


def state_fuel_matrix(state_report: DataFrame, state_names: DataFrame, fuel_names: DataFrame) -> DataFrame:
    """Labelled, zero-filled state-by-fuel table for a stacked bar chart.

    One row per state with ``state``, ``state_name`` and ``station_count``,
    then one count column per fuel (listed or observed), labelled with the
    fuel's name and placed in stacking order: lookup order, then unlisted
    codes.  Rows are ordered by station total, largest first.  The distinct
    fuel codes are read once to fix the columns; each column is a lookup in
    the state's own fuel map, so no pivot shuffle is needed.
    """
    # The report is small (one row per state); materialise it once so reading
    # its fuel codes and building the table do not both recompute it.
    ensure_checkpoint_dir(state_report.sparkSession)
    state_report = state_report.checkpoint(eager=True)
    observed = state_report.select(F.explode(F.map_keys("fuel_type_counts")).alias("fuel")).distinct()
    listed = fuel_names.select(F.col("fuel_code").alias("fuel"), "fuel_name", "stack_order")
    fuels = (listed.join(observed, "fuel", "full")
             .orderBy(F.col("stack_order").asc_nulls_last(), F.col("fuel").asc())
             .select("fuel", F.coalesce("fuel_name", "fuel").alias("label")).collect())
    names = unique_labels([r["label"] or "(blank)" for r in fuels], ("state", "state_name", "station_count"))
    counts = [F.coalesce(F.try_element_at("fuel_type_counts", F.lit(r["fuel"])), F.lit(0)).cast("long").alias(n)
              for r, n in zip(fuels, names)]
    labelled = state_labels(state_report, state_names)
    return (labelled.select("state", "state_name", "station_count", *counts)
            .orderBy(*measure_order("station_count", ["state"])))


def fuel_rows(state_report: DataFrame) -> DataFrame:
    """(state, fuel, count) entries of the per-state fuel maps."""
    return explode_count_map(state_report, "fuel_type_counts", "fuel", "count", keep=["state"])
