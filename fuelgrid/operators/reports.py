"""The station report family: summary, per-state and electric-station reports.

All three count records first (one shuffle on the grouping keys, combined
map-side) and only then fold the small per-key counts into maps, so the maps
hold one entry per distinct key and never per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.maps import count_map
from fuelgrid.functions.text import fill_unknown
from fuelgrid.operators.counting import count_by
from fuelgrid.operators.filters import filter_ev


def count_by_unknown(records: DataFrame, key: str) -> DataFrame:
    """Records per key, NULL counted as ``'unknown'``."""
    return count_by(records, [key], policy="unknown")


SUMMARY_MAPS = {"fuel": "fuel_type_counts", "state": "state_counts", "access": "access_type_counts"}
ROWS_DIM = "_rows"


def summary_pair_counts(rows: DataFrame, with_row_counts: bool = False) -> DataFrame:
    """(dim, key, count): rows per fuel, per state and per access label, NULL as ``'unknown'``.

    Each row is expanded into its three (dimension, key) pairs before one
    aggregate, so a map task sends at most one partial count per distinct
    label of each dimension.  With ``with_row_counts`` the rows may lack an
    id: they are also counted under ``ROWS_DIM`` by whether they have one
    ("id" or "no_id"), and rows without an id give no label pairs.
    """
    has_id = F.col("id").isNotNull() if with_row_counts else F.lit(True)
    pairs = [F.struct(F.lit(d).alias("dim"), F.when(has_id, fill_unknown(d)).alias("key")) for d in SUMMARY_MAPS]
    if with_row_counts:
        pairs.append(F.struct(F.lit(ROWS_DIM).alias("dim"),
                              F.when(has_id, F.lit("id")).otherwise(F.lit("no_id")).alias("key")))
    return (rows.select(F.explode(F.array(*pairs)).alias("p"))
            .groupBy("p.dim", "p.key").agg(F.count(F.lit(1)).alias("count")))


def fuel_summary_from_pairs(pairs: DataFrame) -> DataFrame:
    """The summary report row from ``summary_pair_counts`` rows (empty input gives 0 and empty maps)."""
    def entries(d: str) -> Column:
        wanted = (F.col("dim") == d) & F.col("key").isNotNull()
        return F.map_from_entries(F.sort_array(F.collect_list(
            F.when(wanted, F.struct(F.col("key"), F.col("count")))))).alias(SUMMARY_MAPS[d])

    total = F.sum(F.when((F.col("dim") == "fuel") & F.col("key").isNotNull(), F.col("count")))
    return pairs.agg(F.coalesce(total, F.lit(0)).cast("long").alias("total_stations"),
                     *[entries(d) for d in SUMMARY_MAPS])


def fuel_summary(records: DataFrame) -> DataFrame:
    """One row: total records and maps of counts by fuel, state and access label.

    The three counts share one scan and one shuffle (see
    ``summary_pair_counts``); the maps are folded from the small per-label
    counts.  Empty input gives 0 and three empty maps.
    """
    return fuel_summary_from_pairs(summary_pair_counts(records))


def state_and_ev_counts(records: DataFrame, code: str = "elec") -> DataFrame:
    """Counts behind both the per-state report and the electric-station report, from one aggregate.

    Grouping sets (state, fuel) and (EV access label): ``kind`` is
    ``"state_fuel"`` or ``"ev_access"``.  NULL keys become ``'unknown'``; only
    records whose fuel is exactly ``code`` count towards the access labels.
    """
    keyed = records.select(
        fill_unknown("state").alias("state"), fill_unknown("fuel").alias("fuel"),
        F.when(F.col("fuel") == F.lit(code), fill_unknown("access")).alias("ev_access"))
    grouped = keyed.groupingSets([["state", "fuel"], ["ev_access"]], "state", "fuel", "ev_access").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("count"))
    # grouping_id bits: state, fuel, ev_access; a set's own columns are 0.
    kind = F.when(F.col("_gid") == 1, F.lit("state_fuel")).otherwise(F.lit("ev_access"))
    return (grouped.withColumn("kind", kind)
            .filter((F.col("kind") == "state_fuel") | F.col("ev_access").isNotNull())
            .select("kind", "state", "fuel", "ev_access", "count"))


def state_analysis_from_counts(counts: DataFrame) -> DataFrame:
    """The per-state report from ``state_and_ev_counts`` rows."""
    pairs = counts.filter(F.col("kind") == "state_fuel")
    return (pairs.groupBy("state")
            .agg(F.sum("count").cast("long").alias("station_count"),
                 count_map("fuel", "count").alias("fuel_type_counts")))


def ev_analysis_from_counts(counts: DataFrame) -> DataFrame:
    """The electric-station report from ``state_and_ev_counts`` rows."""
    ev = counts.filter(F.col("kind") == "ev_access")
    return ev.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_ev_stations"),
        count_map("ev_access", "count").alias("ev_access_type_counts"))


def state_fuel_pairs(records: DataFrame) -> DataFrame:
    """(state, fuel, count) with NULL state or fuel as ``'unknown'``."""
    return count_by(records, ["state", "fuel"], policy="unknown")


def state_analysis(records: DataFrame) -> DataFrame:
    """Per state: total records and a map of counts by fuel (no zero entries)."""
    return (state_fuel_pairs(records)
            .groupBy("state")
            .agg(F.sum("count").cast("long").alias("station_count"),
                 count_map("fuel", "count").alias("fuel_type_counts")))


def ev_access_counts(records: DataFrame, code: str = "elec") -> DataFrame:
    """Electric records (fuel exactly ``code``) per access label, NULL as ``'unknown'``."""
    return count_by_unknown(filter_ev(records, code), "access")


def ev_analysis(records: DataFrame, code: str = "elec") -> DataFrame:
    """One row: electric records and a map of their counts by access label."""
    counts = ev_access_counts(records, code)
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_ev_stations"),
        count_map("access", "count").alias("ev_access_type_counts"))
