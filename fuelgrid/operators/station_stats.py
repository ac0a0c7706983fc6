"""Analyses of the typed station feed (keys taken exactly as stored unless noted)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.dates import open_year
from fuelgrid.operators.counting import count_by
from fuelgrid.operators.filters import DEFAULT_CITIES, filter_cities
from fuelgrid.session import ensure_checkpoint_dir


def avg_ports_by_state(stations: DataFrame) -> DataFrame:
    """Mean Level 2 ports per state over all rows; NULL ports are skipped, zeros count."""
    return stations.groupBy("state").agg(F.avg("ev_level2_ports").alias("avg_ports"))


def public_private_ratio(stations: DataFrame, public: str = "Public", private: str = "Private") -> DataFrame:
    """Per state: exact ``Public`` and ``Private`` counts and Public / (Private + 1).

    Both counts come from one aggregate, so a state with neither label gets
    0.0 rather than a missing pivot column.
    """
    counts = stations.groupBy("state").agg(
        F.count_if(F.col("access") == public).alias("public_count"),
        F.count_if(F.col("access") == private).alias("private_count"))
    return counts.withColumn(
        "public_private_ratio",
        F.col("public_count").cast("double") / (F.col("private_count") + 1).cast("double"))


def count_by_city(stations: DataFrame) -> DataFrame:
    """Rows per city text; same-named cities in different states merge."""
    return count_by(stations, ["city"], count_name="station_count")


def city_fuel_counts(stations: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """Fuel mix of the chosen cities: rows per (city, fuel)."""
    return count_by(filter_cities(stations, cities), ["city", "fuel"])


def openings_by_year(stations: DataFrame, fmt: str = "MM/dd/yyyy") -> DataFrame:
    """Rows per strict open-date year; unreadable dates form the NULL year."""
    return (stations.select(open_year("open_date", fmt).alias("year"))
            .groupBy("year").agg(F.count(F.lit(1)).alias("count")))


def fuel_state_counts(stations: DataFrame) -> DataFrame:
    """Rows per lower-cased (fuel, state), dropping rows missing either code (NULL or empty)."""
    return count_by(stations, ["fuel", "state"], policy="drop_null")


def approx_distinct_ids_by_state(stations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL ids per state from mergeable HLL sketches.

    Sketches are built map-side and merged after the shuffle, so the cost per
    state is a few kilobytes whatever its size.  Small sets stay in the
    sketch's exact list mode; at ``lg_config_k=14`` the large-set error is
    about 0.8%.
    """
    return (stations.groupBy("state")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("approx_ids")))


def approx_ports_median_by_state(stations: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median Level 2 ports per state (rank error at most about n / ``accuracy``).

    Each state keeps a mergeable quantile summary whose size grows with
    ``accuracy``, not with its rows; the default gives 0.1% rank error.
    """
    return (stations.groupBy("state")
            .agg(F.percentile_approx("ev_level2_ports", 0.5, accuracy).alias("median_ports")))


MISSING_LABEL = "(missing)"


def access_pivot(stations: DataFrame, labels: Sequence[str | None] | None = None) -> DataFrame:
    """One count column per access label, gaps filled with 0 (keys kept as stored).

    Rows are counted per (state, label) first, so each state then carries a
    small label-to-count map; every output column is a lookup in that map.
    ``labels`` fixes the columns; without it the distinct labels are read
    once (a small set of codes).  A NULL label gets the column ``(missing)``;
    labels that differ only in case get numbered column names, since Spark
    resolves column names case-insensitively.
    """
    marker = "\u0000"
    counts = count_by(stations, ["state", "access"]).withColumn(
        "access", F.coalesce(F.col("access"), F.lit(marker)))
    if labels is None:
        # The counts are small; materialise them once so finding the labels
        # and building the table do not both rescan the stations.
        ensure_checkpoint_dir(counts.sparkSession)
        counts = counts.checkpoint(eager=True)
        labels = [r["access"] for r in counts.select("access").distinct().orderBy("access").collect()]
    keys = [marker if label in (None, marker) else label for label in labels]
    by_state = counts.groupBy("state").agg(
        F.map_from_entries(F.collect_list(F.struct("access", "count"))).alias("_labels"))
    seen: dict[str, int] = {"state": 1}
    columns = []
    for key in keys:
        name = MISSING_LABEL if key == marker else key
        n = seen.get(name.lower(), 0)
        seen[name.lower()] = n + 1
        name = name if n == 0 else f"{name} ({n + 1})"
        columns.append(F.coalesce(F.try_element_at("_labels", F.lit(key)), F.lit(0)).cast("long").alias(name))
    return by_state.select("state", *columns)
