"""Building, merging and flattening count maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.text import _col


def count_map(key: Column | str, count: Column | str) -> Column:
    """Aggregate (key, count) rows of a group into a map with keys in ascending order.

    Use it after counting, so each map holds one entry per distinct key rather
    than one per input row.
    """
    entries = F.sort_array(F.collect_list(F.struct(_col(key).alias("key"), _col(count).alias("value"))))
    return F.map_from_entries(entries)


def explode_count_map(df: DataFrame, map_col: str, key_name: str = "label",
                      value_name: str = "count", keep: list[str] | None = None) -> DataFrame:
    """One row per map entry, carrying the ``keep`` columns along."""
    keep = keep or []
    return df.select(*keep, F.explode(map_col).alias(key_name, value_name))


def merge_count_maps(df: DataFrame, group_cols: list[str], map_col: str,
                     key_name: str = "key") -> DataFrame:
    """Merge the count maps of each group, adding the values of equal keys.

    The maps are exploded and summed per (group, key) first, so a hot group is
    combined map-side before the shuffle; the merged map is built last.
    """
    summed = (explode_count_map(df, map_col, key_name, "_value", keep=group_cols)
              .groupBy(*group_cols, key_name)
              .agg(F.sum("_value").alias("_value")))
    return summed.groupBy(*group_cols).agg(count_map(key_name, "_value").alias(map_col))
