"""Wide-column cell tables: one row per (row_key, family, qualifier, version)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.text import decode_utf8
from fuelgrid.schema import CELL_MAPPING


def _is_cell(name: str) -> Column:
    family, qualifier = name.split(":", 1)
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def scan_cells(cells: DataFrame, mapping: dict[str, str] | None = None,
               id_col: str = "id") -> DataFrame:
    """One row per row key, with each requested cell's newest value decoded as text.

    ``mapping`` maps output column to ``family:qualifier``.  A row holding none
    of the requested cells still appears, with NULLs.

    Every cell is first reduced to (row key, cell number, version, value),
    where cells that were not requested keep only their row key, so large
    unrelated cells (names, notes) are never sorted or shuffled.  The cells of
    a key are then grouped in one shuffle on ``row_key`` and the newest version
    of each requested cell is picked inside the aggregate (``max_by`` skips
    cells whose ordering is NULL, i.e. other cells); repeated cell rows
    collapse map-side.  Only the winning bytes are decoded.
    """
    mapping = mapping or CELL_MAPPING
    outputs = list(mapping)
    number = F.lit(None).cast("int")
    for i, out in reversed(list(enumerate(outputs))):
        number = F.when(_is_cell(mapping[out]), F.lit(i)).otherwise(number)
    slim = cells.select(
        "row_key", number.alias("_cell"),
        F.when(number.isNotNull(), F.col("version")).alias("_version"),
        F.when(number.isNotNull(), F.col("value")).alias("_value"))
    picks = [F.max_by("_value", F.when(F.col("_cell") == i, F.col("_version"))).alias(out)
             for i, out in enumerate(outputs)]
    newest = slim.groupBy("row_key").agg(*picks)
    return newest.select(F.col("row_key").alias(id_col), *[decode_utf8(out).alias(out) for out in outputs])
