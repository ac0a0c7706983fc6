"""Station records decoded from the cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.schema import RECORD_MAPPING
from fuelgrid.sources.cells import scan_cells


RECORD_COLUMNS = ("fuel", "state", "access")


def station_records(scanned: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """The id and ``columns`` of each scanned row, dropping rows without an id."""
    return scanned.select("id", *columns).filter(F.col("id").isNotNull())


def records_from_cells(cells: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """Station records with the given ``columns``; no other cell is sorted, shuffled or decoded."""
    return station_records(scan_cells(cells, {c: RECORD_MAPPING[c] for c in columns}), columns)


def row_counts(scanned: DataFrame) -> DataFrame:
    """Rows scanned and rows with an id, as one row."""
    return scanned.agg(F.count(F.lit(1)).alias("raw_count"), F.count("id").alias("station_count"))


def row_counts_from_cells(cells: DataFrame) -> DataFrame:
    """Row counts of a cell table; a table row is every cell sharing a row key.

    Only the key column is read, and each row key is counted once after a
    map-side distinct.
    """
    keys = cells.select(F.col("row_key").alias("id")).distinct()
    return row_counts(keys)
