"""A stored cell table that is compacted while others read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelgrid.schema import CELL_SCHEMA
from fuelgrid.session import numbered_folders

CELL = ["row_key", "family", "qualifier"]


def newest_versions(cells: DataFrame, versions: int = 1) -> DataFrame:
    """The rows with the ``versions`` highest version numbers of each cell; of rows equal in cell and version, one.

    Copies are merged before the versions are ranked, and Spark drops lower ranks before
    its shuffle, so a cell with very many versions stays small.
    """
    once = cells.groupBy(*CELL, "version").agg(F.first("value").alias("value"))
    newest = Window.partitionBy(*CELL).orderBy(F.desc("version"))
    return once.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= versions).select(*CELL, "version", "value")


def write_cell_table(cells: DataFrame, path: str) -> None:
    """Write ``cells`` as the current state of the table at ``path``; readers see it once it is complete."""
    cells.select(*CELL_SCHEMA.names).write.parquet(numbered_folders(cells.sparkSession, path)[1])


def read_cell_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete state of the table; a reader keeps what it started with while a newer state is written."""
    return spark.read.schema(CELL_SCHEMA).parquet(numbered_folders(spark, path)[0][-1])


def compact_cell_table(spark: SparkSession, path: str, versions: int = 1) -> DataFrame:
    """Replace the table by one with only the newest versions of each cell, and return it.

    Older states stay on disk for those who still read them; deleting them is up to the table's owner.
    """
    write_cell_table(newest_versions(read_cell_table(spark, path), versions), path)
    return read_cell_table(spark, path)
