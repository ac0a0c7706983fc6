"""Reports over a growing folder of station files that read each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.functions.text import fill_unknown
from fuelgrid.session import numbered_folders
from fuelgrid.sources.csv_files import read_station_csv

KEYS = ["state", "fuel", "access"]
_COUNTS = "file string, modified timestamp, length long, state string, fuel string, access string, station_count long"


def _known_counts(spark: SparkSession, runs: list[str]) -> DataFrame:
    """The counts of each file's latest reading."""
    if not runs:
        return spark.createDataFrame([], _COUNTS)
    # The run's number is part of its path.
    rows = spark.read.schema(_COUNTS).parquet(*runs).withColumn("run", F.regexp_extract(F.col("_metadata.file_path"), "run=([0-9]+)/", 1))
    latest = rows.groupBy("file").agg(F.max("run").alias("run"))
    return rows.join(latest, ["file", "run"]).drop("run")


def incremental_report(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Stations per (state, fuel, access) over all station CSV files in ``folder``, reading only new and changed ones.

    The counts of every file are kept below ``store`` with the file's time and length.  A run reads the files
    that are not known so, writes their counts, and adds up the latest counts of all files; a file that comes
    again replaces its earlier share.  A missing key counts as ``unknown``.  A run that fails leaves nothing behind that
    counts, and one without new files writes nothing.  Files deleted from the folder keep their counts.
    """
    runs, target = numbered_folders(spark, store)
    listed = spark.read.format("binaryFile").load(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("modificationTime").alias("modified"), "length", "path")  # contents stay unread
    fresh = listed.join(_known_counts(spark, runs).select("file", "modified", "length").distinct(), ["file", "modified", "length"], "left_anti")
    files = fresh.collect()  # names only; Spark's reader takes them as a list
    if files:
        rows = read_station_csv(spark, [r.path for r in files], file_path=True)
        counted = (rows.select("file", *[fill_unknown(c).alias(c) for c in KEYS]).groupBy("file", *KEYS)
                   .agg(F.count(F.lit(1)).alias("station_count")))
        # A file without rows is known too.
        facts = spark.createDataFrame(files, fresh.schema)
        facts.drop("path").join(counted, "file", "left").select("file", "modified", "length", *KEYS, "station_count").write.parquet(target)
        runs = [*runs, target]
    return _known_counts(spark, runs).where("station_count > 0").groupBy(*KEYS).agg(F.sum("station_count").alias("station_count"))
