"""Writers for counts, reports and point documents.

Every writer runs on the executors through Spark's file committers; a
failed write fails the job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.sources.csv_files import CSV_OPTIONS


def write_counts_csv(df: DataFrame, path: str, max_files: int = 2) -> None:
    """Headered CSV in at most ``max_files`` files; refuses an existing path.

    ``repartition`` rather than ``coalesce``, so the aggregate feeding the
    writer keeps its full parallelism and only the small result is moved.
    """
    (df.repartition(max_files).write.mode("errorifexists")
     .options(**CSV_OPTIONS).csv(path))


def write_key_counts_text(df: DataFrame, path: str, key: str = "key", count: str = "count",
                          mode: str = "errorifexists") -> None:
    """One ``key<TAB>count`` line per key, sorted by key (UTF-8 byte order), one file, no header.

    The counts, one row per key, are sorted by the one task that writes them.
    """
    lines = df.select(F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value"), key)
    lines.repartition(1).sortWithinPartitions(key).select("value").write.mode(mode).text(path)


def report_json(report: DataFrame, pretty: bool = True) -> DataFrame:
    """Render each report row as one JSON object (map entries keep their order)."""
    options = {"pretty": "true"} if pretty else {}
    return report.select(F.to_json(F.struct(*report.columns), options).alias("value"))


def write_document(doc: DataFrame, path: str) -> None:
    """Write a one-row, one-column text document as a single file, replacing old output."""
    doc.coalesce(1).write.mode("overwrite").text(path)


def write_report(report: DataFrame, path: str) -> None:
    """One pretty-printed JSON object per report row, in a single file that replaces any old one."""
    write_document(report_json(report), path)


def state_report_document(state_report: DataFrame) -> DataFrame:
    """The per-state report as one JSON object keyed by state (keys in ascending order)."""
    entry = F.struct(F.col("station_count"), F.col("fuel_type_counts"))
    by_state = F.array_sort(
        F.collect_list(F.struct(F.col("state").alias("key"), entry.alias("value"))),
        lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
    doc = state_report.agg(F.map_from_entries(by_state).alias("doc"))
    return doc.select(F.to_json("doc", {"pretty": "true"}).alias("value"))


def write_state_report(state_report: DataFrame, path: str) -> None:
    """Write the per-state report as one JSON object keyed by state, replacing old output."""
    write_document(state_report_document(state_report), path)


POINTS_PER_DOCUMENT = 500_000


def write_points(points: DataFrame, path: str, shards: int | None = None,
                 points_per_document: int = POINTS_PER_DOCUMENT, mode: str = "errorifexists") -> int:
    """Write points as compact ``{"stations": [...]}`` documents, one file per hash shard of the id.

    Each shard's document is assembled and written on an executor; no point
    list passes through the driver.  ``shards=1`` gives a single document;
    by default the shard count is chosen from a count of the points so that a
    document (and the task building it) holds about ``points_per_document``
    points at most.
    Returns the shard count used.
    """
    cached = shards is None
    if cached:
        # Counting and writing both read the points; keep them for the second pass.
        points = points.select("id", "latitude", "longitude").persist(StorageLevel.MEMORY_AND_DISK)
        shards = max(1, -(-points.count() // points_per_document))
    try:
        point = F.struct(F.col("id"), F.col("latitude"), F.col("longitude"))
        shard = F.pmod(F.xxhash64("id"), F.lit(shards))
        docs = (points.select(shard.alias("shard"), point.alias("p"))
                .groupBy("shard").agg(F.collect_list("p").alias("stations"))
                .select("shard", F.to_json(F.struct("stations")).alias("value")))
        docs.write.mode(mode).partitionBy("shard").text(path)
    finally:
        if cached:
            points.unpersist()
    return shards


def append_cells(cells: DataFrame, path: str) -> None:
    """Append cell versions to a parquet cell table; older versions stay readable."""
    cells.write.mode("append").parquet(path)
