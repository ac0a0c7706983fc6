"""End-to-end jobs: read an input, compute, write the result where the caller says.

Each job takes its input and output locations as arguments and returns the
written result read back, so a caller sees exactly what landed on storage.
Writers run on the executors; a failed write fails the job.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fuelgrid.functions.dates import open_year
from fuelgrid.functions.text import decode_utf8
from fuelgrid.operators import geo, reports
from fuelgrid.operators.charts import chart_tables
from fuelgrid.operators.cleaning import one_per_station, split_unusable
from fuelgrid.operators.filters import DEFAULT_CITIES
from fuelgrid.operators.loading import as_cell_table, cells_from_feed
from fuelgrid.operators.ordering import keys_order, measure_order
from fuelgrid.operators.records import station_records
from fuelgrid.operators.station_stats import fuel_state_counts
from fuelgrid.plans.line_queries import key_counts
from fuelgrid.schema import CELL_SCHEMA, RECORD_MAPPING, STATION_SCHEMA
from fuelgrid.session import stored
from fuelgrid.sinks.files import (append_cells, write_counts_csv, write_key_counts_text, write_points,
                                  write_report, write_state_report)
from fuelgrid.sources.cells import scan_cells
from fuelgrid.sources.csv_files import CSV_READ_OPTIONS, read_station_csv, write_station_csv
from fuelgrid.sources.lines import parse_station_lines, reject_lines
from fuelgrid.sources.reports import read_ev_report, read_points, read_state_report, read_summary_report
from fuelgrid.streaming import running_state_counts, start_live_counts, start_snapshot_query, stream_station_csv

log = logging.getLogger("fuelgrid.jobs")

COUNTS_CSV_SCHEMA = T.StructType([
    T.StructField("fuel", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("count", T.LongType()),
])


def fuel_state_count_job(spark: SparkSession, input_path: str, output_path: str,
                         max_files: int = 2) -> DataFrame:
    """Count stations per lower-cased (fuel, state) in headered station CSV files.

    Reads with the declared 24-field schema (an empty field arrives as NULL),
    drops records missing either code, and writes headered CSV in at most
    ``max_files`` files to a folder that must not exist yet.
    """
    counts = fuel_state_counts(read_station_csv(spark, input_path))
    write_counts_csv(counts, output_path, max_files)
    return spark.read.options(**CSV_READ_OPTIONS).schema(COUNTS_CSV_SCHEMA).csv(output_path)


def read_key_counts_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>count`` lines back; the count follows the last tab, so keys may hold tabs."""
    line = r"(?s)^(.*)\t([0-9]+)\z"
    value = F.col("value")
    return spark.read.text(path, lineSep="\n").select(F.regexp_extract(value, line, 1).alias("key"),
                                        F.regexp_extract(value, line, 2).cast("long").alias("count"))


def fuel_state_key_count_job(spark: SparkSession, lines: DataFrame, output_path: str,
                             rejects_path: str | None = None, plain: DataFrame | None = None) -> DataFrame:
    """Count parsed CSV lines per ``fuel_state`` key and write ``key<TAB>count`` text.

    ``lines`` has (file_name, line_no, value).  Header lines and records under
    seven fields are skipped; malformed lines never fail the job: they are
    written to ``rejects_path`` (parquet) when given, and logged by count.
    The output is one key-sorted file without header.  Counting needs no line
    numbers: ``plain`` may give the same lines as a bare ``value`` column, which
    is cheaper to read than numbered text.
    """
    rejects = reject_lines(lines)
    if rejects_path:
        rejects.write.mode("errorifexists").parquet(rejects_path)
        log.info("rejected lines written to %s", rejects_path)
    else:
        log.info("rejected lines: %d", rejects.count())
    write_key_counts_text(key_counts(parse_station_lines(lines if plain is None else plain, keep=())), output_path)
    return read_key_counts_text(spark, output_path)


def summary_report_job(spark: SparkSession, cells: DataFrame, output_path: str) -> DataFrame:
    """Write the summary report of a cell table as one pretty-printed JSON document.

    One scan and one shuffle of the cells: the decoded rows are counted per
    label of each dimension and by whether they have an id; only that table
    of a few hundred rows is kept, and it feeds both the reported row counts
    and the report.
    """
    scanned = scan_cells(cells, RECORD_MAPPING)
    pairs = reports.summary_pair_counts(scanned, with_row_counts=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = {r["key"]: r["count"] for r in pairs.filter(F.col("dim") == reports.ROWS_DIM).collect()}
        log.info("rows scanned: %d, records with an id: %d", sum(rows.values()), rows.get("id", 0))
        write_report(reports.fuel_summary_from_pairs(pairs.filter(F.col("dim") != reports.ROWS_DIM)), output_path)
    finally:
        pairs.unpersist()
    return read_summary_report(spark, output_path)


def state_ev_reports_job(spark: SparkSession, cells: DataFrame, state_path: str, ev_path: str,
                         code: str = "elec") -> tuple[DataFrame, DataFrame]:
    """Write the per-state report and the electric-station access report as JSON documents.

    Both come from one decoding of the cells and one grouping-sets aggregate
    (see ``state_and_ev_counts``); only that small table is kept for the two
    writes.  Returns (state rows, EV report row) read back from the documents.
    """
    counts = reports.state_and_ev_counts(station_records(scan_cells(cells, RECORD_MAPPING)), code)
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_state_report(reports.state_analysis_from_counts(counts), state_path)
        write_report(reports.ev_analysis_from_counts(counts), ev_path)
    finally:
        counts.unpersist()
    return read_state_report(spark, state_path), read_ev_report(spark, ev_path)


def coordinates_export_job(spark: SparkSession, cells: DataFrame, output_path: str,
                           rejects_path: str | None = None, shards: int | None = None) -> DataFrame:
    """Export every station's coordinates as ``{"stations": [...]}`` JSON documents.

    Bad axes become 0.0 and never drop the row.  ``shards=1`` writes one
    document; by default documents are sized from the point count.  Each non-empty unparsable
    coordinate is reported (written to ``rejects_path`` when given, and
    counted in the log) without failing the job.
    """
    scanned = scan_cells(cells, geo.POINT_MAPPING).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        invalid = geo.invalid_coordinates(scanned)
        if rejects_path:
            invalid.write.mode("errorifexists").parquet(rejects_path)
        else:
            log.info("unparsable coordinates: %d", invalid.count())
        write_points(geo.coordinates(scanned), output_path, shards)
    finally:
        scanned.unpersist()
    return read_points(spark, output_path)


def batch_station_analysis(stations: DataFrame, cities: Sequence[str] = DEFAULT_CITIES) -> DataFrame:
    """The five batch analyses of a station table from one scan and one shuffle.

    Average ports and public/private counts per state, stations per city, the
    fuel mix of the chosen cities and openings per year are grouping sets of
    a single aggregate.  Result columns: ``analysis`` names the grouping and
    the key and measure columns it fills.
    """
    base = stations.select(
        "state", "city", "fuel", "ev_level2_ports", "access",
        open_year("open_date").alias("year"),
        F.when(F.col("city").isin(*cities), F.col("city")).alias("chosen_city"))
    keys = ["state", "city", "chosen_city", "fuel", "year"]
    sets = {"by_state": ["state"], "by_city": ["city"], "city_fuel": ["chosen_city", "fuel"], "by_year": ["year"]}

    def gid(cols: list[str]) -> int:
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols)

    agg = base.groupingSets(list(sets.values()), *keys).agg(
        F.grouping_id().alias("_gid"),
        F.avg("ev_level2_ports").alias("avg_ports"),
        F.count_if(F.col("access") == "Public").alias("public_count"),
        F.count_if(F.col("access") == "Private").alias("private_count"),
        F.count(F.lit(1)).alias("count"))
    analysis = F.lit(None).cast("string")
    for name, cols in sets.items():
        analysis = F.when(F.col("_gid") == gid(cols), F.lit(name)).otherwise(analysis)
    return (agg.withColumn("analysis", analysis)
            .filter((F.col("analysis") != "city_fuel") | F.col("chosen_city").isNotNull())
            .withColumn("public_private_ratio",
                        F.col("public_count").cast("double") / (F.col("private_count") + 1).cast("double"))
            .select("analysis", "state", F.coalesce("chosen_city", "city").alias("city"), "fuel", "year",
                    "avg_ports", "public_count", "private_count", "public_private_ratio", "count"))


def batch_station_analysis_job(spark: SparkSession, input_path: str,
                               cities: Sequence[str] = DEFAULT_CITIES, show_rows: int = 20) -> DataFrame:
    """Read the station CSV once and print the five analyses, each in its own order.

    The grouped result is small (one row per state, city, chosen city and
    fuel, and year); it is persisted so the five printouts do not rescan.
    """
    result = batch_station_analysis(read_station_csv(spark, input_path), cities)
    result = result.persist(StorageLevel.MEMORY_AND_DISK)
    views = [
        ("by_state", ["state", "avg_ports"], measure_order("avg_ports", ["state"])),
        ("by_state", ["state", "public_count", "private_count", "public_private_ratio"],
         measure_order("public_private_ratio", ["state"])),
        ("by_city", ["city", F.col("count").alias("station_count")], measure_order("count", ["city"])),
        ("city_fuel", ["city", "fuel", "count"], keys_order(["city"], "count", ["fuel"])),
        ("by_year", ["year", "count"], keys_order(["year"])),
    ]
    for name, cols, order in views:
        result.filter(F.col("analysis") == name).orderBy(*order).select(*cols).show(show_rows, truncate=False)
    return result


def station_cells_load_job(spark: SparkSession, feed: DataFrame, table_path: str) -> DataFrame:
    """Upsert the feed into a parquet cell table at ``table_path`` as new cell versions.

    Returns the newest version of each cell in the table, with text values.
    """
    append_cells(as_cell_table(cells_from_feed(feed)), table_path)
    table = spark.read.schema(CELL_SCHEMA).parquet(table_path)
    return (table.groupBy("row_key", "family", "qualifier").agg(F.max_by("value", "version").alias("value"))
            .withColumn("value", decode_utf8("value")))


def stream_state_counts_job(spark: SparkSession, folder: str, checkpoint: str, sink: str = "console",
                            path: str | None = None, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a running station count per state over the station CSV files arriving in ``folder``.

    Files are read with the declared 24-field schema.  Every micro-batch prints
    the complete result with its text untruncated; the ``snapshot`` sink also
    writes it below ``path``.  The returned query runs until stopped.
    """
    stations = stream_station_csv(spark, folder, schema=STATION_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    return start_snapshot_query(running_state_counts(stations), sink, checkpoint, trigger=trigger, path=path, show_rows=20)


def live_station_counts_job(spark: SparkSession, folder: str, checkpoint: str, path: str, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the live number of stations per state over the station CSV files arriving in ``folder``.

    Unlike ``stream_state_counts_job``, an updated station counts once, with its newest record.  The files hold the
    arrival columns too.  Every micro-batch prints the result and writes it whole below ``path``; the query runs until stopped.
    """
    stations = stream_station_csv(spark, folder, max_files_per_trigger=max_files_per_trigger)
    return start_live_counts(stations, path, checkpoint, trigger=trigger, show_rows=20)


def station_cleaning_job(spark: SparkSession, feed: DataFrame, output_path: str, rejects_path: str) -> DataFrame:
    """Write the cleaned station file that the analyses read, one record per station, as headered CSV.

    Rows without an id, fuel or state are written unchanged to ``rejects_path`` (Parquet) with
    the reason.  Both folders must not exist yet.
    """
    usable, aside = split_unusable(feed)
    aside.write.mode("errorifexists").parquet(rejects_path)
    write_station_csv(one_per_station(usable), output_path)
    return read_station_csv(spark, output_path)


def map_layers_job(spark: SparkSession, documents: str) -> DataFrame:
    """The layers of the station maps from the exported point documents in the folder ``documents``, which are read once."""
    return geo.map_layers(stored(read_points(spark, documents), "map-points"))


def chart_tables_job(spark: SparkSession, summary_path: str, state_path: str, ev_path: str, state_names: DataFrame,
                     fuel_names: DataFrame) -> DataFrame:
    """The labelled numbers behind the seven charts, from the three written report documents."""
    return chart_tables(read_summary_report(spark, summary_path), read_state_report(spark, state_path),
                        read_ev_report(spark, ev_path), state_names, fuel_names)
