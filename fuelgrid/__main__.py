"""Command line for the station jobs; run with ``spark-submit`` or ``python -m fuelgrid``.

The master and cluster settings come from the launcher.  Paths may be any
file system Spark can reach.
"""

from __future__ import annotations

import argparse
import logging

from fuelgrid.session import build_session


# Tables behind the charts and the maps, by query name.
CHART_TABLES = ["state_share", "ev_access_share", "state_labels", "fuel_labels", "state_fuel_dense",
                "stack_offsets", "state_fuel_matrix", "fuel_bar_chart", "state_bar_chart", "access_bar_chart"]
MAP_LAYERS = ["geo_center", "geo_markers", "geo_cluster_levels", "geo_density"]


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fuelgrid", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("fuel-state-counts", help="count stations per (fuel, state) in station CSV files")
    s.add_argument("input")
    s.add_argument("output")
    s.add_argument("--max-files", type=int, default=2)

    s = sub.add_parser("fuel-state-key-counts", help="count parsed CSV lines per fuel_state key")
    s.add_argument("lines", help="folder of uploaded CSV text files, or with --table a parquet line table")
    s.add_argument("--table", action="store_true", help="read (file_name, line_no, value) parquet instead of text")
    s.add_argument("output")
    s.add_argument("--rejects")

    s = sub.add_parser("summary-report", help="summary report of a cell table as JSON")
    s.add_argument("cells")
    s.add_argument("output")

    s = sub.add_parser("state-ev-reports", help="per-state and electric-station reports as JSON")
    s.add_argument("cells")
    s.add_argument("state_output")
    s.add_argument("ev_output")

    s = sub.add_parser("coordinates-export", help="station points as JSON documents")
    s.add_argument("cells")
    s.add_argument("output")
    s.add_argument("--rejects")
    s.add_argument("--shards", type=int, help="number of documents; default sized from the point count")

    s = sub.add_parser("batch-analysis", help="print the five batch analyses of station CSV files")
    s.add_argument("input")
    s.add_argument("--cities", nargs="+", default=["Chicago", "Springfield"])

    s = sub.add_parser("load-cells", help="upsert a parquet station feed into a parquet cell table")
    s.add_argument("feed")
    s.add_argument("table")

    s = sub.add_parser("chart-tables", help="write the chart tables of a table folder as parquet")
    s.add_argument("tables", help="folder holding station_cells, state_names and fuel_names parquet")
    s.add_argument("output")

    s = sub.add_parser("map-layers", help="write the map centre, markers, clusters and density grid as parquet")
    s.add_argument("tables", help="folder holding station_cells parquet")
    s.add_argument("output")

    s = sub.add_parser("stream-state-counts", help="running station count per state over arriving CSV files")
    s.add_argument("folder")
    s.add_argument("checkpoint")
    s.add_argument("--sink", choices=["console", "snapshot"], default="console")
    s.add_argument("--path", help="snapshot folder for --sink snapshot")
    s.add_argument("--once", action="store_true", help="process the files present, then stop")

    s = sub.add_parser("clean-stations", help="write the cleaned station file, one record per station, from the feed")
    s.add_argument("feed")
    s.add_argument("output")
    s.add_argument("--rejects", required=True, help="folder for the rows without an id, fuel or state")

    s = sub.add_parser("incremental-report", help="stations per state, fuel and access, reading only new and changed CSV files")
    s.add_argument("folder")
    s.add_argument("store", help="folder that keeps the counts of each file between runs")

    for name, text in (("stream-live-counts", "live station count per state by each station's newest record"),
                       ("stream-ingest", "add arriving station CSV files of any column order to a parquet table")):
        s = sub.add_parser(name, help=text)
        s.add_argument("folder")
        s.add_argument("checkpoint")
        s.add_argument("--path", required=True, help="folder for the result")
        s.add_argument("--once", action="store_true", help="process the files present, then stop")

    s = sub.add_parser("stream-line-validation",
                       help="quarantine malformed lines of arriving CSV text and keep running key counts")
    s.add_argument("folder")
    s.add_argument("quarantine")
    s.add_argument("snapshots")
    s.add_argument("checkpoint")
    s.add_argument("--once", action="store_true", help="process the files present, then stop")
    return p


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run one job."""
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    # A stream's state is split into as many partitions as its shuffle, fixed at
    # its first start; the state is one counter per key, so a few dozen suffice.
    conf = {"spark.sql.shuffle.partitions": "64"} if args.job.startswith("stream-") else None
    spark = build_session(app_name=f"fuelgrid {args.job}", conf=conf)
    from fuelgrid.plans import jobs

    if args.job == "fuel-state-counts":
        jobs.fuel_state_count_job(spark, args.input, args.output, args.max_files).show(20, truncate=False)
    elif args.job == "fuel-state-key-counts":
        from fuelgrid.sources.lines import read_text_lines
        lines = spark.read.parquet(args.lines) if args.table else read_text_lines(spark, args.lines)
        plain = None if args.table else spark.read.text(args.lines, lineSep="\n")
        jobs.fuel_state_key_count_job(spark, lines, args.output, args.rejects, plain)
    elif args.job == "summary-report":
        jobs.summary_report_job(spark, spark.read.parquet(args.cells), args.output)
    elif args.job == "state-ev-reports":
        jobs.state_ev_reports_job(spark, spark.read.parquet(args.cells), args.state_output, args.ev_output)
    elif args.job == "coordinates-export":
        jobs.coordinates_export_job(spark, spark.read.parquet(args.cells), args.output, args.rejects, args.shards)
    elif args.job == "batch-analysis":
        jobs.batch_station_analysis_job(spark, args.input, args.cities)
    elif args.job == "load-cells":
        jobs.station_cells_load_job(spark, spark.read.parquet(args.feed), args.table)
    elif args.job in ("chart-tables", "map-layers"):
        from fuelgrid.plans import cell_queries as cq
        tables = (CHART_TABLES if args.job == "chart-tables" else MAP_LAYERS)
        for name in tables:
            getattr(cq, name)(spark, args.tables).write.mode("errorifexists").parquet(f"{args.output}/{name}")
    elif args.job == "stream-state-counts":
        query = jobs.stream_state_counts_job(spark, args.folder, args.checkpoint, args.sink, args.path,
                                             trigger={"availableNow": True} if args.once else None)
        query.awaitTermination()
    elif args.job == "clean-stations":
        jobs.station_cleaning_job(spark, spark.read.parquet(args.feed), args.output, args.rejects)
    elif args.job == "incremental-report":
        from fuelgrid.plans.incremental import incremental_report
        incremental_report(spark, args.folder, args.store).orderBy("state", "fuel", "access").show(50, truncate=False)
    elif args.job == "stream-live-counts":
        jobs.live_station_counts_job(spark, args.folder, args.checkpoint, args.path,
                                     trigger={"availableNow": True} if args.once else None).awaitTermination()
    elif args.job == "stream-ingest":
        from fuelgrid.streaming import start_station_ingest
        start_station_ingest(spark, args.folder, args.path, args.checkpoint,
                             trigger={"availableNow": True} if args.once else None).awaitTermination()
    elif args.job == "stream-line-validation":
        from fuelgrid.streaming import start_line_validation, stream_text_lines
        queries = start_line_validation(stream_text_lines(spark, args.folder), args.quarantine, args.snapshots,
                                        args.checkpoint, trigger={"availableNow": True} if args.once else None)
        for query in queries:
            query.awaitTermination()


if __name__ == "__main__":
    main()
