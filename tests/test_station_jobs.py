"""Jobs over station files, streams and points: cleaning, live counts, mixed file layouts, split documents, neighbours."""

import datetime as dt
import json
import math
import os
import random

import pytest
from pyspark.sql import functions as F
from fuelgrid.operators.history import charging_growth, station_versions
from fuelgrid.operators.nearest import EARTH_RADIUS_KM, candidate_pairs, nearest_neighbours, with_reach
from fuelgrid.plans import cell_queries as cq
from fuelgrid.plans import jobs
from fuelgrid.plans.incremental import incremental_report
from fuelgrid.schema import CELL_SCHEMA, FEED_SCHEMA
from fuelgrid.session import numbered_folders
from fuelgrid.sinks.cell_store import compact_cell_table, read_cell_table, write_cell_table
from fuelgrid.sources.cells import scan_cells
from fuelgrid.sources.reports import read_points
from fuelgrid.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows

NOW = {"availableNow": True}


def finish(query):
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def feed_rows(spark, rows):
    """Made-up feed rows of (id, state, source_file, minute of arrival)."""
    start = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([{"id": i, "state": s, "source_file": f, "received_at": start + dt.timedelta(minutes=m)}
                                  for i, s, f, m in rows], FEED_SCHEMA)


def test_versions_follow_changes_across_days(spark):
    hour = 60
    rows = [(1, "IL", "a", 0), (1, "IL", "b", 2 * hour), (1, "WI", "a", 3 * hour), (1, "WI", "a", 3 * hour), (1, "IL", "b", 3 * hour),
            (1, None, "c", 20 * hour), (1, None, "d", 30 * hour), (1, "", "d", 31 * hour), (1, "IL", "d", 90 * hour),
            (2, None, "a", 5), (None, "IL", "a", 5)]
    found = station_versions(feed_rows(spark, rows)).orderBy("id", "valid_from").collect()
    start = dt.datetime(2024, 5, 1)
    hours = lambda t: None if t is None else (t - start).total_seconds() / 3600
    assert [(r.id, r.state, hours(r.valid_from), hours(r.valid_to)) for r in found] == [
        (1, "IL", 0, 20), (1, None, 20, 31), (1, "", 31, 90), (1, "IL", 90, None), (2, None, 5 / 60, None)]


def test_growth_fills_years_without_openings(spark):
    rows = [(1, "elec", "il", "01/05/2018", 2), (2, "elec", "il", "01/05/2018", None), (3, "elec", "wi", "07/01/2020", 4),
            (4, "e85", "wi", "07/01/2022", 4), (5, "elec", "in", None, 1)]
    stations = spark.createDataFrame(rows, "id long, fuel string, state string, open_date string, ev_level2_ports int")
    assert sorted(map(tuple, charging_growth(stations).collect())) == [
        ("il", 2018, 2, 2, 2, 2), ("il", 2019, 0, 0, 2, 2), ("il", 2020, 0, 0, 2, 2), ("wi", 2020, 1, 4, 1, 4)]


@pytest.mark.parametrize("indent", [None, 1])
def test_a_large_point_document_is_read_by_several_tasks(spark, tmp_dir, indent):
    ids = ["1", "a}b", '"}{"', "\\", "}", "},{", "x\ny", "é}", "", "{\"latitude\": 1}"]
    points = [{"latitude": k / 7, "id": ids[k % 500] if k % 500 < len(ids) else str(k), "longitude": -k / 3} for k in range(20_000)]
    os.makedirs(f"{tmp_dir}/docs")
    for name, some in (("all", points), ("none", []), ("one", points[:1])):
        with open(f"{tmp_dir}/docs/{name}.json", "w") as f:
            json.dump({"stations": some}, f, indent=indent, ensure_ascii=False)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = read_points(spark, f"{tmp_dir}/docs")
        tasks = rows.select(F.spark_partition_id()).distinct().count()
        got = sorted((r.id, r.latitude, r.longitude) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted((p["id"], p["latitude"], p["longitude"]) for p in points + points[:1]) and tasks > 5


def test_map_and_chart_jobs_match_expected_sql(spark, data_root, tmp_dir):
    tables = f"{data_root}/odd"
    cells = read_table(spark, tables, "station_cells")
    jobs.coordinates_export_job(spark, cells, f"{tmp_dir}/points", shards=2)
    assert_same_rows(jobs.map_layers_job(spark, f"{tmp_dir}/points"), tables, cq.MAP_LAYERS_SQL)
    jobs.summary_report_job(spark, cells, f"{tmp_dir}/summary")
    jobs.state_ev_reports_job(spark, cells, f"{tmp_dir}/states", f"{tmp_dir}/ev")
    charts = jobs.chart_tables_job(spark, f"{tmp_dir}/summary", f"{tmp_dir}/states", f"{tmp_dir}/ev",
                                   read_table(spark, tables, "state_names"), read_table(spark, tables, "fuel_names"))
    assert_same_rows(charts, tables, cq.CHART_TABLES_SQL)


def distance(a, b):
    """Great-circle distance by the haversine formula."""
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(h, 1)))


def test_nearest_neighbours_equal_all_pairs(spark):
    pick = random.Random(8)
    points = [(90.0, 10.0), (89.9, -170.0), (-90.0, 0.0), (0.0, 179.9999), (0.0, -179.9999), (0.0, 0.0), (-0.0, 0.0), (41.8, -87.6)]
    points += [(41.8 + pick.gauss(0, 0.01), -87.6 + pick.gauss(0, 0.01)) for _ in range(150)]
    points += [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(60)] + [(41.8, -87.6)] * 30
    rows = nearest_neighbours(spark.createDataFrame([(f"s{i}", *p) for i, p in enumerate(points)], "id string, latitude double, longitude double"))
    found = {r.id: r for r in rows.collect()}
    assert len(found) == len(points)
    for i, p in enumerate(points):
        best = min(distance(p, q) for j, q in enumerate(points) if j != i)
        row = found[f"s{i}"]
        assert row.nearest_id != row.id and row.distance_km == pytest.approx(best, abs=1e-6)
        assert distance(p, points[int(row.nearest_id[1:])]) == pytest.approx(best, abs=1e-6)
        assert row.distance_km == 0 or best > 0


def test_nearest_search_compares_few_places_at_any_density(spark):
    """Crowded and lonely places in one table: each is compared only with candidates in its own reach."""
    pick = random.Random(4)
    points = [(40 + pick.gauss(0, 0.2), -90 + pick.gauss(0, 0.2)) for _ in range(3000)] + [(pick.uniform(25, 48), pick.uniform(-120, -70)) for _ in range(3000)]
    rows = spark.createDataFrame([(f"s{i}", *p) for i, p in enumerate(points)], "id string, latitude double, longitude double")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = rows.select(F.col("id").alias("place"), F.col("id").alias("last"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                         F.sin(lat).alias("z"))
    assert candidate_pairs(with_reach(places)).count() < 10 * len(points)


@pytest.mark.parametrize("points", [[], [("a", 1.0, 2.0)]])
def test_a_single_point_has_no_neighbour(spark, points):
    rows = nearest_neighbours(spark.createDataFrame(points, "id string, latitude double, longitude double")).collect()
    assert [tuple(r) for r in rows] == [(p[0], None, None) for p in points]


def test_electric_stations_near_each_other(spark, data_root):
    rows = cq.nearest_ev_station(spark, f"{data_root}/odd").collect()
    _, electric = duckdb_rows(f"{data_root}/odd", cq.FILTER_EV_SQL)
    assert {r.id for r in rows} <= {e[0] for e in electric} and len(rows) > 300
    assert all(r.distance_km >= 0 and r.nearest_id != r.id for r in rows)


def test_compaction_keeps_the_newest_versions_and_older_readers(spark, data_root, tmp_dir):
    cells = [("a", "info", "state", v, bytes([v])) for v in (1, 2, 3, 3)] + [("a", "info", "State", 1, b""), ("b", "x", "y", 9, b"\xff")]
    path = f"{tmp_dir}/made-up"
    write_cell_table(spark.createDataFrame(cells, CELL_SCHEMA), path)
    reader = read_cell_table(spark, path)
    kept = sorted((*r[:4], bytes(r.value)) for r in compact_cell_table(spark, path, versions=2).collect())
    assert kept == sorted(set(cells[1:]))
    assert reader.count() == 6  # still reads the state it started with
    os.makedirs(f"{path}/run=000000007")  # a write that never ended
    assert sorted(r.version for r in compact_cell_table(spark, path).collect()) == [1, 3, 9]
    table = read_table(spark, f"{data_root}/odd", "station_cells")
    write_cell_table(table, f"{tmp_dir}/odd")
    assert_same_rows(compact_cell_table(spark, f"{tmp_dir}/odd"), f"{data_root}/odd", cq.COMPACT_CELLS_SQL)
    before, after = scan_cells(table), scan_cells(read_cell_table(spark, f"{tmp_dir}/odd"))
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_a_report_reads_only_new_and_changed_files(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")

    def deliver(name, states):
        with open(f"{tmp_dir}/in/{name}", "w") as f:
            f.write("State,ID,Fuel Type Code,Groups With Access Code\n" + "".join(f"{s},1,ELEC,Public\n" for s in states))

    def report():
        return {r.state: r.station_count for r in incremental_report(spark, f"{tmp_dir}/in", f"{tmp_dir}/counts").collect()}

    runs = lambda: len(numbered_folders(spark, f"{tmp_dir}/counts")[0])
    deliver("a 1.csv", ["IL", "IL", ""])
    deliver("empty.csv", [])
    assert report() == {"IL": 2, "unknown": 1} and runs() == 1
    assert report() == {"IL": 2, "unknown": 1} and runs() == 1
    deliver("b.csv", ["WI"])
    deliver("a 1.csv", ["IL"])
    os.chmod(f"{tmp_dir}/in/empty.csv", 0o000)  # known already, so it is not opened
    assert report() == {"IL": 1, "WI": 1} and runs() == 2
