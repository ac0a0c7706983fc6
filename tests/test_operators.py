"""Operators on small hand-built tables with NULLs, repeats and dirty keys."""

import math

import pytest

from pyspark.sql import functions as F

from fuelgrid.functions.maps import merge_count_maps
from fuelgrid.operators import geo, labels, ordering, reports, shares, station_stats, validation
from fuelgrid.operators.counting import count_by
from fuelgrid.operators.filters import filter_ev
from fuelgrid.operators.loading import cells_from_feed
from fuelgrid.operators.records import records_from_cells, row_counts, row_counts_from_cells, station_records
from fuelgrid.schema import FEED_SCHEMA
from fuelgrid.sources.cells import scan_cells

CELL_DDL = "row_key string, family string, qualifier string, version bigint, value binary"


def cells(spark, rows):
    return spark.createDataFrame([(k, f, q, v, bytearray(x) if x is not None else None)
                                  for k, f, q, v, x in rows], CELL_DDL)


def test_scan_cells_newest_version_and_sparse_rows(spark):
    df = cells(spark, [
        ("1", "fuel", "fuel_type_code", 1, b"stale"),
        ("1", "fuel", "fuel_type_code", 2, b"elec"),
        ("1", "fuel", "fuel_type_code", 2, b"elec"),       # repeated cell row
        ("1", "info", "state", 5, b"il"),
        ("2", "info", "city", 1, b"Chicago"),              # no requested cell
        ("3", "access", "groups_with_access_code", 1, b"Private"),
        ("3", "fuel", "fuel_type_code", 7, b"\xffbd"),     # invalid UTF-8
        ("4", "fuel", "fuel_typecode", 9, b"x"),           # qualifier must match exactly
    ])
    got = {r["id"]: r for r in scan_cells(df).collect()}
    assert set(got) == {"1", "2", "3", "4"}
    assert (got["1"]["fuel"], got["1"]["state"], got["1"]["access"]) == ("elec", "il", None)
    assert all(got["2"][c] is None for c in ("fuel", "state", "access", "lat_text", "lon_text"))
    assert got["3"]["fuel"] == "�bd" and got["3"]["access"] == "Private"
    assert got["4"]["fuel"] is None


def test_records_and_row_counts(spark):
    scanned = spark.createDataFrame([("1", "elec", "il", "Public"), (None, "e85", "in", None),
                                     ("3", None, None, None)], "id string, fuel string, state string, access string")
    assert station_records(scanned).count() == 2
    r = row_counts(scanned).first()
    assert (r["raw_count"], r["station_count"]) == (3, 2)
    empty = cells(spark, [])
    r = row_counts_from_cells(empty).first()
    assert (r["raw_count"], r["station_count"]) == (0, 0)


def _records(spark, rows):
    return spark.createDataFrame(rows, "id string, fuel string, state string, access string")


def test_unknown_policy_and_reports(spark):
    recs = _records(spark, [
        ("1", "elec", "il", None), ("2", "elec", "unknown", "Public"), ("3", None, "", "Public"),
        ("4", "ELEC", "il", "Public"), ("5", "elec", None, "Private"), ("6", "e85", "il", "Public"),
    ])
    by_state = {r["state"]: r["count"] for r in reports.count_by_unknown(recs, "state").collect()}
    assert by_state == {"il": 3, "unknown": 2, "": 1}
    summary = reports.fuel_summary(recs).first()
    assert summary["total_stations"] == 6
    assert summary["fuel_type_counts"] == {"elec": 3, "unknown": 1, "ELEC": 1, "e85": 1}
    assert list(summary["access_type_counts"]) == sorted(summary["access_type_counts"])
    for m in ("fuel_type_counts", "state_counts", "access_type_counts"):
        assert sum(summary[m].values()) == 6
    states = {r["state"]: r for r in reports.state_analysis(recs).collect()}
    assert states["il"]["station_count"] == 3
    assert states["il"]["fuel_type_counts"] == {"ELEC": 1, "e85": 1, "elec": 1}
    ev = reports.ev_analysis(recs).first()
    assert ev["total_ev_stations"] == 3
    assert ev["ev_access_type_counts"] == {"Private": 1, "Public": 1, "unknown": 1}
    assert filter_ev(recs).count() == 3


def test_reports_on_empty_input(spark):
    recs = _records(spark, [])
    s = reports.fuel_summary(recs).first()
    assert (s["total_stations"], s["fuel_type_counts"], s["state_counts"], s["access_type_counts"]) == (0, {}, {}, {})
    e = reports.ev_analysis(recs).first()
    assert (e["total_ev_stations"], e["ev_access_type_counts"]) == (0, {})
    assert shares.with_share(reports.ev_access_counts(recs)).count() == 0


STATIONS_DDL = "state string, access string, ev_level2_ports int, city string, fuel string, open_date string"


def test_station_stats(spark):
    rows = ([("IL", "Public", 2, "Chicago", "ELEC", "01/05/2020"), ("IL", "Public", None, "chicago", "elec", "1/5/2020"),
             ("IL", "Private", 4, "Chicago ", "ELEC", None), ("WI", None, None, None, None, "n/a")]
            + [("IN", "Public - Call ahead", 0, "Springfield", "E85", "02/30/2020")] * 5
            + [("IN", "Public", 1, "Springfield", None, "12/01/2019")] * 3 + [("IN", "Private", 1, None, "LPG", "")])
    df = spark.createDataFrame(rows, STATIONS_DDL)
    avg = {r["state"]: r["avg_ports"] for r in station_stats.avg_ports_by_state(df).collect()}
    assert avg["IL"] == 3.0 and avg["WI"] is None and avg["IN"] == 4 / 9
    ratio = {r["state"]: r for r in station_stats.public_private_ratio(df).collect()}
    assert ratio["IN"]["public_private_ratio"] == 1.5 and ratio["IL"]["public_private_ratio"] == 1.0
    assert ratio["WI"]["public_private_ratio"] == 0.0
    cities = {r["city"]: r["station_count"] for r in station_stats.count_by_city(df).collect()}
    assert cities == {"Chicago": 1, "chicago": 1, "Chicago ": 1, None: 2, "Springfield": 8}
    mix = {(r["city"], r["fuel"]): r["count"] for r in station_stats.city_fuel_counts(df).collect()}
    assert mix == {("Chicago", "ELEC"): 1, ("Springfield", "E85"): 5, ("Springfield", None): 3}
    years = {r["year"]: r["count"] for r in station_stats.openings_by_year(df).collect()}
    assert years == {2020: 1, 2019: 3, None: 9}


def test_fuel_state_counts_drop_policy(spark):
    df = spark.createDataFrame([("ELEC", "IL"), ("elec", " IL"), ("", "IL"), (None, "IL"), ("ELEC", "\tIL"),
                                ("Elec", "il")], "fuel string, state string")
    got = {(r["fuel"], r["state"]): r["count"] for r in station_stats.fuel_state_counts(df).collect()}
    assert got == {("elec", "il"): 2, ("elec", " il"): 1, ("elec", "\til"): 1}
    blank = {r["fuel"]: r["count"] for r in count_by(df, ["fuel"], policy="drop_blank").collect()}
    assert blank == {"elec": 4}


def test_labels_dense_and_stack(spark):
    report = spark.createDataFrame(
        [("il", 4, {"elec": 3, "hy": 1}), ("on", 2, {"elec": 2}), ("", 1, {"unknown": 1})],
        "state string, station_count bigint, fuel_type_counts map<string,bigint>")
    fuel_names = spark.createDataFrame([("e85", "Ethanol", 1), ("elec", "Electric", 2)],
                                       "fuel_code string, fuel_name string, stack_order int")
    state_names = spark.createDataFrame([("il", "Illinois")], "state_code string, state_name string")
    named = {r["state"]: r["state_name"] for r in labels.state_labels(report.select("state", "station_count"),
                                                                       state_names).collect()}
    assert named == {"il": "Illinois", "on": "ON", "": ""}
    fuels = {r["fuel"]: r["fuel_name"] for r in labels.fuel_labels(labels.fuel_rows(report), fuel_names).collect()}
    assert fuels == {"elec": "Electric", "hy": "hy", "unknown": "unknown"}
    dense = labels.state_fuel_dense(report, fuel_names)
    grid = {(r["state"], r["fuel"]): r["count"] for r in dense.collect()}
    assert len(grid) == 3 * 4 and grid[("on", "hy")] == 0 and grid[("il", "e85")] == 0
    stacks = labels.stack_offsets(dense, fuel_names).collect()
    il = sorted((r for r in stacks if r["state"] == "il"), key=lambda r: r["stack_bottom"] * 10 + r["stack_top"])
    order = [r["fuel"] for r in sorted(il, key=lambda r: (r["stack_top"], r["stack_bottom"]))]
    assert order[0] == "e85" and {r["fuel"]: r["stack_bottom"] for r in il} == {"e85": 0, "elec": 0, "hy": 3, "unknown": 4}
    for state, total in (("il", 4), ("on", 2), ("", 1)):
        assert max(r["stack_top"] for r in stacks if r["state"] == state) == total
    matrix = labels.state_fuel_matrix(report, state_names, fuel_names)
    assert matrix.columns[:5] == ["state", "state_name", "station_count", "Ethanol", "Electric"]
    assert [r["state"] for r in matrix.collect()] == ["il", "on", ""]


def test_share_rounds_half_up(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 15)], "k string, count bigint")
    got = {r["k"]: r["share_pct"] for r in shares.with_share(counts).collect()}
    assert got == {"a": 6.3, "b": 93.8}


def test_positions_are_a_total_order(spark):
    rows = [(f"c{i % 37}" if i % 11 else None, i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "city string, n int").groupBy("city").agg(F.sum("n").alias("station_count"))
    order = ordering.measure_order("station_count", ["city"])
    ranked = ordering.with_position(df.repartition(7), order).collect()
    expected = df.orderBy(*order).collect()
    assert [r["position"] for r in ranked] == list(range(1, len(expected) + 1))
    assert [(r["city"], r["station_count"]) for r in ranked] == [(r["city"], r["station_count"]) for r in expected]
    top = ordering.top_n(df, order, 5).collect()
    assert [r["position"] for r in top] == [1, 2, 3, 4, 5]
    assert [r["city"] for r in top] == [r["city"] for r in expected[:5]]


def test_geo_operators(spark):
    points = spark.createDataFrame([("a", 42.0, -88.0), ("b", 0.0, 0.0), ("c", float("nan"), 1.0),
                                    ("d", 95.0, 10.0)], "id string, latitude double, longitude double")
    center = geo.geo_center(points.filter(F.col("id").isin("a", "b"))).first()
    assert (center["avg_lat"], center["avg_lon"]) == (21.0, -44.0)
    assert geo.geo_markers(points).filter(F.col("id") == "a").first()["popup"] == "ID: a"
    density = geo.geo_density(points).collect()
    assert sum(r["count"] for r in density) == 2 and max(r["intensity"] for r in density) == 1.0


def test_cluster_levels_equal_direct_clusters(spark, sf_small):
    from fuelgrid.plans.cell_queries import coordinates
    points = coordinates(spark, sf_small)
    levels = geo.geo_cluster_levels(points).collect()
    direct = geo.geo_clusters(points, zooms=range(19)).collect()
    def key(r):
        return r["zoom"], r["cell_x"], r["cell_y"]

    a, b = {key(r): r for r in levels}, {key(r): r for r in direct}
    assert set(a) == set(b)
    for k in a:
        assert a[k]["count"] == b[k]["count"]
        assert math.isclose(a[k]["avg_lat"], b[k]["avg_lat"], abs_tol=1e-9)
        assert math.isclose(a[k]["avg_lon"], b[k]["avg_lon"], abs_tol=1e-9)
    kept = geo.on_globe(points).count()
    for z in range(19):
        assert sum(r["count"] for r in levels if r["zoom"] == z) == kept


def test_mercator_cells_worked_out_by_hand(spark):
    # (latitude, longitude, zoom, cell x, cell y).  The map is 256 * 2^zoom pixels wide and high, with
    # 80-pixel cells.  The equator lies half-way down, 66.51326 degrees north a quarter of the way.
    cases = [(0.0, 0.0, 0, 1, 1), (0.0, -180.0, 3, 0, 12), (0.0, 90.0, 1, 4, 3), (66.51326, 0.0, 3, 12, 6),
             (-66.51326, -90.0, 3, 6, 19), (90.0, 0.0, 4, 25, 0)]
    rows = spark.createDataFrame([c[:3] for c in cases], "lat double, lon double, zoom int")
    x, y = geo.mercator_cell(F.col("lat"), F.col("lon"), F.col("zoom"), 80)
    assert [tuple(r) for r in rows.select(x, y).collect()] == [c[3:] for c in cases]


def test_merge_count_maps_adds_equal_keys(spark):
    rows = spark.createDataFrame([("IL", {"elec": 2, "cng": 1}), ("IL", {"elec": 3}), ("WI", {"lpg": 4}), (None, {"lpg": 1})],
                                 "state string, counts map<string,long>")
    merged = {r["state"]: r["counts"] for r in merge_count_maps(rows, ["state"], "counts").collect()}
    assert merged == {"IL": {"elec": 5, "cng": 1}, "WI": {"lpg": 4}, None: {"lpg": 1}}


def test_invalid_coordinates(spark):
    scanned = spark.createDataFrame([("1", " 41.5 ", "-87,6"), ("2", "", None), ("3", " ", "n/a")],
                                    "id string, lat_text string, lon_text string")
    got = {(r["id"], r["axis"]): r["raw_value"] for r in geo.invalid_coordinates(scanned).collect()}
    assert got == {("1", "longitude"): "-87,6", ("3", "latitude"): " ", ("3", "longitude"): "n/a"}
    pts = {r["id"]: (r["latitude"], r["longitude"]) for r in geo.coordinates(scanned).collect()}
    assert pts == {"1": (41.5, 0.0), "2": (0.0, 0.0), "3": (0.0, 0.0)}


def _feed(spark, rows):
    import datetime as dt
    full = []
    for r in rows:
        d = dict.fromkeys(FEED_SCHEMA.fieldNames())
        d.update(r)
        d["received_at"] = dt.datetime(2024, 1, 1) + dt.timedelta(days=d.pop("day", 0))
        full.append(tuple(d[c] for c in FEED_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_duplicate_ids(spark):
    nan = float("nan")
    feed = _feed(spark, [
        {"id": 1, "latitude": nan, "source_file": "a"}, {"id": 1, "latitude": nan, "source_file": "a"},
        {"id": 1, "latitude": 2.0, "source_file": "b"}, {"id": 2, "source_file": "a"},
        {"id": None, "source_file": "a"}, {"id": None, "source_file": "a"},
    ])
    got = [tuple(r) for r in validation.duplicate_station_ids(feed).collect()]
    assert got == [(1, 3, 2, 1)]


def test_cells_from_feed_winner_and_values(spark):
    feed = _feed(spark, [
        {"id": 7, "fuel": " ELEC\t", "state": "IL", "latitude": 41.123456789, "longitude": float("nan"),
         "source_file": "a", "day": 1},
        {"id": 7, "fuel": "E85", "state": "IN", "source_file": "b", "day": 0},
        {"id": 8, "fuel": "LPG", "access": "Public", "source_file": "a", "day": 0},
        {"id": 8, "fuel": "CNG", "access": "Public", "source_file": "b", "day": 0},
        {"id": None, "fuel": "LPG", "source_file": "a", "day": 3},
    ])
    got = {(r["row_key"], r["family"], r["qualifier"]): r["value"] for r in cells_from_feed(feed).collect()}
    assert got[("7", "fuel", "fuel_type_code")] == "elec" and got[("7", "info", "state")] == "il"
    assert float(got[("7", "location", "latitude")]) == 41.123456789
    assert ("7", "location", "longitude") not in got
    assert got[("8", "fuel", "fuel_type_code")] == "cng"
    assert not any(k[0] is None for k in got)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approximate_aggregates(spark, data_root, folder):
    from fuelgrid.sources.tables import read_table
    feed = read_table(spark, f"{data_root}/{folder}", "fuel_stations")
    exact = {r["state"]: r["n"] for r in feed.groupBy("state").agg(F.count_distinct("id").alias("n")).collect()}
    approx = {r["state"]: r["approx_ids"] for r in station_stats.approx_distinct_ids_by_state(feed).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        if n <= 100:
            assert approx[state] == n, state
        else:
            assert abs(approx[state] - n) <= 0.05 * n, state
    ports = feed.filter(F.col("ev_level2_ports").isNotNull()).groupBy("state").agg(
        F.sort_array(F.collect_list("ev_level2_ports")).alias("v")).collect()
    medians = {r["state"]: r["median_ports"] for r in station_stats.approx_ports_median_by_state(feed).collect()}
    with_ports = {r["state"] for r in ports}
    assert all(m is None for s, m in medians.items() if s not in with_ports)
    for r in ports:
        values, n = r["v"], len(r["v"])
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == medians[r["state"]]]
        assert any(abs(k - target) <= 0.01 * n for k in range(ranks[0], ranks[-1] + 1)), r["state"]


def test_records_from_cells_matches_scan(spark, odd_dir):
    from fuelgrid.sources.tables import read_table
    raw = read_table(spark, odd_dir, "station_cells")
    assert records_from_cells(raw).count() == raw.select("row_key").distinct().count()


def test_access_pivot(spark):
    df = spark.createDataFrame([("IL", "Public"), ("IL", "public"), ("IL", None), ("WI", "Public"), (None, "Private")],
                               "state string, access string")
    got = {r["state"]: r.asDict() for r in station_stats.access_pivot(df).collect()}
    assert got["IL"] == {"state": "IL", "(missing)": 1, "Private": 0, "Public": 1, "public (2)": 1}
    assert got[None]["Private"] == 1 and got["WI"]["Public"] == 1
    fixed = station_stats.access_pivot(df, ["Public", "Shared"])
    assert fixed.columns == ["state", "Public", "Shared"]


def test_duplicate_ids_tell_null_from_empty_and_equal_zeros_apart_from_nothing(spark):
    df = spark.createDataFrame([(1, "f", None, 0.0), (1, "f", "", 0.0), (1, "f", "", -0.0), (2, "f", "x", 1.0)],
                               "id long, source_file string, city string, latitude double")
    assert [tuple(r) for r in validation.duplicate_station_ids(df).collect()] == [(1, 3, 1, 1)]


def test_approx_distinct_ids_exact_for_small_sets(spark):
    # Made-up states: state k holds ids 0..k-1, each id repeated, plus NULL ids.
    rows = [(f"s{k}", i) for k in range(1, 101) for i in range(k) for _ in range(2)] + [("s5", None), ("none", None)]
    df = spark.createDataFrame(rows, "state string, id long")
    got = {r["state"]: r["approx_ids"] for r in station_stats.approx_distinct_ids_by_state(df).collect()}
    assert got == {**{f"s{k}": k for k in range(1, 101)}, "none": 0}
