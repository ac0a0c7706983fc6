"""Each table query matches the DuckDB SQL that states its expected result, over the same tables."""

import pytest

from fuelgrid.plans import cell_queries as cq
from fuelgrid.plans import feed_queries as fq
from fuelgrid.plans import line_queries as lq
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (cq.wide_column_scan, cq.WIDE_COLUMN_SCAN_SQL),
    (cq.station_records, cq.STATION_RECORDS_SQL),
    (cq.row_counts, cq.ROW_COUNTS_SQL),
    (cq.count_by_fuel, cq.COUNT_BY_FUEL_SQL),
    (cq.count_by_state, cq.COUNT_BY_STATE_SQL),
    (cq.count_by_access, cq.COUNT_BY_ACCESS_SQL),
    (cq.ev_access_counts, cq.EV_ACCESS_COUNTS_SQL),
    (cq.filter_ev, cq.FILTER_EV_SQL),
    (cq.fill_unknown, cq.FILL_UNKNOWN_SQL),
    (cq.explode_count_map, cq.STATE_FUEL_ROWS_SQL),
    (cq.state_labels, cq.STATE_LABELS_SQL),
    (cq.fuel_labels, cq.FUEL_LABELS_SQL),
    (cq.state_fuel_dense, cq.STATE_FUEL_DENSE_SQL),
    (cq.stack_offsets, cq.STACK_OFFSETS_SQL),
    (cq.state_share, cq.STATE_SHARE_SQL),
    (cq.ev_access_share, cq.EV_ACCESS_SHARE_SQL),
    (cq.fuel_bar_chart, cq.FUEL_BAR_CHART_SQL),
    (cq.state_bar_chart, cq.STATE_BAR_CHART_SQL),
    (cq.access_bar_chart, cq.ACCESS_BAR_CHART_SQL),
    (cq.coordinates, cq.COORDINATES_SQL),
    (cq.geo_markers, cq.GEO_MARKERS_SQL),
    (cq.parse_double, cq.PARSE_DOUBLE_SQL),
    (cq.invalid_coordinates, cq.INVALID_COORDINATES_SQL),
    (cq.geo_density, cq.GEO_DENSITY_SQL),
    (cq.geo_center, cq.GEO_CENTER_SQL),
    (cq.geo_clusters, cq.GEO_CLUSTERS_SQL),
    (cq.geo_cluster_levels, cq.GEO_CLUSTER_LEVELS_SQL),
    (cq.heat_surface, cq.HEAT_SURFACE_SQL),
    (fq.filter_not_null_keys, fq.FILTER_NOT_NULL_KEYS_SQL),
    (fq.filter_cities, fq.FILTER_CITIES_SQL),
    (fq.fuel_state_counts, fq.FUEL_STATE_COUNTS_SQL),
    (fq.avg_ports_by_state, fq.AVG_PORTS_BY_STATE_SQL),
    (fq.public_private_ratio, fq.PUBLIC_PRIVATE_RATIO_SQL),
    (fq.count_by_city, fq.COUNT_BY_CITY_SQL),
    (fq.city_fuel_counts, fq.CITY_FUEL_COUNTS_SQL),
    (fq.openings_by_year, fq.OPENINGS_BY_YEAR_SQL),
    (fq.open_year, fq.OPEN_YEAR_SQL),
    (fq.sort_by_measure, fq.SORT_BY_MEASURE_SQL),
    (fq.sort_by_keys, fq.SORT_BY_KEYS_SQL),
    (fq.top_n, fq.TOP_N_SQL),
    (fq.duplicate_station_ids, fq.DUPLICATE_STATION_IDS_SQL),
    (fq.normalize_codes, fq.NORMALIZE_CODES_SQL),
    (fq.composite_key, fq.COMPOSITE_KEY_SQL),
    (fq.latest_stations, fq.LATEST_STATIONS_SQL),
    (fq.station_history, fq.STATION_HISTORY_SQL),
    (fq.charging_growth, fq.CHARGING_GROWTH_SQL),
    (fq.feed_quality, fq.FEED_QUALITY_SQL),
    (lq.csv_line_parse, lq.CSV_LINE_PARSE_SQL),
    (lq.csv_reject_lines, lq.CSV_REJECT_LINES_SQL),
    (lq.filter_non_blank_keys, lq.FILTER_NON_BLANK_KEYS_SQL),
    (lq.fuel_state_key_counts, lq.FUEL_STATE_KEY_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, data_root, folder, query, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_maps_match_expected_counts(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    summary = cq.fuel_summary(spark, tables_dir).first()
    for column, sql in (("fuel_type_counts", cq.COUNT_BY_FUEL_SQL), ("state_counts", cq.COUNT_BY_STATE_SQL),
                        ("access_type_counts", cq.COUNT_BY_ACCESS_SQL)):
        assert summary[column] == dict(duckdb_rows(tables_dir, sql)[1])
    assert summary["total_stations"] == sum(summary["fuel_type_counts"].values())
    per_state: dict = {}
    for state, fuel, n in duckdb_rows(tables_dir, cq.STATE_FUEL_ROWS_SQL)[1]:
        per_state.setdefault(state, {})[fuel] = n
    got = {r["state"]: r for r in cq.state_analysis(spark, tables_dir).collect()}
    assert {s: r["fuel_type_counts"] for s, r in got.items()} == per_state
    assert all(r["station_count"] == sum(r["fuel_type_counts"].values()) for r in got.values())
    ev = cq.ev_analysis(spark, tables_dir).first()
    assert ev["ev_access_type_counts"] == dict(duckdb_rows(tables_dir, cq.EV_ACCESS_COUNTS_SQL)[1])
    assert ev["total_ev_stations"] == sum(ev["ev_access_type_counts"].values())
