"""Queries over a folder of tables whose station data is the wide-column cell table.

Each function takes the session and the folder holding ``station_cells``
(and the ``state_names`` / ``fuel_names`` lookups) and returns a lazy
DataFrame.  Records are decoded once per query: the cells are grouped by
row key in one shuffle and the newest version of each requested cell is
picked inside that aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelgrid.functions.numbers import parse_double as parse
from fuelgrid.functions.text import fill_unknown as fill_unknown_expr
from fuelgrid.operators import geo, labels, ordering, records, reports, shares
from fuelgrid.operators.filters import filter_ev as filter_ev_rows
from fuelgrid.operators.nearest import electric_points, nearest_neighbours
from fuelgrid.schema import CELL_MAPPING
from fuelgrid.sources.cells import scan_cells
from fuelgrid.sources.tables import read_table


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_cells")


def _records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return records.records_from_cells(_cells(spark, tables_dir), columns or records.RECORD_COLUMNS)


def _state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.state_analysis(_records(spark, tables_dir, "fuel", "state"))


def wide_column_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per row key with the default cells decoded as text."""
    return scan_cells(_cells(spark, tables_dir), CELL_MAPPING)


def station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station records (id, fuel, state, access) decoded from the newest cells."""
    return _records(spark, tables_dir)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the cell table (distinct row keys) and those with an id."""
    return records.row_counts_from_cells(_cells(spark, tables_dir))


def count_by_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per fuel code; a missing code counts as 'unknown'."""
    return reports.count_by_unknown(_records(spark, tables_dir, "fuel"), "fuel")


def count_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per state code; a missing code counts as 'unknown'."""
    return reports.count_by_unknown(_records(spark, tables_dir, "state"), "state")


def count_by_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per access label; a missing label counts as 'unknown'."""
    return reports.count_by_unknown(_records(spark, tables_dir, "access"), "access")


def fuel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary report: total stations and counts by fuel, state and access label."""
    return reports.fuel_summary(_records(spark, tables_dir))


def state_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: station total and a map of counts by fuel code (the flagship report)."""
    return _state_report(spark, tables_dir)


def ev_access_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electric stations (fuel exactly 'elec') per access label, missing as 'unknown'."""
    return reports.ev_access_counts(_records(spark, tables_dir, "fuel", "access"))


def ev_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row electric-station report: total and counts by access label."""
    return reports.ev_analysis(_records(spark, tables_dir, "fuel", "access"))


def filter_ev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station records whose fuel code is exactly 'elec'."""
    return filter_ev_rows(_records(spark, tables_dir))


def fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's state next to its filled form."""
    return _records(spark, tables_dir, "state").select(
        "id", "state", fill_unknown_expr("state").alias("state_filled"))


def explode_count_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-state fuel maps as (state, fuel, count) rows."""
    return labels.fuel_rows(_state_report(spark, tables_dir))


def state_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state station totals with the state's name; unlisted codes upper-cased."""
    counts = count_by_state(spark, tables_dir).withColumnRenamed("count", "station_count")
    return labels.state_labels(counts, read_table(spark, tables_dir, "state_names"))


def fuel_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(state, fuel, count) rows with the fuel's name; unlisted codes keep their code."""
    rows = labels.fuel_rows(_state_report(spark, tables_dir))
    return labels.fuel_labels(rows, read_table(spark, tables_dir, "fuel_names"))


def state_fuel_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state by every listed or observed fuel, 0 where a state has none."""
    return labels.state_fuel_dense(_state_report(spark, tables_dir), read_table(spark, tables_dir, "fuel_names"))


def stack_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked-bar bases and tops per state, fuels in stacking order."""
    fuel_names = read_table(spark, tables_dir, "fuel_names")
    dense = labels.state_fuel_dense(_state_report(spark, tables_dir), fuel_names)
    return labels.stack_offsets(dense, fuel_names)


def state_fuel_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled, zero-filled state-by-fuel table for the stacked chart, largest state first."""
    return labels.state_fuel_matrix(_state_report(spark, tables_dir),
                                    read_table(spark, tables_dir, "state_names"),
                                    read_table(spark, tables_dir, "fuel_names"))


def state_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's percentage of all stations, half up to one decimal (pie labels)."""
    return shares.with_share(count_by_state(spark, tables_dir))


def ev_access_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each access label's percentage of electric stations, half up to one decimal."""
    return shares.with_share(ev_access_counts(spark, tables_dir))


def _bar_chart(counts: DataFrame, key: str) -> DataFrame:
    """Bars in drawing order: count descending, ties by key, with 1-based positions."""
    return ordering.with_position(counts, ordering.measure_order("count", [key]))


def fuel_bar_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per fuel code, ranked for the fuel bar chart."""
    return _bar_chart(count_by_fuel(spark, tables_dir), "fuel")


def state_bar_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per state code, ranked for the state bar chart."""
    return _bar_chart(count_by_state(spark, tables_dir), "state")


def access_bar_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per access label, ranked for the access bar chart."""
    return _bar_chart(count_by_access(spark, tables_dir), "access")


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.points_from_cells(_cells(spark, tables_dir))


def coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per station: each axis parsed on its own, 0.0 where bad or missing."""
    return _points(spark, tables_dir)


def invalid_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty coordinate text that does not parse, with its row and axis."""
    return geo.invalid_coordinates(scan_cells(_cells(spark, tables_dir), geo.POINT_MAPPING))


def parse_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude text of each row next to its parsed value (0.0 when bad or missing)."""
    scanned = scan_cells(_cells(spark, tables_dir), {"lat_text": "location:latitude"})
    return scanned.select("id", "lat_text", parse("lat_text").alias("latitude"))


def geo_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map centre: mean latitude and longitude of all station points, placeholders included."""
    return geo.geo_center(_points(spark, tables_dir))


def geo_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map marker per station point with popup text 'ID: <id>'."""
    return geo.geo_markers(_points(spark, tables_dir))


def geo_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker clusters at zoom 8: points per 80-pixel Web-Mercator cell with their mean."""
    return geo.geo_clusters(_points(spark, tables_dir))


def geo_cluster_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marker clusters for every zoom 0 to 18, rolled up from the finest level."""
    return geo.geo_cluster_levels(_points(spark, tables_dir))


def nearest_ev_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every electric station's nearest other electric station and its distance, to find gaps in the charging network."""
    return nearest_neighbours(electric_points(_cells(spark, tables_dir)))


def geo_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-map grid: points per 0.0625-degree cell, scaled by the busiest cell."""
    return geo.geo_density(_points(spark, tables_dir))


def heat_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed heat map at zoom 8: every station warms its surroundings, less with distance."""
    return geo.heat_surface(_points(spark, tables_dir))


# --- Expected results as DuckDB SQL, over the tables registered as views by name ---

# Newest value of each report cell per row key, decoded; shared by the statements below.
CELL_RECORDS_SQL = """
WITH newest AS (
  SELECT row_key,
    arg_max(value, version) FILTER (WHERE family = 'fuel' AND qualifier = 'fuel_type_code') AS fuel,
    arg_max(value, version) FILTER (WHERE family = 'info' AND qualifier = 'state') AS state,
    arg_max(value, version) FILTER (WHERE family = 'access' AND qualifier = 'groups_with_access_code') AS access,
    arg_max(value, version) FILTER (WHERE family = 'location' AND qualifier = 'latitude') AS lat,
    arg_max(value, version) FILTER (WHERE family = 'location' AND qualifier = 'longitude') AS lon
  FROM station_cells GROUP BY row_key),
scanned AS (
  SELECT row_key AS id, decode(fuel) AS fuel, decode(state) AS state, decode(access) AS access,
         decode(lat) AS lat_text, decode(lon) AS lon_text
  FROM newest),
records AS (SELECT id, fuel, state, access FROM scanned WHERE id IS NOT NULL),
state_fuel AS (
  SELECT coalesce(state, 'unknown') AS state, coalesce(fuel, 'unknown') AS fuel, count(*) AS count
  FROM records GROUP BY 1, 2),
points AS (
  SELECT id,
    CASE WHEN regexp_matches(regexp_replace(lat_text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                             '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(lat_text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS latitude,
    CASE WHEN regexp_matches(regexp_replace(lon_text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                             '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(regexp_replace(lon_text, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE)
         ELSE 0.0 END AS longitude
  FROM scanned WHERE id IS NOT NULL)
"""

WIDE_COLUMN_SCAN_SQL = CELL_RECORDS_SQL + "SELECT id, fuel, state, access, lat_text, lon_text FROM scanned"
STATION_RECORDS_SQL = CELL_RECORDS_SQL + "SELECT id, fuel, state, access FROM records"
ROW_COUNTS_SQL = ("SELECT count(DISTINCT row_key) AS raw_count, count(DISTINCT row_key) AS station_count "
                  "FROM station_cells")
COUNT_BY_FUEL_SQL = CELL_RECORDS_SQL + (
    "SELECT coalesce(fuel, 'unknown') AS fuel, count(*) AS count FROM records GROUP BY 1")
COUNT_BY_STATE_SQL = CELL_RECORDS_SQL + (
    "SELECT coalesce(state, 'unknown') AS state, count(*) AS count FROM records GROUP BY 1")
COUNT_BY_ACCESS_SQL = CELL_RECORDS_SQL + (
    "SELECT coalesce(access, 'unknown') AS access, count(*) AS count FROM records GROUP BY 1")
EV_ACCESS_COUNTS_SQL = CELL_RECORDS_SQL + (
    "SELECT coalesce(access, 'unknown') AS access, count(*) AS count FROM records "
    "WHERE fuel = 'elec' GROUP BY 1")
FILTER_EV_SQL = CELL_RECORDS_SQL + "SELECT id, fuel, state, access FROM records WHERE fuel = 'elec'"
FILL_UNKNOWN_SQL = CELL_RECORDS_SQL + (
    "SELECT id, state, coalesce(state, 'unknown') AS state_filled FROM records")
STATE_FUEL_ROWS_SQL = CELL_RECORDS_SQL + "SELECT state, fuel, count FROM state_fuel"
STATE_LABELS_SQL = CELL_RECORDS_SQL + """
SELECT s.state, CAST(sum(s.count) AS BIGINT) AS station_count,
       coalesce(any_value(n.state_name), upper(s.state)) AS state_name
FROM state_fuel s LEFT JOIN state_names n ON n.state_code = s.state
GROUP BY s.state"""
FUEL_LABELS_SQL = CELL_RECORDS_SQL + """
SELECT s.state, s.fuel, s.count, coalesce(n.fuel_name, s.fuel) AS fuel_name
FROM state_fuel s LEFT JOIN fuel_names n ON n.fuel_code = s.fuel"""
STATE_FUEL_DENSE_SQL = CELL_RECORDS_SQL + """,
fuels AS (SELECT fuel_code AS fuel FROM fuel_names UNION SELECT fuel FROM state_fuel),
states AS (SELECT DISTINCT state FROM state_fuel)
SELECT st.state, f.fuel, CAST(coalesce(sf.count, 0) AS BIGINT) AS count
FROM states st CROSS JOIN fuels f
LEFT JOIN state_fuel sf ON sf.state = st.state AND sf.fuel = f.fuel"""
STACK_OFFSETS_SQL = STATE_FUEL_DENSE_SQL.replace(
    "SELECT st.state, f.fuel, CAST(coalesce(sf.count, 0) AS BIGINT) AS count",
    "SELECT st.state, f.fuel, CAST(coalesce(sf.count, 0) AS BIGINT) AS count, n.stack_order") + """
LEFT JOIN fuel_names n ON n.fuel_code = f.fuel"""
STACK_OFFSETS_SQL = f"""
SELECT state, fuel, count,
  CAST(coalesce(sum(count) OVER (PARTITION BY state ORDER BY stack_order NULLS LAST, fuel
       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS stack_bottom,
  CAST(sum(count) OVER (PARTITION BY state ORDER BY stack_order NULLS LAST, fuel
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS stack_top
FROM ({STACK_OFFSETS_SQL}) d"""
STATE_SHARE_SQL = CELL_RECORDS_SQL + """,
c AS (SELECT coalesce(state, 'unknown') AS state, count(*) AS count FROM records GROUP BY 1)
SELECT state, count,
  CAST((2000 * count + (SELECT sum(count) FROM c)) // (2 * (SELECT sum(count) FROM c)) AS DOUBLE) / 10
    AS share_pct
FROM c"""
EV_ACCESS_SHARE_SQL = CELL_RECORDS_SQL + """,
c AS (SELECT coalesce(access, 'unknown') AS access, count(*) AS count FROM records
      WHERE fuel = 'elec' GROUP BY 1)
SELECT access, count,
  CAST((2000 * count + (SELECT sum(count) FROM c)) // (2 * (SELECT sum(count) FROM c)) AS DOUBLE) / 10
    AS share_pct
FROM c"""
COORDINATES_SQL = CELL_RECORDS_SQL + "SELECT id, latitude, longitude FROM points"
GEO_MARKERS_SQL = CELL_RECORDS_SQL + (
    "SELECT id, latitude, longitude, 'ID: ' || id AS popup FROM points")
PARSE_DOUBLE_SQL = CELL_RECORDS_SQL + (
    "SELECT s.id, s.lat_text, p.latitude FROM scanned s JOIN points p ON p.id = s.id")
INVALID_COORDINATES_SQL = CELL_RECORDS_SQL + """,
axes AS (SELECT id, 'latitude' AS axis, lat_text AS raw_value FROM scanned
         UNION ALL SELECT id, 'longitude', lon_text FROM scanned)
SELECT id, axis, raw_value FROM axes
WHERE raw_value <> '' AND NOT regexp_matches(
  regexp_replace(raw_value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
  '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')"""
GEO_DENSITY_SQL = CELL_RECORDS_SQL + """,
grid AS (
  SELECT CAST(floor(longitude / 0.0625) AS BIGINT) AS cell_x, CAST(floor(latitude / 0.0625) AS BIGINT) AS cell_y,
         count(*) AS count
  FROM points WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY 1, 2)
SELECT cell_x, cell_y, count, CAST(count AS DOUBLE) / (SELECT max(count) FROM grid) AS intensity FROM grid"""
GEO_CENTER_SQL = CELL_RECORDS_SQL + "SELECT avg(latitude) AS avg_lat, avg(longitude) AS avg_lon FROM points"
_MERCATOR_CELLS_SQL = """,
kept AS (SELECT * FROM points WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
cells AS (
  SELECT z.zoom, latitude, longitude,
    CAST(floor((longitude + 180) / 360 * (256 * pow(2, z.zoom)) / 80) AS BIGINT) AS cell_x,
    CAST(floor((1 - ln(tan(pi() / 4 + radians(least(greatest(latitude, -85.05), 85.05)) / 2)) / pi()) / 2
               * (256 * pow(2, z.zoom)) / 80) AS BIGINT) AS cell_y
  FROM kept CROSS JOIN (SELECT CAST(range AS INTEGER) AS zoom FROM range(ZOOM_FROM, ZOOM_TO)) z)
SELECT zoom, cell_x, cell_y, count(*) AS count, avg(latitude) AS avg_lat, avg(longitude) AS avg_lon
FROM cells GROUP BY zoom, cell_x, cell_y"""
GEO_CLUSTERS_SQL = CELL_RECORDS_SQL + _MERCATOR_CELLS_SQL.replace("ZOOM_FROM", "8").replace("ZOOM_TO", "9")
GEO_CLUSTER_LEVELS_SQL = CELL_RECORDS_SQL + _MERCATOR_CELLS_SQL.replace("ZOOM_FROM", "0").replace("ZOOM_TO", "19")

_BAR_CHART_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, KEY ASC) AS BIGINT) AS position, KEY, count
FROM (SELECT coalesce(KEY, 'unknown') AS KEY, count(*) AS count FROM records GROUP BY 1) c"""
FUEL_BAR_CHART_SQL = CELL_RECORDS_SQL + _BAR_CHART_SQL.replace("KEY", "fuel")
STATE_BAR_CHART_SQL = CELL_RECORDS_SQL + _BAR_CHART_SQL.replace("KEY", "state")
ACCESS_BAR_CHART_SQL = CELL_RECORDS_SQL + _BAR_CHART_SQL.replace("KEY", "access")

# All layers of the station maps; a column that a layer lacks is NULL.
MAP_LAYERS_SQL = f"""
SELECT 'center' AS layer, NULL AS id, NULL AS cell_x, NULL AS cell_y, avg_lat AS latitude, avg_lon AS longitude,
       NULL AS popup, NULL AS count, NULL AS intensity FROM ({GEO_CENTER_SQL}) c
UNION ALL SELECT 'marker', id, NULL, NULL, latitude, longitude, popup, NULL, NULL FROM ({GEO_MARKERS_SQL}) m
UNION ALL SELECT 'cluster', NULL, cell_x, cell_y, avg_lat, avg_lon, NULL, count, NULL FROM ({GEO_CLUSTERS_SQL}) g
UNION ALL SELECT 'heat', NULL, cell_x, cell_y, NULL, NULL, NULL, count, intensity FROM ({GEO_DENSITY_SQL}) h"""


def _chart_sql(chart: str, counts: str, key: str, position: bool = False, share: bool = False) -> str:
    place = f"row_number() OVER (ORDER BY count DESC, {key})" if position else "NULL"
    pct = "CAST((2000 * count + sum(count) OVER ()) // (2 * sum(count) OVER ()) AS DOUBLE) / 10" if share else "NULL"
    return (f"SELECT '{chart}' AS chart, {key} AS category, {key} AS label, NULL AS series, NULL AS series_label, "
            f"{place} AS position, count, {pct} AS share_pct, NULL AS stack_bottom FROM ({counts}) c")


# The rows of all seven charts.
CHART_TABLES_SQL = " UNION ALL ".join([
    _chart_sql("access_type_distribution", COUNT_BY_ACCESS_SQL, "access", position=True),
    _chart_sql("fuel_type_distribution", COUNT_BY_FUEL_SQL, "fuel", position=True),
    _chart_sql("state_distribution_pie", COUNT_BY_STATE_SQL, "state", share=True),
    _chart_sql("ev_access_pie", EV_ACCESS_COUNTS_SQL, "access", share=True),
    _chart_sql("ev_access_bar", EV_ACCESS_COUNTS_SQL, "access")]) + f"""
UNION ALL SELECT 'stations_by_state', state, state_name, NULL, NULL, row_number() OVER (ORDER BY station_count DESC, state),
       station_count, NULL, NULL FROM ({STATE_LABELS_SQL}) s
UNION ALL SELECT 'fuel_breakdown_by_state', o.state, s.state_name, o.fuel, coalesce(n.fuel_name, o.fuel), s.position, o.count, NULL, o.stack_bottom
FROM ({STACK_OFFSETS_SQL}) o
JOIN (SELECT *, row_number() OVER (ORDER BY station_count DESC, state) AS position FROM ({STATE_LABELS_SQL}) l) s ON s.state = o.state
LEFT JOIN fuel_names n ON n.fuel_code = o.fuel"""

HEAT_SURFACE_SQL = CELL_RECORDS_SQL + """,
px AS (
  SELECT (longitude + 180) / 360 * 65536 AS x,
         (1 - ln(tan(pi() / 4 + radians(least(greatest(latitude, -85.05), 85.05)) / 2)) / pi()) / 2 * 65536 AS y
  FROM points WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
near AS (
  SELECT CAST(floor(x / 20) AS BIGINT) + i.range AS cell_x, CAST(floor(y / 20) AS BIGINT) + j.range AS cell_y, x, y
  FROM px CROSS JOIN range(-2, 3) i CROSS JOIN range(-2, 3) j),
warm AS (SELECT cell_x, cell_y, (pow(x - (cell_x + 0.5) * 20, 2) + pow(y - (cell_y + 0.5) * 20, 2)) / 1600 AS d FROM near),
heat AS (SELECT cell_x, cell_y, sum((1 - d) * (1 - d)) AS heat FROM warm WHERE d < 1 GROUP BY 1, 2 HAVING sum((1 - d) * (1 - d)) >= 1e-9)
SELECT cell_x, cell_y, heat, heat / (SELECT max(heat) FROM heat) AS intensity FROM heat"""
COMPACT_CELLS_SQL = """
SELECT row_key, family, qualifier, version, any_value(value) AS value FROM station_cells c
WHERE version = (SELECT max(version) FROM station_cells o
                 WHERE o.row_key = c.row_key AND o.family = c.family AND o.qualifier = c.qualifier)
GROUP BY row_key, family, qualifier, version"""
