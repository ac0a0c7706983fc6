"""Queries over a folder of tables whose station data is the typed feed ``fuel_stations``.

Keys are taken exactly as stored unless a query says otherwise: NULL is its
own group and case, blanks and Unicode form keep values apart.  Every feed
row counts, repeated rows and ids included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelgrid.functions.dates import open_year as open_year_expr
from fuelgrid.functions.text import composite_key as composite_key_expr
from fuelgrid.functions.text import normalize_code
from fuelgrid.operators import filters, history, ordering, station_stats, validation
from fuelgrid.operators.cleaning import one_per_station, split_unusable
from fuelgrid.operators.loading import cells_from_feed, newest_records
from fuelgrid.schema import FEED_COLUMNS, STATION_COLUMNS, STATION_SCHEMA
from fuelgrid.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fuel_stations")


def filter_not_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose fuel and state are both present."""
    return filters.filter_not_null_keys(_feed(spark, tables_dir)).select(*FEED_COLUMNS)


def filter_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows located in Chicago or Springfield, matched exactly."""
    return filters.filter_cities(_feed(spark, tables_dir)).select(*FEED_COLUMNS)


def fuel_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per lower-cased (fuel, state), dropping rows missing either code."""
    return station_stats.fuel_state_counts(_feed(spark, tables_dir))


def avg_ports_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean Level 2 ports per state over all rows, highest first."""
    return ordering.sort_by_measure(station_stats.avg_ports_by_state(_feed(spark, tables_dir)),
                                    "avg_ports", ["state"])


def public_private_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: exact Public and Private counts and Public / (Private + 1)."""
    return ordering.sort_by_measure(station_stats.public_private_ratio(_feed(spark, tables_dir)),
                                    "public_private_ratio", ["state"])


def count_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per city text, highest first; same-named cities in different states merge."""
    return ordering.sort_by_measure(station_stats.count_by_city(_feed(spark, tables_dir)),
                                    "station_count", ["city"])


def city_fuel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel mix of Chicago and Springfield: rows per (city, fuel), by city then count."""
    return ordering.sort_by_keys(station_stats.city_fuel_counts(_feed(spark, tables_dir)),
                                 ["city"], "count", tie_keys=["fuel"])


def openings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations opened per year; unreadable dates form the NULL year."""
    return ordering.sort_by_keys(station_stats.openings_by_year(_feed(spark, tables_dir)), ["year"])


def sort_by_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by station count (ties by city), with 1-based positions."""
    counts = station_stats.count_by_city(_feed(spark, tables_dir))
    return ordering.with_position(counts, ordering.measure_order("station_count", ["city"]))


def sort_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city fuel mix ranked by city, then count descending, then fuel."""
    counts = station_stats.city_fuel_counts(_feed(spark, tables_dir))
    return ordering.with_position(counts, ordering.keys_order(["city"], "count", tie_keys=["fuel"]))


def top_n(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` cities with most stations."""
    counts = station_stats.count_by_city(_feed(spark, tables_dir))
    return ordering.top_n(counts, ordering.measure_order("station_count", ["city"]), n)


def duplicate_station_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids occurring in more than one feed row, with file and exact-copy counts."""
    return validation.duplicate_station_ids(_feed(spark, tables_dir))


def approx_distinct_ids_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct station ids per state (repeated ids counted once)."""
    return station_stats.approx_distinct_ids_by_state(_feed(spark, tables_dir))


def approx_ports_median_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median Level 2 port count per state."""
    return station_stats.approx_ports_median_by_state(_feed(spark, tables_dir))


def normalize_codes(spark: SparkSession, tables_dir: str, trim: bool = True) -> DataFrame:
    """Each row's fuel code stripped of control characters and blanks and lower-cased."""
    return _feed(spark, tables_dir).select("id", "fuel", normalize_code("fuel", trim).alias("fuel_code"))


def composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's 'fuel_state' key, joined without escaping."""
    return _feed(spark, tables_dir).select("id", "fuel", "state",
                                           composite_key_expr("fuel", "state").alias("key"))


def open_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's open date and its strict MM/dd/yyyy year."""
    return _feed(spark, tables_dir).select("id", "open_date", open_year_expr("open_date").alias("year"))


def latest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest feed record per station id: latest arrival, ties by file name, then by the record fields."""
    return newest_records(_feed(spark, tables_dir)).select("id", "w.*")


def station_cells_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells a load of the whole feed writes, with text values."""
    return cells_from_feed(_feed(spark, tables_dir)).select("row_key", "family", "qualifier", "value")


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's successive versions with their periods, so that analyses can be run for any past day."""
    return history.station_versions(_feed(spark, tables_dir))


def charging_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Electric stations and Level 2 ports that each state gained per year, with running totals."""
    return history.charging_growth(one_per_station(split_unusable(_feed(spark, tables_dir))[0]))


def feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unusable values of every delivered file and column, to spot bad deliveries early."""
    return validation.feed_quality(_feed(spark, tables_dir))


# --- Expected results as DuckDB SQL, over the tables registered as views by name ---

_FEED_COLUMNS_SQL = ", ".join(FEED_COLUMNS)
FEED_ROWS_SQL = f"SELECT {_FEED_COLUMNS_SQL} FROM fuel_stations"
STATION_ROWS_SQL = f"SELECT {', '.join(STATION_COLUMNS)} FROM fuel_stations"
FILTER_NOT_NULL_KEYS_SQL = (f"SELECT {_FEED_COLUMNS_SQL} FROM fuel_stations "
                            "WHERE fuel IS NOT NULL AND state IS NOT NULL")
FILTER_CITIES_SQL = (f"SELECT {_FEED_COLUMNS_SQL} FROM fuel_stations "
                     "WHERE city IN ('Chicago', 'Springfield')")
FUEL_STATE_COUNTS_SQL = """
SELECT lower(fuel) AS fuel, lower(state) AS state, count(*) AS count FROM fuel_stations
WHERE fuel IS NOT NULL AND state IS NOT NULL AND fuel <> '' AND state <> ''
GROUP BY 1, 2"""
AVG_PORTS_BY_STATE_SQL = "SELECT state, avg(ev_level2_ports) AS avg_ports FROM fuel_stations GROUP BY state"
PUBLIC_PRIVATE_RATIO_SQL = """
SELECT state, count(*) FILTER (WHERE access = 'Public') AS public_count,
       count(*) FILTER (WHERE access = 'Private') AS private_count,
       CAST(count(*) FILTER (WHERE access = 'Public') AS DOUBLE)
         / (count(*) FILTER (WHERE access = 'Private') + 1) AS public_private_ratio
FROM fuel_stations GROUP BY state"""
COUNT_BY_CITY_SQL = "SELECT city, count(*) AS station_count FROM fuel_stations GROUP BY city"
CITY_FUEL_COUNTS_SQL = """
SELECT city, fuel, count(*) AS count FROM fuel_stations
WHERE city IN ('Chicago', 'Springfield') GROUP BY city, fuel"""
_STRICT_YEAR_SQL = """CASE WHEN regexp_matches(open_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
  THEN CAST(year(try_strptime(open_date, '%m/%d/%Y')) AS INTEGER) END"""
OPENINGS_BY_YEAR_SQL = f"SELECT {_STRICT_YEAR_SQL} AS year, count(*) AS count FROM fuel_stations GROUP BY 1"
OPEN_YEAR_SQL = f"SELECT id, open_date, {_STRICT_YEAR_SQL} AS year FROM fuel_stations"
SORT_BY_MEASURE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY station_count DESC NULLS LAST, city ASC NULLS FIRST) AS BIGINT)
         AS position, city, station_count
FROM ({COUNT_BY_CITY_SQL}) c"""
SORT_BY_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY city ASC NULLS FIRST, count DESC NULLS LAST, fuel ASC NULLS FIRST)
         AS BIGINT) AS position, city, fuel, count
FROM ({CITY_FUEL_COUNTS_SQL}) c"""
TOP_N_SQL = f"SELECT * FROM ({SORT_BY_MEASURE_SQL}) r WHERE position <= 20"
DUPLICATE_STATION_IDS_SQL = f"""
WITH full_rows AS (
  SELECT id, source_file, count(*) AS copies FROM fuel_stations WHERE id IS NOT NULL
  GROUP BY ALL_COLUMNS)
SELECT id, CAST(sum(copies) AS BIGINT) AS row_count, count(DISTINCT source_file) AS file_count,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_copies
FROM full_rows GROUP BY id HAVING sum(copies) >= 2""".replace("ALL_COLUMNS", _FEED_COLUMNS_SQL)
NORMALIZE_CODES_SQL = """
SELECT id, fuel, lower(regexp_replace(fuel, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS fuel_code
FROM fuel_stations"""
COMPOSITE_KEY_SQL = "SELECT id, fuel, state, fuel || '_' || state AS key FROM fuel_stations"
STATE_COUNTS_SQL = "SELECT state, count(*) AS count FROM fuel_stations GROUP BY state"


def access_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations per state and access label, one column per label found in the feed."""
    return station_stats.access_pivot(_feed(spark, tables_dir))
LATEST_STATIONS_SQL = """
SELECT id, received_at, source_file, fuel, state, access, station_name, latitude, longitude
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY received_at DESC, source_file DESC, fuel DESC NULLS LAST, state DESC NULLS LAST,
             access DESC NULLS LAST, station_name DESC NULLS LAST, latitude DESC NULLS LAST,
             longitude DESC NULLS LAST) AS rn
  FROM fuel_stations WHERE id IS NOT NULL) ranked
WHERE rn = 1"""

# Stations by the state of their newest record.
LIVE_STATION_COUNTS_SQL = """
SELECT state, count(*) AS station_count FROM (
  SELECT state, row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC, source_file DESC, state DESC NULLS LAST) AS rn
  FROM fuel_stations WHERE id IS NOT NULL) ranked
WHERE rn = 1 GROUP BY state"""


def _clean_sql(name: str, kind: str) -> str:
    """The expression that cleans one station column."""
    text = f"nullif(regexp_replace({name}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"
    if name in ("fuel", "state"):
        return f"lower({text})"
    if name in ("latitude", "longitude"):
        limit = 90 if name == "latitude" else 180
        return f"CASE WHEN NOT isnan({name}) AND {name} BETWEEN -{limit} AND {limit} THEN {name} END"
    if name == "open_date":
        time = "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
        return (f"CASE WHEN regexp_matches({text}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{time}') "
                f"THEN strftime(try_strptime(split_part({text}, ' ', 1), '%m/%d/%Y'), '%m/%d/%Y') "
                f"WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{time}') "
                f"THEN strftime(try_strptime(split_part({text}, ' ', 1), '%Y-%m-%d'), '%m/%d/%Y') END")
    return text if kind == "string" else name


_CLEANED_SQL = ", ".join(f"{_clean_sql(f.name, f.dataType.simpleString())} AS {f.name}" for f in STATION_SCHEMA)
_GREATEST_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in STATION_COLUMNS)
# The cleaned record of every station that has an id, fuel and state.
CLEAN_STATIONS_SQL = f"""
SELECT {", ".join(STATION_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC, {_GREATEST_SQL}) AS rn
  FROM (SELECT {_CLEANED_SQL}, received_at, source_file FROM fuel_stations) cleaned
  WHERE id IS NOT NULL AND fuel IS NOT NULL AND state IS NOT NULL) ranked
WHERE rn = 1"""

STATION_GROUPS_SQL = """
SELECT coalesce(state, 'unknown') AS state, coalesce(fuel, 'unknown') AS fuel, coalesce(access, 'unknown') AS access,
       count(*) AS station_count FROM fuel_stations GROUP BY 1, 2, 3"""

_TRACKED_SQL = ", ".join(history.TRACKED)
_TRACKED_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in history.TRACKED)
# A version starts where a tracked column differs from the station's row before.
STATION_HISTORY_SQL = f"""
WITH records AS (
  SELECT id, received_at, row({_TRACKED_SQL}) AS facts, {_TRACKED_SQL} FROM fuel_stations WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, received_at ORDER BY source_file DESC, {_TRACKED_ORDER_SQL}) = 1),
compared AS (
  SELECT *, lag(facts) OVER w AS before, row_number() OVER w AS position FROM records
  WINDOW w AS (PARTITION BY id ORDER BY received_at)),
versions AS (SELECT * FROM compared WHERE position = 1 OR before IS DISTINCT FROM facts)
SELECT id, received_at AS valid_from, lead(received_at) OVER (PARTITION BY id ORDER BY received_at) AS valid_to, {_TRACKED_SQL}
FROM versions"""

CHARGING_GROWTH_SQL = f"""
WITH opened AS (
  SELECT state, CAST(right(open_date, 4) AS INTEGER) AS year, coalesce(ev_level2_ports, 0) AS ports
  FROM ({CLEAN_STATIONS_SQL}) c WHERE fuel = 'elec' AND open_date IS NOT NULL),
years AS (
  SELECT state, CAST(unnest(range(min(year), (SELECT max(year) FROM opened) + 1)) AS INTEGER) AS year FROM opened GROUP BY state)
SELECT y.state, y.year, count(*) FILTER (WHERE o.year = y.year) AS stations_opened,
       CAST(coalesce(sum(ports) FILTER (WHERE o.year = y.year), 0) AS BIGINT) AS ports_opened,
       count(*) AS stations_total, CAST(sum(ports) AS BIGINT) AS ports_total
FROM years y JOIN opened o ON o.state = y.state AND o.year <= y.year GROUP BY y.state, y.year"""


def _quality_sql(name: str, kind: str) -> str:
    empty = f"{name} IS NULL" + (f" OR regexp_full_match({name}, '[\\x00-\\x20]*')" if kind == "string" else "")
    return f"""
SELECT source_file, '{name}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {empty}) AS missing_count,
       count(*) FILTER (WHERE NOT ({empty}) AND ({_clean_sql(name, kind)}) IS NULL) AS unusable_count
FROM fuel_stations GROUP BY source_file"""


FEED_QUALITY_SQL = " UNION ALL ".join(_quality_sql(f.name, f.dataType.simpleString()) for f in STATION_SCHEMA)
