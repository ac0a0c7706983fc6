"""Queries over a folder of tables whose station data is raw CSV text (``station_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelgrid.functions.text import composite_key
from fuelgrid.operators.counting import count_by
from fuelgrid.operators.filters import filter_non_blank_keys as non_blank
from fuelgrid.sources.lines import parse_station_lines, reject_lines
from fuelgrid.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_lines")


def csv_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(fuel, state) of every well-formed data line with at least 7 fields."""
    return parse_station_lines(_lines(spark, tables_dir))


def csv_reject_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail to parse (unclosed quote, text after a closing quote)."""
    return reject_lines(_lines(spark, tables_dir))


def filter_non_blank_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed lines whose stripped, lower-cased fuel and state are both non-empty."""
    return non_blank(parse_station_lines(_lines(spark, tables_dir)))


def key_counts(parsed: DataFrame) -> DataFrame:
    """Lines per ``fuel_state`` key after stripping and lower-casing, skipping blank codes."""
    keyed = non_blank(parsed.select("fuel", "state")).select(composite_key("fuel", "state").alias("key"))
    return count_by(keyed, ["key"])


def fuel_state_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines per 'fuel_state' key."""
    return key_counts(parse_station_lines(_lines(spark, tables_dir)))


# --- Expected results as DuckDB SQL, over the tables registered as views by name ---

STATION_LINES_SQL = "SELECT file_name, line_no, value FROM station_lines"
_FIELD = '(?:"(?:[^"]|"")*"\\s*|[^",][^,]*|)'
# Lines without a final carriage return, classified and split into fields 2 and 7.
PARSED_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, value, regexp_replace(value, '\\r$', '') AS line FROM station_lines),
parsed AS (
  SELECT file_name, line_no,
    regexp_extract(line, '^(?:{_FIELD},){{1}}({_FIELD})', 1) AS f2,
    regexp_extract(line, '^(?:{_FIELD},){{6}}({_FIELD})', 1) AS f7
  FROM l
  WHERE NOT starts_with(value, 'ID,Fuel Type Code')
    AND regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*')
    AND regexp_full_match(line, '{_FIELD}(?:,{_FIELD}){{6,}}')),
fields AS (
  SELECT file_name, line_no,
    nullif(CASE WHEN starts_with(f2, '"') THEN replace(regexp_extract(f2, '^"((?:[^"]|"")*)"', 1), '""', '"')
                ELSE f2 END, '') AS fuel,
    nullif(CASE WHEN starts_with(f7, '"') THEN replace(regexp_extract(f7, '^"((?:[^"]|"")*)"', 1), '""', '"')
                ELSE f7 END, '') AS state
  FROM parsed),
normal AS (
  SELECT file_name, line_no,
    lower(regexp_replace(coalesce(fuel, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS fuel,
    lower(regexp_replace(coalesce(state, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS state
  FROM fields)
"""
CSV_LINE_PARSE_SQL = PARSED_LINES_SQL + "SELECT file_name, line_no, fuel, state FROM fields"
FILTER_NON_BLANK_KEYS_SQL = PARSED_LINES_SQL + (
    "SELECT file_name, line_no, fuel, state FROM normal WHERE fuel <> '' AND state <> ''")
FUEL_STATE_KEY_COUNTS_SQL = PARSED_LINES_SQL + (
    "SELECT fuel || '_' || state AS key, count(*) AS count FROM normal "
    "WHERE fuel <> '' AND state <> '' GROUP BY 1")
CSV_REJECT_LINES_SQL = f"""
SELECT file_name, line_no, value AS line FROM station_lines
WHERE NOT regexp_full_match(regexp_replace(value, '\\r$', ''), '{_FIELD}(?:,{_FIELD})*')"""
