"""Schemas of the station feed, the cell table and the report documents."""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 fields of a station CSV record, in header order: (header, column, type).
STATION_FIELDS = [
    ("ID", "id", T.LongType()),
    ("Fuel Type Code", "fuel", T.StringType()),
    ("Station Name", "station_name", T.StringType()),
    ("Street Address", "street_address", T.StringType()),
    ("Intersection Directions", "intersection_directions", T.StringType()),
    ("City", "city", T.StringType()),
    ("State", "state", T.StringType()),
    ("ZIP", "zip", T.StringType()),
    ("Station Phone", "station_phone", T.StringType()),
    ("Status Code", "status_code", T.StringType()),
    ("Groups With Access Code", "access", T.StringType()),
    ("Access Days Time", "access_days_time", T.StringType()),
    ("Cards Accepted", "cards_accepted", T.StringType()),
    ("EV Level2 EVSE Num", "ev_level2_ports", T.IntegerType()),
    ("EV Network", "ev_network", T.StringType()),
    ("EV Network Web", "ev_network_web", T.StringType()),
    ("Geocode Status", "geocode_status", T.StringType()),
    ("Latitude", "latitude", T.DoubleType()),
    ("Longitude", "longitude", T.DoubleType()),
    ("Date Last Confirmed", "date_last_confirmed", T.StringType()),
    ("Updated At", "updated_at", T.StringType()),
    ("Owner Type Code", "owner_type_code", T.StringType()),
    ("Open Date", "open_date", T.StringType()),
    ("Location", "location", T.StringType()),
]

STATION_COLUMNS = [name for _, name, _ in STATION_FIELDS]
HEADER_NAMES = [header for header, _, _ in STATION_FIELDS]
HEADER_LINE = ",".join(HEADER_NAMES)

# The declared 24-field schema every CSV reader uses; nothing is inferred.
STATION_SCHEMA = T.StructType([T.StructField(name, dtype, True) for _, name, dtype in STATION_FIELDS])

COLUMN_OF_HEADER = {header: name for header, name, _ in STATION_FIELDS}
HEADER_OF_COLUMN = {name: header for header, name, _ in STATION_FIELDS}


def with_header_names(schema: T.StructType) -> T.StructType:
    """The schema with its station columns named as in a CSV header."""
    return T.StructType([T.StructField(HEADER_OF_COLUMN.get(f.name, f.name), f.dataType, True) for f in schema])


# Arrival facts that travel with each feed row.
ARRIVAL_FIELDS = [
    T.StructField("source_file", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
]
FEED_SCHEMA = T.StructType(STATION_SCHEMA.fields + ARRIVAL_FIELDS)
FEED_COLUMNS = STATION_COLUMNS + ["source_file", "received_at"]

# Cell table: one row per cell version.
CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType(), True),
    T.StructField("family", T.StringType(), True),
    T.StructField("qualifier", T.StringType(), True),
    T.StructField("version", T.LongType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Default mapping from output column to "family:qualifier" cell name.
CELL_MAPPING = {
    "fuel": "fuel:fuel_type_code",
    "state": "info:state",
    "access": "access:groups_with_access_code",
    "lat_text": "location:latitude",
    "lon_text": "location:longitude",
}
RECORD_MAPPING = {k: CELL_MAPPING[k] for k in ("fuel", "state", "access")}

COUNT_MAP = T.MapType(T.StringType(), T.LongType())

SUMMARY_REPORT_SCHEMA = T.StructType([
    T.StructField("total_stations", T.LongType()),
    T.StructField("fuel_type_counts", COUNT_MAP),
    T.StructField("state_counts", COUNT_MAP),
    T.StructField("access_type_counts", COUNT_MAP),
])

STATE_ENTRY_SCHEMA = T.StructType([
    T.StructField("station_count", T.LongType()),
    T.StructField("fuel_type_counts", COUNT_MAP),
])
STATE_REPORT_SCHEMA = T.MapType(T.StringType(), STATE_ENTRY_SCHEMA)

EV_REPORT_SCHEMA = T.StructType([
    T.StructField("total_ev_stations", T.LongType()),
    T.StructField("ev_access_type_counts", COUNT_MAP),
])

POINT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
