"""Running counts over station streams.

The batch operators are reused unchanged: a streaming aggregate keeps one
counter per key in the state store, combined map-side within each
micro-batch.  There is no event time, so no watermark applies and state is
kept for every key (one small counter per distinct key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fuelgrid.operators.counting import count_by
from fuelgrid.operators.station_stats import fuel_state_counts
from fuelgrid.plans.line_queries import key_counts
from fuelgrid.sources.lines import parse_station_lines


def running_state_counts(stations: DataFrame) -> DataFrame:
    """All-time rows per state text, as stored (NULL is its own group)."""
    return count_by(stations, ["state"])


def running_fuel_state_counts(stations: DataFrame) -> DataFrame:
    """All-time rows per lower-cased (fuel, state), dropping rows missing either code."""
    return fuel_state_counts(stations)


def running_key_counts(lines: DataFrame) -> DataFrame:
    """All-time good lines per ``fuel_state`` key; only the line text is needed."""
    return key_counts(parse_station_lines(lines, keep=()))
