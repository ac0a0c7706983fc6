"""Structured Streaming: station files in, running counts and quarantined lines out."""

from fuelgrid.streaming.counts import running_fuel_state_counts, running_key_counts, running_state_counts
from fuelgrid.streaming.live import current_state_changes, start_live_counts
from fuelgrid.streaming.sinks import (latest_snapshot, read_quarantine, start_line_validation,
                                      start_quarantine_query, start_snapshot_query)
from fuelgrid.streaming.sources import read_ingested, start_station_ingest, stream_station_csv, stream_text_lines

__all__ = [
    "current_state_changes", "latest_snapshot", "read_ingested", "read_quarantine", "running_fuel_state_counts", "running_key_counts",
    "running_state_counts", "start_line_validation", "start_live_counts", "start_quarantine_query",
    "start_snapshot_query", "start_station_ingest",
    "stream_station_csv", "stream_text_lines",
]
