"""Readers for every input form of the station data."""

from fuelgrid.sources.cells import scan_cells
from fuelgrid.sources.lines import parse_station_lines, read_text_lines, reject_lines
from fuelgrid.sources.reports import (read_ev_report, read_points, read_state_report,
                                      read_summary_report)
from fuelgrid.sources.tables import read_table, table_path

__all__ = [
     "parse_station_lines", "read_ev_report", "read_points", "read_state_report",
    "read_summary_report", "read_table", "read_text_lines", "reject_lines", "scan_cells",
    "table_path",
]
