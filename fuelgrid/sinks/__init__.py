"""Writers for every output form."""

from fuelgrid.sinks.files import (append_cells, report_json, state_report_document,
                                  write_counts_csv, write_document, write_key_counts_text,
                                  write_points, write_report, write_state_report)

__all__ = [
    "append_cells", "report_json", "state_report_document", "write_counts_csv", "write_document",
    "write_key_counts_text", "write_points", "write_report", "write_state_report",
]
