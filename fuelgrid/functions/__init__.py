"""Column expressions shared by the operators."""

from fuelgrid.functions.csvline import (field_text, has_min_fields, is_header, is_well_formed,
                                        without_final_cr)
from fuelgrid.functions.dates import open_year
from fuelgrid.functions.maps import count_map, explode_count_map, merge_count_maps
from fuelgrid.functions.numbers import is_decimal_text, parse_double, percent_half_up
from fuelgrid.functions.text import (UNKNOWN, composite_key, decode_utf8, fill_unknown,
                                     normalize_code, strip_controls)

__all__ = [
    "UNKNOWN", "composite_key", "count_map", "decode_utf8",
    "explode_count_map", "field_text", "fill_unknown", "has_min_fields", "is_decimal_text",
    "is_header", "is_well_formed", "merge_count_maps", "normalize_code", "open_year",
    "parse_double", "percent_half_up", "strip_controls", "without_final_cr",
]
