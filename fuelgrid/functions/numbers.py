"""Number parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelgrid.functions.text import _col, strip_controls

# A coordinate: optional sign, digits with an optional decimal point (at least
# one digit), optional exponent.  Anything else (NaN, Infinity, 1.5d, 0x1p3,
# 41,5) is refused even though a plain cast would take some of them.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_decimal_text(c: Column | str) -> Column:
    """True where the text, edges stripped, is a plain decimal number; NULL for NULL."""
    return strip_controls(c).rlike(DECIMAL_PATTERN)


def parse_double(c: Column | str, default: float | None = 0.0) -> Column:
    """Parse text as a double, ``default`` where it is missing, empty or unparsable."""
    stripped = strip_controls(_col(c))
    parsed = F.when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))
    return F.coalesce(parsed, F.lit(default).cast("double"))


def _floor_div(n: Column, d: Column) -> Column:
    """Exact floor division of non-negative longs."""
    return ((n - F.pmod(n, d)) / d).cast("long")


def percent_half_up(count: Column | str, total: Column | str) -> Column:
    """``100 * count / total`` rounded half up to one decimal, in exact integer arithmetic."""
    count, total = _col(count).cast("long"), _col(total).cast("long")
    tenths = _floor_div(F.lit(2000) * count + total, F.lit(2) * total)
    return tenths.cast("double") / F.lit(10.0)
