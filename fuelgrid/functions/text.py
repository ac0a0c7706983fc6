"""Text cleaning for codes and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's String.trim strips every character up to U+0020, tabs and carriage
# returns included; Spark's trim only strips blanks.  The end is \z throughout, since
# Java's $ also matches in front of a final line terminator such as U+2028.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

UNKNOWN = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_controls(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.regexp_replace(_col(c), _CONTROL_EDGES, "")


def normalize_code(c: Column | str, trim: bool = True) -> Column:
    """Lower-case a code, first stripping control characters and blanks when ``trim``."""
    c = _col(c)
    return F.lower(strip_controls(c) if trim else c)


def composite_key(fuel: Column | str, state: Column | str, sep: str = "_") -> Column:
    """``fuel + sep + state`` with no escaping; NULL when either part is NULL."""
    return F.concat(_col(fuel), F.lit(sep), _col(state))


def fill_unknown(c: Column | str, label: str = UNKNOWN) -> Column:
    """Replace a missing key with ``label``; empty strings stay as they are."""
    return F.coalesce(_col(c), F.lit(label))


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))
