"""Classifying and splitting raw CSV text lines with Java regular expressions.

A field is a quoted field (``"..."`` with ``""`` for a quote, optionally
followed by blanks), an unquoted field that does not start with a quote and
holds no comma, or empty.  A well-formed line is such fields joined by
commas.  Possessive quantifiers keep matching linear on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelgrid.functions.text import _col

FIELD = r'(?:"(?:[^"]|"")*+"\s*+|[^",][^,]*+|)'
WELL_FORMED = rf"^{FIELD}(?:,{FIELD})*+\z"
HEADER_PREFIX = "ID,Fuel Type Code"


def without_final_cr(c: Column | str) -> Column:
    """Drop one carriage return at the end of a line."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_well_formed(line: Column | str) -> Column:
    """True where every comma-separated field of the line is well formed."""
    return _col(line).rlike(WELL_FORMED)


def has_min_fields(line: Column | str, n: int) -> Column:
    """True where the line is well formed and has at least ``n`` fields."""
    return _col(line).rlike(rf"^{FIELD}(?:,{FIELD}){{{n - 1},}}+\z")


def is_header(line: Column | str, prefix: str = HEADER_PREFIX) -> Column:
    """True where the line starts exactly with the header prefix (case matters)."""
    return _col(line).startswith(prefix)


def field_text(line: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a well-formed line: quotes removed, ``""`` unescaped.

    Unquoted text is returned untouched; an empty field gives NULL.
    """
    raw = F.regexp_extract(_col(line), rf"^(?:{FIELD},){{{index}}}+({FIELD})", 1)
    unquoted = F.regexp_replace(F.regexp_extract(raw, r'^"((?:[^"]|"")*+)"', 1), '""', '"')
    value = F.when(raw.startswith('"'), unquoted).otherwise(raw)
    return F.when(value != "", value)
