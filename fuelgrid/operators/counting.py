"""Counting with an explicit policy for missing and dirty grouping keys.

Policies:

* ``keep``        NULL is its own group; text is kept as it is.
* ``unknown``     NULL becomes ``'unknown'`` (merging with a stored ``'unknown'``);
                  empty strings, case and blanks are kept.
* ``drop_null``   rows with a NULL or empty key are dropped; keys are lower-cased.
* ``drop_blank``  keys are stripped of control characters and blanks and
                  lower-cased; rows whose key is then empty (or NULL) are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.text import fill_unknown, normalize_code
from fuelgrid.operators.filters import keep_rows

POLICIES = ("keep", "unknown", "drop_null", "drop_blank")


def apply_key_policy(df: DataFrame, keys: list[str], policy: str = "keep") -> DataFrame:
    """Rewrite and filter the ``keys`` columns of ``df`` according to ``policy``."""
    if policy not in POLICIES:
        raise ValueError(f"unknown key policy {policy!r}; expected one of {POLICIES}")
    if policy == "keep":
        return df
    if policy == "unknown":
        return df.withColumns({k: fill_unknown(k) for k in keys})
    if policy == "drop_null":
        present: Column = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull() & (F.col(k) != "")
        return df.filter(present).withColumns({k: F.lower(k) for k in keys})
    cleaned = df.withColumns({k: normalize_code(F.coalesce(F.col(k), F.lit("")), trim=True) for k in keys})
    non_blank: Column = F.lit(True)
    for k in keys:
        non_blank = non_blank & (F.col(k) != "")
    return keep_rows(cleaned, non_blank)


def count_by(df: DataFrame, keys: list[str], policy: str = "keep", count_name: str = "count") -> DataFrame:
    """Rows per key under ``policy``; counted map-side first, then merged after one shuffle."""
    return (apply_key_policy(df.select(*keys), keys, policy)
            .groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)))
