"""Row filters over station rows and records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.functions.text import normalize_code

DEFAULT_CITIES = ("Chicago", "Springfield")


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds, for conditions on computed columns.

    A plain filter on computed columns is pushed below the projection that
    computes them, so every expression it uses (regular expressions,
    parsing) runs twice per row.  Here each row becomes an array of itself or
    nothing and is exploded back, which keeps the computation in one place.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))))


def filter_not_null_keys(df: DataFrame, keys: Sequence[str] = ("fuel", "state")) -> DataFrame:
    """Keep rows whose keys are all non-NULL; empty and blank values count as present."""
    return df.dropna(how="any", subset=list(keys))


def filter_non_blank_keys(df: DataFrame, keys: Sequence[str] = ("fuel", "state")) -> DataFrame:
    """Normalise the keys (NULL as empty, edges stripped, lower-cased) and keep rows where all are non-empty."""
    cleaned = df.withColumns({k: normalize_code(F.coalesce(F.col(k), F.lit(""))) for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) != "")
    return keep_rows(cleaned, cond)


def filter_ev(df: DataFrame, code: str = "elec", fuel_col: str = "fuel") -> DataFrame:
    """Keep rows whose fuel equals ``code`` exactly (no trimming, case matters)."""
    return df.filter(F.col(fuel_col) == F.lit(code))


def filter_cities(df: DataFrame, cities: Sequence[str] = DEFAULT_CITIES, city_col: str = "city") -> DataFrame:
    """Keep rows whose city is one of ``cities``, compared exactly; NULL never matches."""
    return df.filter(F.col(city_col).isin(*cities))
