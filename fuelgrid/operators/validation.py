"""Feed validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fuelgrid.functions.text import strip_controls
from fuelgrid.operators.cleaning import cleaned_columns
from fuelgrid.schema import STATION_SCHEMA


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values; NULL, empty text and every distinct value stay apart, and -0.0 equals 0.0."""
    fields = [F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), text), F.lit("-"))
              for c, text in ((c, F.col(c).cast("string")) for c in columns)]
    return F.sha2(F.concat(*fields), 256)


def duplicate_station_ids(feed: DataFrame, id_col: str = "id", file_col: str = "source_file") -> DataFrame:
    """Ids occurring in two or more feed rows, with row, file and exact-copy counts.

    A first look at the ids alone finds those that repeat, so that only their rows are read whole.
    These are counted per (id, file, digest of the whole row), then per file, then per id.  Each step combines
    map-side before its shuffle, so a hot id or a block of copies never lands in
    one task as raw rows, and only ids, file names and digests travel.
    """
    repeated = feed.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(id_col)
    doubles = [f.name for f in feed.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    rows = feed.join(repeated, id_col, "left_semi").withColumns({c: F.col(c) + F.lit(0.0) for c in doubles})
    full = (rows.select(id_col, file_col, row_digest(feed.columns).alias("_digest"))
            .groupBy(id_col, file_col, "_digest").agg(F.count(F.lit(1)).alias("_copies")))
    per_file = full.groupBy(id_col, file_col).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    per_id = per_file.groupBy(id_col).agg(
        F.sum("_rows").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("_distinct").cast("long").alias("_distinct"))
    return (per_id.filter(F.col("row_count") >= 2)
            .select(id_col, "row_count", "file_count",
                    (F.col("row_count") - F.col("_distinct")).alias("exact_copies")))


def feed_quality(feed: DataFrame, file_col: str = "source_file") -> DataFrame:
    """(file, column_name, row_count, missing_count, unusable_count) for each delivered file and station column.

    A value is missing if it is NULL or a text without any visible character, and unusable if
    cleaning refuses what is there.  All columns are counted in one aggregate over the
    feed, and each file's counts become rows afterwards.
    """
    clean = cleaned_columns()
    counts, entries = [F.count(F.lit(1)).alias("_rows")], []
    for k, field in enumerate(STATION_SCHEMA):
        value = F.col(field.name)
        missing = value.isNull()
        if isinstance(field.dataType, T.StringType):
            missing = missing | (strip_controls(value) == "")
        counts += [F.count_if(missing).alias(f"_missing{k}"), F.count_if(clean[field.name].isNull()).alias(f"_lost{k}")]
        entries.append(F.struct(F.lit(field.name).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"_missing{k}").alias("missing_count"),
                                (F.col(f"_lost{k}") - F.col(f"_missing{k}")).alias("unusable_count")))
    return feed.groupBy(file_col).agg(*counts).select(file_col, F.inline(F.array(*entries)))
