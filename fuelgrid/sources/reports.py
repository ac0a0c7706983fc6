"""Reading report documents back into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelgrid.schema import (EV_REPORT_SCHEMA, POINT_SCHEMA, STATE_REPORT_SCHEMA, SUMMARY_REPORT_SCHEMA)


def _documents(spark: SparkSession, path: str) -> DataFrame:
    # Each file is one document; wholetext keeps a pretty-printed object together.
    return spark.read.text(path, wholetext=True)


def read_summary_report(spark: SparkSession, path: str) -> DataFrame:
    """The summary report document as one typed row."""
    return (_documents(spark, path)
            .select(F.from_json("value", SUMMARY_REPORT_SCHEMA).alias("r"))
            .select("r.*"))


def read_ev_report(spark: SparkSession, path: str) -> DataFrame:
    """The electric-station report document as one typed row."""
    return (_documents(spark, path)
            .select(F.from_json("value", EV_REPORT_SCHEMA).alias("r"))
            .select("r.*"))


def read_state_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per top-level key of the per-state document."""
    return (_documents(spark, path)
            .select(F.explode(F.from_json("value", STATE_REPORT_SCHEMA)).alias("state", "r"))
            .select("state", "r.station_count", "r.fuel_type_counts"))


# Everything up to the first point of a document.
_OPENING = r'^\s*\{\s*"stations"\s*:\s*\[\s*'


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """One row per point of every ``{"stations": [...]}`` document, in any JSON layout.

    Documents are read in pieces that end at a closing brace, so Spark splits a large one
    over many tasks.  A piece with an even number of quotes that starts with a brace is one point.  A
    brace within an id cuts a point apart: such pieces have odd numbers of quotes, and the few
    of them are joined again in their order.  The id is a point's only text field.
    """
    pieces = spark.read.text(path, lineSep="}").select(
        F.regexp_replace("value", _OPENING, "").alias("text"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    quotes = F.length(F.regexp_replace("text", r'(?s)\\.|[^"]', ""))
    pieces = pieces.withColumn("odd", quotes % 2 == 1)
    whole = ~F.col("odd") & F.col("text").rlike(r"^[\s,]*\{")
    before = Window.partitionBy("file").orderBy("block", "at").rowsBetween(Window.unboundedPreceding, -1)
    broken = (pieces.where(~whole).withColumn("before", F.coalesce(F.count_if("odd").over(before), F.lit(0)))
              .where(F.col("odd") | (F.col("before") % 2 == 1))
              .groupBy("file", F.floor(F.col("before") / 2).alias("point"))
              .agg(F.array_sort(F.collect_list(F.struct("block", "at", "text"))).alias("parts"))
              .select(F.array_join("parts.text", "}").alias("text")))
    texts = pieces.where(whole).select("text").union(broken)
    point = F.from_json(F.concat(F.regexp_replace("text", r"^[\s,]+", ""), F.lit("}")), POINT_SCHEMA)
    return texts.select(point.alias("point")).select("point.*")
