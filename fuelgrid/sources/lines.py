"""Raw CSV text lines: parsing good records and quarantining bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelgrid.functions.csvline import (HEADER_PREFIX, field_text, has_min_fields, is_header, is_well_formed,
                                        without_final_cr)

FUEL_FIELD = 1
STATE_FIELD = 6
MIN_FIELDS = 7


def parse_station_lines(lines: DataFrame, value_col: str = "value",
                        keep: tuple[str, ...] = ("file_name", "line_no"),
                        header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """(fuel, state) of every data line.

    Header lines (starting exactly with ``header_prefix``), malformed lines
    and records with fewer than 7 fields are skipped; a final carriage return
    is ignored.  Fields keep their text (no trimming or case folding); an
    empty field is NULL.
    """
    line = without_final_cr(value_col)
    # One anchored match checks both the shape of every field and the field count.
    return (lines
            .filter(~is_header(F.col(value_col), header_prefix))
            .withColumn("_line", line)
            .filter(has_min_fields("_line", MIN_FIELDS))
            .select(*keep,
                    field_text("_line", FUEL_FIELD).alias("fuel"),
                    field_text("_line", STATE_FIELD).alias("state")))


def reject_lines(lines: DataFrame, value_col: str = "value",
                 keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Lines that are not well formed, text unchanged; short records are not rejects."""
    return (lines
            .filter(~is_well_formed(without_final_cr(value_col)))
            .select(*keep, F.col(value_col).alias("line")))


# Split tables up to this many input files are broadcast to the line scan.
MAX_BROADCAST_FILES = 100_000


def with_line_positions(text: DataFrame) -> DataFrame:
    """Tag the rows of a line-split text scan with their file and split."""
    return text.select("value",
                       F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_name").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_start"))


def number_lines(raw: DataFrame) -> DataFrame:
    """(file_name, line_no, value) from a text scan tagged by ``with_line_positions``.

    Must be applied directly to the scan (a batch, or one micro-batch of a
    stream), so that row ids follow the order of lines within each split.

    Line numbers come from a small table with one row per split: each split's
    line count gives the splits after it their starting offset in the file (a
    window per file over its splits), and a line's number is its split's
    offset plus its position within the split.  The split table is broadcast
    back when the input has at most ``MAX_BROADCAST_FILES`` files.
    """
    raw = raw.withColumn("_row", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    if len(raw.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    numbered = raw.join(offsets, ["_path", "_start"])
    line_no = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long")
    return numbered.select("file_name", line_no.alias("line_no"), "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read uploaded CSV text files as numbered (file_name, line_no, value) lines.

    Files are read in ordinary splits, so a large file is spread over many
    tasks.  Lines end at ``\n`` only: a carriage return before it stays part
    of the line, and a final line break does not start an empty last line.
    """
    return number_lines(with_line_positions(spark.read.text(path, lineSep="\n")))
