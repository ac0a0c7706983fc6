"""Streaming sources: station CSV files and CSV text uploads arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fuelgrid.schema import COLUMN_OF_HEADER, FEED_COLUMNS, FEED_SCHEMA, with_header_names
from fuelgrid.sources.csv_files import CSV_READ_OPTIONS, read_station_csv, with_arrival_facts
from fuelgrid.sources.lines import with_line_positions


# How far behind the newest file seen a file's modification time may lie.  Longer
# than any timestamp can, so uploads with old or zeroed times are never skipped.
MAX_FILE_AGE = "100000d"


def stream_station_csv(spark: SparkSession, folder: str, schema: T.StructType = FEED_SCHEMA,
                       max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE,
                       arrival_facts: bool = False) -> DataFrame:
    """Watch ``folder`` for headered station CSV files and deliver their rows as a stream.

    The schema is declared (a stream never infers one), and a file whose header does not
    name its columns in that order stops the stream instead of being misread.  New files are picked
    up as they arrive; the checkpoint of the consuming query records which
    files were read, so none is read twice or skipped across restarts.  With
    ``arrival_facts`` (for files holding only the station fields) each row
    gets its file's name and modification time as ``source_file`` and
    ``received_at``.
    """
    reader = (spark.readStream.options(**CSV_READ_OPTIONS).schema(with_header_names(schema))
              .option("enforceSchema", "false").option("maxFileAge", max_file_age))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.csv(folder)
    if arrival_facts:
        rows = with_arrival_facts(rows)
    return rows.withColumnsRenamed(COLUMN_OF_HEADER)


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Watch ``folder`` for uploaded CSV text files and deliver their lines as a stream.

    Rows carry their file and split position (see ``with_line_positions``);
    ``number_lines`` turns a micro-batch of them into numbered lines.  Files
    are read in ordinary splits, never whole.
    """
    reader = spark.readStream.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_line_positions(reader.text(folder, lineSep="\n"))


# What a folder listing gives of each file.
_FILES = "path string, modificationTime timestamp, length long, content binary"


def start_station_ingest(spark: SparkSession, folder: str, table: str, checkpoint: str, *, trigger: dict | None = None,
                         max_files_per_trigger: int = 1000, max_file_age: str = MAX_FILE_AGE) -> StreamingQuery:
    """Add the rows of station CSV files arriving in ``folder``, whatever their column order, to a Parquet table.

    A micro-batch is a list of new files.  Each file's own header names its columns (see
    ``read_station_csv``), so files of different layouts may lie side by side; one without the columns ``source_file``
    and ``received_at`` gives its name and modification time.  A batch
    writes its own part of the table, ``table/epoch=<batch id>``, and rewrites it if it runs again
    after a stop, so every row of every file is there once.  ``read_ingested`` gives the rows.
    """
    names = (spark.readStream.format("binaryFile").schema(_FILES).option("maxFilesPerTrigger", str(max_files_per_trigger))
             .option("maxFileAge", max_file_age).load(folder).select("path"))  # contents stay unread

    def ingest(batch: DataFrame, epoch: int) -> None:
        paths = [r.path for r in batch.collect()]  # at most max_files_per_trigger
        if paths:
            rows = read_station_csv(batch.sparkSession, paths, FEED_SCHEMA, arrival_facts=True)
            rows.write.mode("overwrite").parquet(f"{table}/epoch={epoch:020d}")

    writer = names.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """All rows that ``start_station_ingest`` has written."""
    return spark.read.schema(FEED_SCHEMA).parquet(table).select(*FEED_COLUMNS)
