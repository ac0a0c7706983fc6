"""Streaming sinks that re-emit the complete running result after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fuelgrid.session import remove_folder
from fuelgrid.sources.lines import number_lines, reject_lines
from fuelgrid.streaming.counts import running_key_counts

SINKS = ("console", "memory", "snapshot")


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


def start_snapshot_query(counts: DataFrame, sink: str, checkpoint: str, *, trigger: dict | None = None,
                         query_name: str | None = None, path: str | None = None,
                         keep_snapshots: int | None = 2, show_rows: int = 0) -> StreamingQuery:
    """Start a complete-mode query over a streaming aggregate and return it; it runs until stopped.

    * ``console``   prints every snapshot with cell text untruncated.
    * ``memory``    keeps the latest snapshot in the in-memory table ``query_name``.
    * ``snapshot``  writes each micro-batch's complete result to
      ``path/epoch=<batch id>``; re-running a batch after a restart rewrites
      the same folder, so the output stays exactly-once.  Of the snapshots
      that this query wrote since it started, the newest ``keep_snapshots`` stay
      (all when None): one before the newest lets its readers finish.  With
      ``show_rows`` each result's first rows are also printed, untruncated.

    Progress and running counts live in ``checkpoint``; restarting with the
    same folder resumes without reading any file twice.  The running counts
    are split into ``spark.sql.shuffle.partitions`` state partitions, fixed at
    the first start; they hold one counter per key, so a small number (tens)
    keeps every micro-batch cheap.  ``trigger`` is passed
    to ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}``).
    """
    if sink not in SINKS:
        raise ValueError(f"unknown sink {sink!r}; expected one of {SINKS}")
    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = _trigger(writer, trigger)
    if sink == "console":
        return writer.format("console").option("truncate", "false").start()
    if sink == "memory":
        return writer.format("memory").start()
    if not path:
        raise ValueError("the snapshot sink needs a path")

    written: list[str] = []

    def write_snapshot(batch: DataFrame, epoch: int) -> None:
        folder = f"{path}/epoch={epoch:020d}"
        batch.write.mode("overwrite").parquet(folder)
        if show_rows:
            batch.sparkSession.read.schema(batch.schema).parquet(folder).show(show_rows, truncate=False)
        written.append(folder)
        while keep_snapshots and len(written) > keep_snapshots:
            remove_folder(batch.sparkSession, written.pop(0))

    return writer.foreachBatch(write_snapshot).start()


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot written by the ``snapshot`` sink."""
    snapshots = spark.read.parquet(path)
    newest = snapshots.agg(F.max("epoch")).scalar()
    return snapshots.filter(F.col("epoch") == newest).drop("epoch")


def start_quarantine_query(lines: DataFrame, path: str, checkpoint: str, *,
                           trigger: dict | None = None) -> StreamingQuery:
    """Quarantine the malformed lines of a text-line stream, exactly once across restarts.

    ``lines`` comes from ``stream_text_lines``.  Each micro-batch numbers its
    lines, keeps the rejects and writes them to ``path/epoch=<batch id>``; a
    batch re-run after a restart rewrites its own folder, so no line is
    written twice.  A micro-batch is kept while it is numbered and written, so
    its files are read once.
    """
    def quarantine(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            reject_lines(number_lines(batch)).write.mode("overwrite").parquet(f"{path}/epoch={epoch:020d}")
        finally:
            batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(quarantine)
    return _trigger(writer, trigger).start()


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """All quarantined lines written by ``start_quarantine_query``."""
    return spark.read.parquet(path).drop("epoch")


def start_line_validation(lines: DataFrame, quarantine: str, snapshots: str, checkpoint_root: str, *,
                          trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Validate arriving CSV line records: quarantine malformed lines, count the good ones.

    ``lines`` comes from ``stream_text_lines``.  Two queries share the
    source: malformed lines are appended to the ``quarantine`` parquet folder
    (exactly once), and good lines feed the
    running ``fuel_state`` key counts, whose complete result is snapshotted
    under ``snapshots`` after every micro-batch.  Each keeps its own
    checkpoint below ``checkpoint_root``, so both resume after a stop.
    """
    rejects = start_quarantine_query(lines, quarantine, f"{checkpoint_root}/quarantine", trigger=trigger)
    counts = start_snapshot_query(running_key_counts(lines.select("value")), "snapshot",
                                  f"{checkpoint_root}/key_counts", trigger=trigger, path=snapshots)
    return rejects, counts
