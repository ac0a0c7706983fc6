"""Live station counts: a station's newer record takes back the count of its older one."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fuelgrid.session import remove_folder

#: Stations are kept in this many state entries; one should hold some ten thousand stations at most.
BUCKETS = 256
# How records of one station rank: the last of them in this order is the current one.
_RANK = ["received", "source_file", "state"]
_RECORD = "bucket long, id long, received long, source_file string, state string"
_CHANGE = "state string, change long"


def _current(records: pd.DataFrame) -> pd.DataFrame:
    """The current record of each station; NULL ranks lowest."""
    return records.sort_values(["id", *_RANK], na_position="first").drop_duplicates("id", keep="last")


def _current_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record for each station of a batch, so that a station with very many records stays small."""
    for batch in batches:
        yield pa.RecordBatch.from_pandas(_current(batch.to_pandas()), schema=batch.schema, preserve_index=False)


def _changes(bucket: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How the new records of a bucket of stations change the count of each state."""
    columns = ["id", *_RANK]
    new = pd.concat(list(frames))[columns]
    before = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[:0]
    after = _current(pd.concat([before, new]) if len(before) else new)
    schema = pa.schema([("id", pa.int64()), ("received", pa.int64()), ("source_file", pa.string()), ("state", pa.string())])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_table(pa.Table.from_pandas(after, schema=schema, preserve_index=False))
    state.update((sink.getvalue().to_pybytes(),))
    counts = pd.concat([after[["state"]].assign(change=1), before[["state"]].assign(change=-1)])
    counts = counts.groupby("state", dropna=False, as_index=False)["change"].sum()
    yield counts[counts["change"] != 0].astype({"state": object}).replace({"state": {float("nan"): None}})


def current_state_changes(stations: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(state, change): a stream of changes to the number of stations whose current record has each state.

    A station's current record is the one received last; among ties the greatest file name,
    then the greatest state counts.  When another record takes its place, the old state loses one and the
    new one gains one.  Rows without an id are left out.  ``buckets`` is fixed at a stream's first start.
    """
    records = stations.where("id is not null").select(
        F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket"), F.col("id").cast("long").alias("id"),
        F.coalesce(F.unix_micros("received_at"), F.lit(-(1 << 63))).alias("received"), "source_file", "state")
    return (records.mapInArrow(_current_in_batch, _RECORD).groupBy("bucket")
            .applyInPandasWithState(_changes, _CHANGE, "records binary", "append", GroupStateTimeout.NoTimeout))


def start_live_counts(stations: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None, keep_snapshots: int | None = 2,
                      show_rows: int = 0, buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the number of stations per state, by their current records, and write it whole after every micro-batch.

    Each micro-batch adds its changes to the counts of the one before and writes
    ``path/epoch=<batch id>`` (state, station_count), to be read with ``latest_snapshot``.  A batch that runs
    again after a stop starts from the same counts and rewrites its own folder, so nothing counts twice.
    States without stations have no row.  Of the snapshots that this query wrote since it started, the
    newest ``keep_snapshots`` stay, two at least (all when None).  With ``show_rows`` the first rows are printed too.
    """
    written: list[str] = []

    def add(batch: DataFrame, epoch: int) -> None:
        spark, folder = batch.sparkSession, f"{path}/epoch={epoch:020d}"
        changes = batch
        if epoch:
            last = spark.read.schema("state string, station_count long").parquet(f"{path}/epoch={epoch - 1:020d}")
            changes = batch.union(last)
        counts = changes.groupBy("state").agg(F.sum("change").alias("station_count")).where("station_count > 0")
        counts.write.mode("overwrite").parquet(folder)
        if show_rows:
            spark.read.schema(counts.schema).parquet(folder).orderBy(F.desc("station_count"), "state").show(show_rows, truncate=False)
        written.append(folder)
        while keep_snapshots and len(written) > max(keep_snapshots, 2):
            remove_folder(spark, written.pop(0))

    writer = current_state_changes(stations, buckets).writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(**trigger) if trigger else writer).start()
