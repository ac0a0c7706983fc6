"""What each quality filter removes, alone and in every order of the filters.

Documents stream in as files.  Four filters look at a text alone; the fifth drops
every copy of a text but the one with the smallest id, which is only known once all
files were seen.  So the smallest id of each text is kept as state: when a smaller one
arrives, the document that held the place until then is retracted from the counters
and counted again as a copy.  The counters, one for each part and set of failed filters,
give every order of the filters without another look at the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fuelgrid.session import work_path

#: The letter of the filter against copies; ``failed_filters`` has the others.
COPY = "E"
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(128, 192))
#: Texts that share one state entry, about: few enough to be small, enough to be read in bulk.
TEXTS_PER_BUCKET = 5000

_FACTS = ["part", "fails", "good", "toxic"]
_ROW = ["high", "low", "doc", *_FACTS]
_ROW_SQL = "bucket long, high long, low long, doc long, part string, fails string, good boolean, toxic boolean, n long, copies boolean"
_CHANGE_SQL = "part string, fails string, good boolean, toxic boolean, n long"


def failed_filters(text: bytes) -> str:
    """The letters of the filters that a UTF-8 text fails by itself.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2 % of
    the characters are capital letters A-Z.  D: holds a character of ``#$%&*|``.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    marked = len(text.translate(None, b"#$%&*|")) < len(text)
    characters = len(text.translate(None, _CONTINUATION))
    return ("A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
            + "C" * (100 * capitals > 2 * characters) + "D" * marked)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, high, low, part, fails): each text as the first 16 bytes of its SHA-256 digest and its failed filters."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(2).to_pylist()]
        digests = np.frombuffer(b"".join(sha256(t).digest()[:16] for t in texts), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests[:, 0]), pa.array(digests[:, 1]), batch.column(1),
             pa.array([failed_filters(t) for t in texts], pa.string())], names=["doc", "high", "low", "part", "fails"])


def _originals(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The row with the smallest id of each text, and the other rows."""
    rows = rows.sort_values(_ROW, kind="stable")
    again = rows.duplicated(["high", "low"])
    return rows[~again], rows[again]


def _tally(rows: pd.DataFrame, **first: str) -> pd.DataFrame:
    return rows.groupby(_FACTS, as_index=False, sort=False).agg(**{k: (k, v) for k, v in first.items()}, n=("n", "sum"))


def _without_local_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a batch, and its copies as counts: a frequent text is few rows in the shuffle."""
    for batch in batches:
        first, copies = _originals(batch.to_pandas())
        if len(copies):
            counted = _tally(copies.assign(fails=copies["fails"] + COPY), bucket="first")
            first = pd.concat([first, counted.assign(high=0, low=0, doc=0, copies=True)])
        yield pa.RecordBatch.from_pandas(first, schema=batch.schema, preserve_index=False)


def _update_originals(bucket: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters once the new rows of a bucket of texts have met the smallest ids held so far."""
    rows = pd.concat(list(frames))
    new = rows[~rows["copies"]][[*_ROW, "n"]]
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[:0]
    first, copies = _originals(pd.concat([held.assign(held=True), new.assign(held=False)]))
    retracted = copies[copies["held"].astype(bool)]
    changes = pd.concat([rows[rows["copies"]][[*_FACTS, "n"]], first[~first["held"].astype(bool)][[*_FACTS, "n"]],
                         copies.assign(fails=copies["fails"] + COPY)[[*_FACTS, "n"]],
                         retracted.assign(n=-retracted["n"])[[*_FACTS, "n"]]])
    table = pa.Table.from_pandas(first[[*_ROW, "n"]], preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield _tally(changes)


def count_failures(spark: SparkSession, path: str, labels: DataFrame, *, files_per_batch: int = 64,
                   id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """(part, fails, good, toxic, n): documents by the letters of all filters that they fail.

    ``path`` is the Parquet folder or file of the documents; its files are streamed, ``files_per_batch``
    at a time.  ``labels`` gives ``quality`` and ``toxic`` by id; an id without a label is neither good
    nor toxic, and one with several counts as good or toxic if any of them says so.  NULL texts and
    parts are empty ones.  A NULL id is greater than all others; of rows with equal
    text and id, all but one count as copies.  Other columns are not read.

    The state holds some 60 bytes for every different text, in buckets by the text's digest.
    """
    source = spark.read.parquet(path)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, source.count() // TEXTS_PER_BUCKET)
    # A stream reads a single file only by a pattern.
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    docs = (spark.readStream.schema(source.schema).option("maxFilesPerTrigger", str(files_per_batch))
            .option("maxFileAge", "100000d").parquet(pattern))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.col(text_col).cast("binary").alias("text"))
    facts = texts.mapInArrow(_describe, "doc long, high long, low long, part string, fails string")
    marks = labels.groupBy(F.col(id_col).cast("long").alias("doc")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    rows = facts.join(marks, "doc", "left").select(
        F.pmod("high", F.lit(buckets)).alias("bucket"), "high", "low",
        F.coalesce("doc", F.lit((1 << 63) - 1)).alias("doc"), "part", "fails",
        F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"), F.lit(1).cast("long").alias("n"), no.alias("copies"))
    changes = (rows.mapInArrow(_without_local_copies, _ROW_SQL).groupBy("bucket")
               .applyInPandasWithState(_update_originals, _CHANGE_SQL, "originals binary", "append", GroupStateTimeout.NoTimeout))
    out = work_path(spark, "filter-counters")

    def write(batch: DataFrame, epoch: int) -> None:
        # A batch that runs again after a failure rewrites its own folder.
        batch.groupBy(*_FACTS).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    query = (changes.writeStream.foreachBatch(write).option("checkpointLocation", work_path(spark, "filter-stream"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not source.take(1):
        return spark.createDataFrame([], _CHANGE_SQL)
    return (spark.read.schema(_CHANGE_SQL).parquet(out).groupBy(*_FACTS).agg(F.sum("n").alias("n")).where("n > 0"))


def order_effects(counts: DataFrame, filters: str = "ABCD" + COPY) -> DataFrame:
    """For every part, order of the filters and step: what that step's filter removes after the steps before it.

    (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley); ``counts`` comes from ``count_failures``.  ``redundant`` fail the
    step's filter but were removed earlier, ``unique_fails`` fail no other filter, and ``shapley`` is
    what the filter removes summed over all orders.  Zeros are included; no documents give no rows.
    """
    orders = ["".join(p) for p in permutations(filters)]
    by_set = counts.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))
    steps = (by_set.withColumn("filter_order", F.explode(F.lit(orders)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
             .withColumn("at", F.expr("substring(filter_order, step, 1)"))
             .withColumn("before", F.expr("substring(filter_order, 1, step - 1)")))
    fails = F.expr("contains(fails, at)")
    gone = F.expr("length(translate(before, fails, '')) < length(before)")
    total = lambda condition, n="n": F.sum(F.when(condition, F.col(n)).otherwise(0)).cast("long")
    # A document is removed by the first of its failed filters, each of which is first equally often.
    share = F.col("n") * len(orders) / F.greatest(F.length("fails"), F.lit(1))
    return (steps.groupBy("part", "filter_order", F.col("step").cast("int").alias("step")).agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(F.col("fails") == F.col("at")).alias("unique_fails"), total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share.cast("long")).otherwise(0)).cast("long").alias("shapley")))
