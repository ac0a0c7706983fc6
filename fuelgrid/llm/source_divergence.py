"""How much the sources of each language differ in the words they use.

Terms are counted in numpy.  A term of up to 8 bytes is packed into one
unsigned 64-bit word and one of up to 16 bytes into two; these are radix-sorted, and equal
neighbours are counted as runs.  Longer terms are sorted as bytes, in one bucket for each length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelgrid.llm.common import stored
from fuelgrid.operators.broadcast import checked_broadcast

#: Bytes of text whose terms are sorted together; a longer text is taken by itself.
CHUNK = 8 << 20
#: Added to every count of a term, so that no share is zero.
SMOOTHING = 5
SCALE = 1_000_000_000

#: Each byte of a term in lower case; zero for the bytes that separate terms.
_FOLDED = np.array([c + 32 * (65 <= c <= 90) if c >= 128 or chr(c).isalpha() else 0 for c in range(256)], np.uint8)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of unsigned 64-bit words, the first word leading: counting sorts of 16 bits at a time."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(changed: np.ndarray, doc: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, occurrences and documents of each run of one term in one group; rows are in order of term and document."""
    new_doc = changed | np.concatenate(([True], doc[1:] != doc[:-1]))
    first = np.flatnonzero(changed | np.concatenate(([True], group[1:] != group[:-1])))
    return first, np.diff(np.append(first, len(doc))), np.add.reduceat(new_doc.astype(np.int64), first)


def count_runs(texts: list[bytes], groups: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(terms, groups, occurrences, documents) for each length bucket; texts come in order of their groups."""
    sizes = np.array([len(t) + 1 for t in texts])
    data = _FOLDED[np.frombuffer(b" ".join(texts) + bytes(18), np.uint8)]
    inside = data != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    start, length = edges[::2], edges[1::2] - edges[::2]
    doc = np.searchsorted(np.cumsum(sizes), start, side="right")
    group = np.asarray(groups)[doc]
    # Eight bytes from any position as one big-endian word, whose order is that of the bytes.
    eight = np.ndarray(len(data) - 7, ">u8", data.tobytes(), strides=(1,))

    def packed(at: np.ndarray, n: np.ndarray) -> np.ndarray:
        return eight[at].astype(np.uint64) & (_ALL << (np.uint64(8) * (8 - np.minimum(n, 8)).astype(np.uint64)))

    for wide in (1, 2):
        some = np.flatnonzero((length > 8 * wide - 8) & (length <= 8 * wide))
        if len(some):
            words = [packed(start[some] + 8 * k, length[some] - 8 * k) for k in range(wide)]
            order = radix_order(words)
            words = [w[order] for w in words]
            changed = np.concatenate(([True], np.logical_or.reduce([w[1:] != w[:-1] for w in words])))
            first, count, docs = _runs(changed, doc[some][order], group[some][order])
            terms = np.stack([w[first] for w in words], axis=1).astype(">u8").view(f"S{8 * wide}").ravel()
            yield terms, group[some][order][first], count, docs
    for n in np.unique(length[length > 16]):
        some = np.flatnonzero(length == n)
        terms = np.array([data[a:a + n].tobytes() for a in start[some]], f"S{n}")
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        first, count, docs = _runs(np.concatenate(([True], terms[1:] != terms[:-1])), doc[some][order], group[some][order])
        yield terms[first], group[some][order][first], count, docs


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of chunks of texts."""
    def counted(held: list[tuple[str, str, bytes]]) -> Iterator[pa.RecordBatch]:
        held.sort(key=lambda row: row[:2])
        names = sorted({row[:2] for row in held})
        number = {name: k for k, name in enumerate(names)}
        langs, sources = (pa.array([name[k] for name in names], pa.string()) for k in (0, 1))
        for terms, group, count, docs in count_runs([row[2] for row in held], [number[row[:2]] for row in held]):
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(group)), sources.take(pa.array(group)), pa.array(terms.tolist(), pa.binary()),
                 pa.array(count.astype(np.int64)), pa.array(docs)], names=["lang", "source", "term", "n", "docs"])

    held, size = [], 0
    for batch in batches:
        for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            text = row[2].as_py()
            if held and size + len(text) > CHUNK:
                yield from counted(held)
                held, size = [], 0
            held.append((row[0], row[1], text))
            size += len(text)
    if held:
        yield from counted(held)


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences in billionths, rounded down, plus one; exact at any size."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.call_function("div", part, whole) + 1


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, a, b, value): summed differences between the shares of every two sources of a language, by their places."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            rows = batch.filter(pa.array(langs == lang))
            shares = rows.column(1).flatten().to_numpy().reshape(rows.num_rows, -1)
            total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for k in range(len(total)):
                total[k] += np.abs(shares - shares[:, k:k + 1]).sum(axis=0)
    for lang, total in sums.items():
        for k, row in enumerate(total):
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(row)), pa.array(np.full(len(row), k, np.int32)),
                                              pa.array(np.arange(len(row), dtype=np.int32)), pa.array(row)],
                                             names=["lang", "a", "b", "value"])


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, as bytes, and documents that hold it.

    Terms are runs of letters A-Z, in lower case, and of all characters beyond ASCII.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))],
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    return (texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, lang_col: str = "lang", source_col: str = "source",
               text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): where each source of a language departs from the others.

    Only terms in at least ``min_docs`` documents of their language count.  Every source gives each of them
    a smoothed share of its text, in billionths.  Part ``pair`` lists the other sources of the
    language with the summed differences of these shares; part ``term`` lists the ``top_terms`` terms
    that the source uses most above the share they have in the whole language.  Ties rank
    by the item's bytes.  NULL languages, sources and texts are read as empty ones; a source without terms
    takes part, and no documents give no rows.  Other columns are not read.

    A task holds one number for every two sources of a language, as many as the result has rows.
    """
    counts = stored(term_counts(docs, lang_col, source_col, text_col), "term-counts")
    kept = stored(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
        .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")  # a map holds one number a source

    names = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))])
    totals = kept.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = names.distinct().join(totals, ["lang", "source"], "left").na.fill(0, ["total"])
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    langs = stored(groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
                   .join(sizes, "lang", "left").na.fill(0, ["terms", "lang_total"]), "languages")

    known = kept.join(checked_broadcast(langs), "lang")
    in_source = lambda s: share(F.coalesce(F.element_at("by_source", s["source"]), F.lit(0)), s["total"], F.col("terms"))
    distances = (known.select("lang", F.transform("sources", in_source).alias("shares"))
                 .mapInArrow(_distances, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    places = langs.select("lang", F.posexplode("sources").alias("a", "s"), "sources").select(
        "lang", "a", F.col("s.source").alias("source"), F.posexplode("sources.source").alias("b", "item")).where("a != b")
    pairs = places.join(distances, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = known.select("lang", "term", share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q"), "terms", "sources",
                        F.explode("by_source").alias("source", "n"))
    total = F.element_at(F.map_from_entries("sources"), F.col("source"))
    terms = (used.withColumn("value", share(F.col("n"), total, F.col("terms")) - F.col("q")).where("value > 0")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best))
    return ranked(pairs).union(ranked(terms).where(F.col("rank") <= top_terms))
