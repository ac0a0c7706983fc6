"""SimHash near-duplicate groups, searched through a Gray-ordered hierarchical index.

Every text gets a 64-bit fingerprint of its word shingles.  Distinct
fingerprints are then placed under upper index nodes that hold a shared masked
bit pattern: the 64 bits are cut into blocks, and fingerprints within the
allowed distance must agree on enough whole blocks.  Below an upper node the
fingerprints are sorted by Gray rank and grouped into nodes that store the
bits all their members share; two nodes whose shared bits already differ too
often are dropped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.common import folded_words, stored
from fuelgrid.llm.components import connected_components

FANOUT = 8
#: Upper nodes with more fingerprints than this are split by a further mask.
MAX_NODE = 20_000
#: Node pairs compared at once; bounds the memory of a task.
MAX_PAIRS = 200_000


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles; a text without words gives 0."""
    words = folded_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for k in range(0, n, 65_536):
        hashes = np.array([digest(joined[i:j], seed)
                           for i, j in zip(starts[k:k + 65_536].tolist(), last[k:k + 65_536].tolist())], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int((np.packbits(votes * 2 > n, bitorder="little").view("<u8"))[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fp): one signed 64-bit fingerprint per row."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(per_batch, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def block_masks(mask: int, blocks: int) -> list[int]:
    """Cut the set bits of ``mask`` into ``blocks`` runs of nearly equal length."""
    bits = [b for b in range(64) if mask >> b & 1]
    return [sum(1 << int(b) for b in part) for part in np.array_split(bits, min(blocks, len(bits)))]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def upper_masks(distance: int) -> list[int]:
    """Pairs of blocks; fingerprints within ``distance`` bits agree on at least one pair."""
    return [_signed(a | b) for a, b in combinations(block_masks((1 << 64) - 1, distance + 2), 2)]


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit word in the reflected Gray sequence."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if np.array_equal(up, parent):
            return parent
        parent = up


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (a, b); a set's root is its smallest member."""
    while True:
        parent = _roots(parent)
        x, y = parent[a], parent[b]
        open_ = x != y
        if not open_.any():
            return parent
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def group_roots(top: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For fingerprints sorted by (top node, Gray rank): index of each one's group root.

    Fingerprints join when they stand under the same top node and differ in at
    most ``distance`` bits.  Nodes hold the AND and the OR of their members,
    so both the fewest and the most differences between two nodes are known:
    pairs of nodes too far apart are dropped, and pairs close enough throughout are
    joined, without looking at single members.
    """
    n = len(prints)
    parent = np.arange(n)
    if n < 2:
        return parent
    near = np.flatnonzero((top[1:] == top[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= distance))
    parent = _unite(parent, near, near + 1)

    # Levels from single fingerprints up to one node per top node.
    first = np.arange(n + 1)  # members of node i: first[i] .. first[i + 1]
    levels = [(first, None, prints, prints)]
    tops = top
    while (tops[1:] == tops[:-1]).any():
        begins = np.flatnonzero(np.concatenate(([True], tops[1:] != tops[:-1])))
        rank = np.arange(len(tops)) - np.repeat(begins, np.diff(np.append(begins, len(tops))))
        cut = np.flatnonzero(rank % FANOUT == 0)
        _, _, low, high = levels[-1]
        levels.append((np.append(levels[-1][0][:-1][cut], n), np.append(cut, len(tops)),
                       np.bitwise_and.reduceat(low, cut), np.bitwise_or.reduceat(high, cut)))
        tops = tops[cut]

    every = np.arange(len(tops))
    work = [(len(levels) - 1, every[k:k + 4096], every[k:k + 4096]) for k in range(0, len(every), 4096)]
    while work:
        level, a, b = work.pop()
        first, children, low, high = levels[level]
        fewest = np.bitwise_count((low[a] & ~high[b]) | (low[b] & ~high[a]))
        keep = fewest <= distance
        a, b = a[keep], b[keep]
        if level == 0:
            parent = _unite(parent, a, b)
            continue
        most = np.bitwise_count((high[a] | high[b]) & ~(low[a] & low[b]))
        whole = most <= distance
        if whole.any():
            for x in (a[whole], b[whole]):
                size = first[x + 1] - first[x]
                start = np.repeat(first[x], size)
                member = start + np.arange(len(start)) - np.repeat(np.cumsum(size) - size, size)
                parent = _unite(parent, start, member)
            parent = _unite(parent, first[a[whole]], first[b[whole]])
        # Members that are all in one set already need no further look.
        parent = _roots(parent)
        lowest = np.minimum.reduceat(parent, first[:-1])
        highest = np.maximum.reduceat(parent, first[:-1])
        done = whole | ((lowest[a] == highest[a]) & (lowest[b] == highest[b]) & (lowest[a] == lowest[b]))
        a, b = a[~done], b[~done]
        na, nb = children[a + 1] - children[a], children[b + 1] - children[b]
        total = np.cumsum(na * nb)
        pieces = np.searchsorted(total, np.arange(MAX_PAIRS, total[-1] + MAX_PAIRS, MAX_PAIRS)) + 1 if len(a) else []
        begin = 0
        for end in pieces:
            pa_, pb, ca, cb = a[begin:end], b[begin:end], na[begin:end], nb[begin:end]
            begin = end
            if not len(pa_):
                continue
            count = ca * cb
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            x = np.repeat(children[pa_], count) + within // np.repeat(cb, count)
            y = np.repeat(children[pb], count) + within % np.repeat(cb, count)
            once = (x <= y) if level > 1 else (x < y)
            once |= np.repeat(pa_ != pb, count)
            work.append((level - 1, x[once], y[once]))
    return _roots(parent)


def _index_links(distance: int):
    """Arrow function over partitions sorted by (mask, pattern): links from members to group roots."""
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        rows = 0

        def flush(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            mask, pattern, fp = np.concatenate(parts, axis=1)
            new = np.concatenate(([True], (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])))
            top, prints = np.cumsum(new), fp.view(np.uint64)
            order = np.lexsort((gray_rank(prints), top))
            top, prints = top[order], prints[order]
            root = group_roots(top, prints, distance)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)),
                                              pa.array(prints[root[linked]].view(np.int64))], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            part = np.stack([c.to_numpy() for c in batch.columns])
            held.append(part)
            rows += part.shape[1]
            if rows >= 500_000:  # whole nodes only: keep the last, perhaps unfinished one
                table = np.concatenate(held, axis=1)
                last = np.flatnonzero((table[0] != table[0, -1]) | (table[1] != table[1, -1]))
                end = last[-1] + 1 if len(last) else 0
                if end:
                    yield from flush([table[:, :end]])
                held, rows = [table[:, end:]], table.shape[1] - end
        if rows:
            yield from flush(held)

    return per_partition


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that join the distinct ``prints.fp`` standing within ``distance`` bits, directly or in chains.

    An upper node that holds too many fingerprints, as one large family of
    near copies may, is split again by four further masks, until every node fits a task.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in upper_masks(distance)])
    placed = (prints.select("fp", F.explode(masks).alias("mask"))
              .select("mask", F.col("mask").bitwiseAND(F.col("fp")).alias("pattern"), "fp"))
    found = None
    while True:
        large = stored(placed.groupBy("mask", "pattern").count().where(F.col("count") > MAX_NODE)
                       .select("mask", "pattern"), "large-nodes")
        crowded = not large.isEmpty()
        here = placed.join(large, ["mask", "pattern"], "left_anti") if crowded else placed
        links = (here.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
                 .mapInArrow(_index_links(distance), "a long, b long"))
        found = links if found is None else found.union(links)
        if not crowded:
            return found
        further = {m[0]: [_signed((m[0] & (1 << 64) - 1) | s) for s in
                          block_masks(~m[0] & (1 << 64) - 1, distance + 1)]
                   for m in large.select("mask").distinct().collect()}  # at most a few masks per level
        deeper = F.create_map(*[x for m, s in further.items()
                                for x in (F.lit(m), F.array(*[F.lit(v).cast("long") for v in s]))])
        placed = stored(placed.join(large, ["mask", "pattern"], "left_semi")
                        .select("fp", F.explode(deeper[F.col("mask")]).alias("mask"))
                        .select("mask", F.col("mask").bitwiseAND(F.col("fp")).alias("pattern"), "fp").distinct(), "split-nodes")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 3) -> DataFrame:
    """(id, fp, component): each row's fingerprint and the smallest id of its near-duplicate group.

    Rows link when their fingerprints differ in at most ``distance`` bits, and
    groups are whatever such links connect.  Exact copies share a fingerprint
    and are searched once.  NULL, empty and blank texts have fingerprint 0 and
    link like any other; other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("id"))
    groups = connected_components(near_links(distinct.select("fp"), distance))
    lowest = (groups.withColumnRenamed("node", "fp").join(distinct, "fp")
              .groupBy("component").agg(F.min("id").alias("least")))
    linked = groups.join(lowest, "component").select(F.col("node").alias("fp"), "least")
    component = distinct.join(linked, "fp", "left").select("fp", F.coalesce("least", "id").alias("component"))
    return prints.join(component, "fp").select("id", "fp", "component")


def fingerprint_text(fp: Column) -> Column:
    """A signed 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
