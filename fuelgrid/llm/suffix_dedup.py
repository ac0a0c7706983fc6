"""Remove passages of a fixed minimum length that occur more than once in a corpus.

A repeated string of that length has the same bytes everywhere, so it also has
the same anchor: the one among its short grams with the lowest hash.  Strings
that start next to each other mostly share their anchor and travel as one
stretch of text.  Stretches are grouped by anchor; an anchor that occurs once needs no further look.
Stretches with equal bytes are repeats as a whole.  For the rest, the suffixes that start at
the anchor are sorted, comparing two of them by binary search over prefix polynomial hashes
for their common extension, which the bytes then confirm.  The
extensions to both sides of the anchor say which strings occur again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.common import stored

LENGTH = 400
GRAM = 48
#: Bytes hashed at once; longer texts are cut into overlapping parts.
PART = 1 << 20
#: Different stretches of one anchor that a task may sort; more are compared string by string instead.
MAX_STRETCHES = 40_000

BASE = 0x9E3779B97F4A7C15 | 1
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (1 << 64) - 1, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(BASE, PART + 2 * LENGTH)
_INVERSE = _powers(pow(BASE, -1, 1 << 64), PART + 2 * LENGTH)


def anchors(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """For each start of ``length`` bytes in ``data``: its anchor's position; and the hash of every gram."""
    n = len(data)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWER[:n], out=prefix[1:])
    hashes = (prefix[gram:] - prefix[:-gram]) * _INVERSE[:n - gram + 1]
    hashes ^= hashes >> _HALF
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> _HALF
    # Of equal hashes the rightmost wins, in every text alike.
    order = (hashes & ~_LOW) | (_LOW - np.arange(len(hashes), dtype=np.uint64))
    width = length - gram + 1
    blocks = -(-len(order) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[:len(order)] = order
    padded = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(backward[:n - length + 1], forward[width - 1:width + n - length])
    return (_LOW - (lowest & _LOW)).astype(np.int64), hashes


def _stretches(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, start, starts, anchor, gram, digest): runs of starts that share an anchor, given relative to the first start."""
    def hashed(parts: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        joined = b"".join(p for _, _, p in parts)
        sizes = np.array([len(p) for _, _, p in parts])
        begins = np.cumsum(sizes) - sizes
        anchor, hashes = anchors(np.frombuffer(joined, np.uint8), length)
        inside = np.repeat(begins + sizes - length, sizes)[:len(anchor)] >= np.arange(len(anchor))
        starts = np.flatnonzero(inside)
        new = np.concatenate(([True], (anchor[starts[1:]] != anchor[starts[:-1]]) | (starts[1:] != starts[:-1] + 1)))
        first = starts[new]
        count = np.diff(np.append(np.flatnonzero(new), len(starts)))
        part = np.searchsorted(begins, first, side="right") - 1
        digest = np.array([xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in
                           zip(first.tolist(), (first + count + length - 1).tolist())], np.uint64)
        ids, offsets = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[part]), pa.array(first - begins[part] + offsets[part]), pa.array(count.astype(np.int32)),
             pa.array((anchor[first] - first).astype(np.int32)), pa.array(hashes[anchor[first]].view(np.int64)),
             pa.array(digest.view(np.int64))], names=["id", "start", "starts", "anchor", "gram", "digest"])

    held, size = [], 0
    for batch in batches:
        for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = value.as_py() or b""
            for begin in range(0, len(text) - length + 1, PART // 2):
                part = text[begin:begin + PART // 2 + length - 1]
                if size + len(part) > PART:
                    yield hashed(held)
                    held, size = [], 0
                held.append((doc_id, begin, part))
                size += len(part)
    if held:
        yield hashed(held)


def _cut_out(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        for doc_id, text, wanted in zip(*(batch.column(c) for c in range(3))):
            doc_id, text = doc_id.as_py(), text.as_py()
            rows = [w | {"id": doc_id, "bytes": text[w["start"]:w["start"] + w["starts"] + length - 1]} for w in wanted.as_py()]
            yield pa.RecordBatch.from_pylist(rows, schema=_CUT)


_CUT = pa.schema([("gram", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("starts", pa.int32()),
                  ("anchor", pa.int32()), ("copies", pa.int64()), ("bytes", pa.binary())])
_CUT_SQL = "gram long, id long, start long, starts int, anchor int, copies long, bytes binary"


class Suffixes:
    """Byte strings with prefix polynomial hashes, ordered by comparing their common extensions."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.hashes = [memoryview(np.cumsum((np.frombuffer(t, np.uint8).astype(np.uint64) + np.uint64(1)) * _POWER[:len(t)]))
                       for t in texts]

    def common(self, a: int, b: int) -> int:
        """Length of the longest common prefix: the last place where the prefix hashes agree, confirmed by the bytes."""
        x, y = self.hashes[a], self.hashes[b]
        low, high = 0, min(len(x), len(y))
        while low < high:
            middle = (low + high + 1) // 2
            if x[middle - 1] == y[middle - 1]:
                low = middle
            else:
                high = middle - 1
        s, t = self.texts[a], self.texts[b]
        if s[:low] != t[:low]:  # equal hashes of different bytes
            return next(i for i in range(low) if s[i] != t[i])
        return low

    def compare(self, a: int, b: int) -> int:
        n = self.common(a, b)
        s, t = self.texts[a][n:n + 1], self.texts[b][n:n + 1]
        return (s > t) - (s < t)

    def order(self) -> tuple[list[int], list[int]]:
        """All strings in order, by merge sort, and the common extension of each with the next."""
        ranked = sorted(range(len(self.texts)), key=cmp_to_key(self.compare))
        return ranked, [self.common(a, b) for a, b in zip(ranked, ranked[1:])]


class Neighbours:
    """Strings in sorted order, each with its common extension with the next; strings can be taken out."""

    def __init__(self, ranked: list[int], extension: list[int]):
        n = len(ranked)
        self.before, self.after, self.common = [-1] * n, [-1] * n, [0] * n
        for a, b, shared in zip(ranked, ranked[1:], extension):
            self.after[a], self.before[b], self.common[a] = b, a, shared

    def longest(self, a: int) -> int:
        """The longest extension that ``a`` has in common with any other string."""
        return max(self.common[a], self.common[self.before[a]] if self.before[a] >= 0 else 0)

    def walk(self, a: int, forward: bool) -> Iterator[tuple[int, int]]:
        """The strings to one side of ``a``, nearest first, and what each has in common with it."""
        shared, at = 1 << 62, a
        while True:
            other = self.after[at] if forward else self.before[at]
            if other < 0:
                return
            shared = min(shared, self.common[at if forward else other])
            yield other, shared
            at = other

    def remove(self, a: int) -> None:
        b, c = self.before[a], self.after[a]
        if b >= 0:
            self.after[b], self.common[b] = c, min(self.common[b], self.common[a]) if c >= 0 else 0
        if c >= 0:
            self.before[c] = b


def repeated_starts(stretches: list[tuple[bytes, int]], length: int = LENGTH, later: bool = False) -> list[list[tuple[int, int]]]:
    """For different stretches (bytes, anchor) of one gram: ranges [first, last] of starts whose string another holds too.

    A string that begins ``o`` bytes before the anchor occurs in both of two stretches if
    they agree on at least ``o`` bytes before the anchor and ``length - o`` from it on.
    With ``later``, a stretch is only compared with those before it in the list.
    """
    after = Suffixes([text[anchor:] for text, anchor in stretches])
    before = Suffixes([text[:anchor][::-1] for text, anchor in stretches])
    found: list[list[tuple[int, int]]] = [[] for _ in stretches]
    right, left = Neighbours(*after.order()), Neighbours(*before.order())
    for a in reversed(range(len(stretches))):
        text, anchor = stretches[a]
        longest = left.longest(a)
        for forward in (False, True):
            for other, common in right.walk(a, forward):
                common = min(common, length)
                if length - common > longest:
                    break
                reach = before.common(a, other)
                if reach >= length - common:
                    found[a].append((anchor - reach, min(anchor - length + common, len(text) - length)))
                if reach == longest:
                    break  # those further away agree on no more to either side
        if later:
            right.remove(a)
            left.remove(a)
    return found


def joined_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same starts in as few ranges as possible."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def _sorted_groups(length: int, keep_first: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of the stretches that aren't removed as a whole, from rows sorted by gram."""
    def ranges(rows: list[dict]) -> Iterator[tuple[int, int, int]]:
        if len(rows) > 1:
            rows = sorted(rows, key=lambda r: (r["id"], r["start"] + r["anchor"]))
            for row, found in zip(rows, repeated_starts([(r["bytes"], r["anchor"]) for r in rows], length, keep_first)):
                if row["copies"] == 1 or keep_first:
                    for first, last in joined_ranges(found):
                        yield row["id"], row["start"] + first, last - first + 1

    def packed(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int32()))],
                                          names=["id", "start", "starts"])

    group: list[dict] = []
    for batch in batches:
        out: list[tuple[int, int, int]] = []
        for k in range(0, batch.num_rows, 1000):
            for row in batch.slice(k, 1000).to_pylist():
                if group and row["gram"] != group[0]["gram"]:
                    out += ranges(group)
                    group = []
                group.append(row)
        yield packed(out)
    yield packed(list(ranges(group)))


def _single_strings(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of ``length`` bytes of the stretches, as a 128-bit digest."""
    for batch in batches:
        for row in batch.to_pylist():
            text = row["bytes"]
            digests = [xxhash.xxh3_128_digest(text[i:i + length]) for i in range(row["starts"])]
            n = len(digests)
            yield pa.RecordBatch.from_arrays([pa.array([row["id"]] * n, pa.int64()), pa.array(range(row["start"], row["start"] + n), pa.int64()),
                                              pa.array(digests, pa.binary())], names=["id", "start", "string"])


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                    keep_first: bool = False) -> DataFrame:
    """(id, start, starts): runs of byte positions at which a string starts that also starts elsewhere.

    With ``keep_first`` only those whose string also starts earlier, in a smaller id or before it in the same text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    every = stored(texts.mapInArrow(partial(_stretches, length),
                                    "id long, start long, starts int, anchor int, gram long, digest long"), "stretches")
    # Stored first, so that the join's shuffles are its own and a frequent anchor's rows can be split over tasks.
    repeated = stored(every.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "repeated-anchors")
    rows = stored(every.join(repeated, "gram", "left_semi"), "repeated-stretches")
    kinds = stored(rows.groupBy("gram", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start", "starts", "anchor")).alias("one")), "different-stretches")
    copied = kinds.where("copies > 1").select("gram", "digest", F.col("one.id").alias("first_id"), F.col("one.start").alias("first_start"))
    whole = rows.join(copied, ["gram", "digest"])
    if keep_first:
        whole = whole.where("id != first_id or start != first_start")
    whole = whole.select("id", "start", "starts")

    # Anchors with different stretches: one of each is compared.
    sizes = stored(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("different")).where("different > 1"), "compared-anchors")
    wanted = (kinds.join(sizes, "gram").select("one.*", "gram", "copies", "different")
              .groupBy("id").agg(F.collect_list(F.struct("gram", "start", "starts", "anchor", "copies")).alias("wanted")))
    cut = stored(texts.join(wanted, "id").mapInArrow(partial(_cut_out, length), _CUT_SQL), "stretch-texts")
    crowded = stored(sizes.where(F.col("different") > MAX_STRETCHES).select("gram"), "crowded-anchors")
    many = not crowded.isEmpty()
    few = cut.join(crowded, "gram", "left_anti") if many else cut
    ranges = whole.union(few.repartition("gram").sortWithinPartitions("gram")
                         .mapInArrow(partial(_sorted_groups, length, keep_first), "id long, start long, starts int"))
    if many:
        # Too many to sort in one task: count every string by itself, which spreads over the cluster.
        strings = stored(cut.join(crowded, "gram", "left_semi").mapInArrow(partial(_single_strings, length),
                                                                           "id long, start long, string binary"), "strings")
        again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start")).alias("first")).where("n > 1")
        found = strings.join(again, "string")
        if keep_first:
            found = found.where("id != first.id or start != first.start")
        ranges = ranges.union(found.select("id", "start", F.lit(1).alias("starts")))
    return ranges


def without_ranges(text: bytes, ranges: list[dict], length: int = LENGTH, whole_characters: bool = False) -> tuple[int, int, bytes]:
    """(bytes removed, maximal runs removed, bytes left) once the strings that start in ``ranges`` are cut out.

    With ``whole_characters`` a UTF-8 character at the edge of a cut stays whole.
    """
    cuts: list[list[int]] = []
    for r in sorted(ranges, key=lambda r: r["start"]):
        first, last = r["start"], r["start"] + r["starts"] + length - 1
        if cuts and first <= cuts[-1][1]:
            cuts[-1][1] = max(cuts[-1][1], last)
        else:
            cuts.append([first, last])
    if whole_characters:
        inside = lambda at: at < len(text) and text[at] & 0xC0 == 0x80
        for cut in cuts:
            while inside(cut[0]):
                cut[0] += 1
            while inside(cut[1]):
                cut[1] -= 1
    ends = [0, *(last for _, last in cuts)]
    kept = b"".join(text[end:first] for end, (first, _) in zip(ends, cuts)) + text[ends[-1]:]
    return len(text) - len(kept), len(cuts), kept


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] = (), length: int = LENGTH,
                   keep_first: bool = False, whole_characters: bool = False) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) and the ``keep`` columns: each text without its repeated passages, as bytes.

    Every byte is removed that lies in a string of ``length`` bytes which also starts
    anywhere else in the corpus, the same text included; strings are judged on the
    texts as given.  With ``keep_first`` a string's first occurrence, by id and position, is no reason to
    remove its bytes, so that one copy of a passage stays.  With ``whole_characters`` a UTF-8 character that a
    cut would split stays.  NULL counts as an empty text, and shorter texts are left as they are.
    Ids are expected to be unique.
    """
    ranges = (repeated_ranges(docs, id_col, text_col, length, keep_first).groupBy("id")
              .agg(F.collect_list(F.struct("start", "starts")).alias("_ranges")))  # bounded by the text's length
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("_text"), *keep)
    rows = texts.join(ranges, "id", "left").select("id", "_text", "_ranges", *keep)
    fields = ["n_bytes", "n_removed", "n_spans"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = [t or b"" for t in part.column(1).to_pylist()]
                left = [without_ranges(t, r or [], length, whole_characters) for t, r in zip(texts, part.column(2).to_pylist())]
                numbers = (map(len, texts), (x[0] for x in left), (x[1] for x in left))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *[pa.array(list(n), pa.int64()) for n in numbers], pa.array([x[2] for x in left], pa.binary()),
                     *part.columns[3:]], names=["id", *fields, "kept", *keep])

    schema = rows.select("id").schema
    for field in fields:
        schema = schema.add(field, "long")
    schema = schema.add("kept", "binary")
    for field in rows.select(*keep).schema:
        schema = schema.add(field)
    return rows.mapInArrow(cut, schema)
