"""Token-id files, compressed with a static range asymmetric numeral system.

A file folder is a Parquet table of segments in ascending document order.  A
segment's payload holds its documents' ids and lengths, one frequency table
shared by all its blocks, and the blocks.  Blocks are coded independently, each in
interleaved lanes.  For every block the payload keeps a checkpoint, that is
its lanes' states and its place in the stream, and a checksum of its ids, so a reader
can decode all blocks side by side or just one.

Payload: ``RANS``, then arrays, each preceded by its length in bytes (unsigned
64-bit): document ids, document lengths, symbols, frequencies, lane states, stream
offsets per block, checksums per block, stream.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelgrid.operators.broadcast import checked_broadcast

#: Frequencies add up to 2 ** PRECISION.
PRECISION = 18
LANES = 32
LANE_IDS = 1024
BLOCK_IDS = LANES * LANE_IDS
SEGMENT_IDS = 4_000_000
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
MAX_REMEMBERED = 1_000_000
END_ID = 0

FORMAT = "first_id long, documents long, ids long, payload binary"


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that occur and their frequencies, each at least 1, scaled to the fixed sum."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    scaled = 1 + counts * ((1 << PRECISION) - len(symbols)) // counts.sum()
    scaled[counts.argmax()] += (1 << PRECISION) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_segment(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment's payload."""
    symbols, freq = frequencies(ids)
    place = np.zeros(int(symbols[-1]) + 1, np.int64)
    place[symbols] = np.arange(len(symbols))
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.full(blocks * BLOCK_IDS, place[symbols[freq.argmax()]])
    padded[:len(ids)] = place[ids]
    # Step t codes one id in every lane of every block.
    steps = np.ascontiguousarray(padded.reshape(blocks, LANE_IDS, LANES).transpose(1, 0, 2).reshape(LANE_IDS, -1))
    freq64 = freq.astype(np.uint64)
    begin = np.cumsum(freq64) - freq64
    state = np.full(blocks * LANES, LOWEST)
    shift, limit = np.uint64(PRECISION), np.uint64(63 - PRECISION)
    out_lane, out_word = [], []
    for step in steps[::-1]:
        f = freq64[step]
        full = np.flatnonzero(state >= (f << limit))
        out_lane.append(full)
        out_word.append(state[full].astype(np.uint32))
        state[full] >>= WORD
        whole = state // f
        state = (whole << shift) + (state - whole * f) + begin[step]
    lane, words = np.concatenate(out_lane[::-1]), np.concatenate(out_word[::-1])
    block = (lane // LANES).astype(np.int32)
    stream = words[np.argsort(block, kind="stable")]
    offsets = np.cumsum(np.bincount(block, minlength=blocks)) - np.bincount(block, minlength=blocks)
    raw = ids.astype("<u4")
    sums = np.array([zlib.crc32(raw[k:k + BLOCK_IDS]) for k in range(0, len(ids), BLOCK_IDS)], np.uint32)
    parts = [zlib.compress(a.tobytes(), 1) for a in (np.diff(doc_ids, prepend=0), lengths.astype(np.int64), np.diff(symbols, prepend=0).astype(np.uint32), freq)]
    parts += [a.tobytes() for a in (state, offsets.astype(np.int64), sums, stream)]
    return b"RANS" + b"".join(struct.pack("<Q", len(p)) + p for p in parts)


def decode_segment(payload: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, lengths, token ids) of a payload; raises ValueError if a checksum differs."""
    if payload[:4] != b"RANS":
        raise ValueError("not a token segment")
    parts, at = [], 4
    while at < len(payload):
        size, = struct.unpack_from("<Q", payload, at)
        parts.append(payload[at + 8:at + 8 + size])
        at += 8 + size
    doc_ids = np.cumsum(np.frombuffer(zlib.decompress(parts[0]), np.int64))
    lengths = np.frombuffer(zlib.decompress(parts[1]), np.int64)
    symbols = np.cumsum(np.frombuffer(zlib.decompress(parts[2]), np.uint32), dtype=np.uint32)
    freq = np.frombuffer(zlib.decompress(parts[3]), np.uint32).astype(np.uint64)
    state, offset = np.frombuffer(parts[4], np.uint64).copy(), np.frombuffer(parts[5], np.int64).copy()
    sums, stream = np.frombuffer(parts[6], np.uint32), np.append(np.frombuffer(parts[7], np.uint32), 0).astype(np.uint64)
    blocks = len(offset)
    begin = np.cumsum(freq) - freq
    owner = np.repeat(np.arange(len(symbols), dtype=np.int32), freq.astype(np.int64))
    shift, mask = np.uint64(PRECISION), np.uint64((1 << PRECISION) - 1)
    out = np.empty((LANE_IDS, blocks * LANES), np.int32)
    for step in out:
        slot = state & mask
        np.take(owner, slot.astype(np.int64), out=step)
        state = freq[step] * (state >> shift) + slot - begin[step]
        low = np.flatnonzero(state < LOWEST)
        block = low // LANES
        need = np.bincount(block, minlength=blocks)
        before = np.cumsum(need) - need
        state[low] = (state[low] << WORD) | stream.take(offset[block] + np.arange(len(low)) - before[block], mode="clip")
        offset += need
    ids = symbols[out.reshape(LANE_IDS, blocks, LANES).transpose(1, 0, 2).reshape(-1)[:int(lengths.sum())]]
    raw = ids.astype("<u4")
    if any(zlib.crc32(raw[k * BLOCK_IDS:(k + 1) * BLOCK_IDS]) != s for k, s in enumerate(sums)):
        raise ValueError("token block does not match its checksum")
    return doc_ids, lengths, ids


class WordTokenizer:
    """A byte-level library tokenizer that remembers the ids of the words it never joins.

    Words not met before go to the library as the lines of one text, which costs
    far less than a text each.  Texts with special tokens, rare digits, or
    characters beyond the Latin blocks go to it whole.
    """

    letter = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
    #: How byte-level rules split a text of Latin letters into words.
    blank = "\t-\r \u0085\u00a0"
    words = re.compile(rf" ?[{letter}]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^{blank}{letter}0-9]+"
                       rf"|[{blank}]+(?![^{blank}])|[{blank}]+").findall
    unusual = re.compile("[^\0-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f]").search

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's cores belong to Spark
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.line_feed = self.library.encode("\n", add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        blanks = [w for w in new if w.isspace()]
        self.known.update(zip(blanks, self._ids(blanks)))
        lines = [w for w in new if w not in self.known] if blanks else new
        if lines:
            ids = np.frombuffer(self._ids(["\n" + "\n".join(lines)])[0], "<u4")
            cuts = np.flatnonzero(ids == self.line_feed) * 4
            if len(cuts) != len(lines):
                raise ValueError("this tokenizer does not keep line feeds apart")
            data, ends = ids.tobytes(), np.append(cuts[1:], len(ids) * 4).tolist()
            self.known.update((w, data[a:b]) for w, a, b in zip(lines, (cuts + 4).tolist(), ends))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; NULL counts as empty."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        whole = [i for i, text in enumerate(texts) if text and ("<|" in text or not text.isascii() and self.unusual(text))]
        apart = set(whole)
        split = [self.words(text) if text and i not in apart else [] for i, text in enumerate(texts)]
        self._learn([w for w in set().union(*split) if w not in self.known])
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids
        return out


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_of(definition: str) -> WordTokenizer:
    """The worker process's tokenizer of a file, kept between tasks with the words it met."""
    if definition not in _tokenizers:
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenize every whole text and write the ids, each document closed by id 0, in ascending id order.

    NULL and empty texts hold the end id alone.  Rows are range-partitioned by
    id before they are tokenized, so only text travels, once; every task
    writes its own segments.  An empty table gives an empty folder.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer_of(shared.value)
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids, coded, size = [], [], 0

        def segment() -> pa.RecordBatch:
            lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
            ids = np.frombuffer(b"".join(coded), "<u4")
            payload = encode_segment(np.array(doc_ids, np.int64), lengths, ids)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in (
                (doc_ids[0], pa.int64()), (len(doc_ids), pa.int64()), (len(ids), pa.int64()), (payload, pa.binary()))],
                names=["first_id", "documents", "ids", "payload"])

        for batch in batches:
            for k in range(0, batch.num_rows, 250):
                part = batch.slice(k, 250)
                for doc_id, ids in zip(part.column(0).to_pylist(), coder.encode(part.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    coded.append(ids + end)
                    size += len(coded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, coded, size = [], [], 0
        if doc_ids:
            yield segment()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, FORMAT)
     .write.option("compression", "none").parquet(path))


def read_token_files(spark, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's token ids, and the number of ids in all documents before it."""
    segments = spark.read.schema(FORMAT).parquet(path)
    # One row per segment of some million ids.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("first_id", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, lengths, ids = decode_segment(payload.as_py())
                ends = np.cumsum(lengths)
                raw = pa.py_buffer(ids.astype("<u4"))
                for k in range(0, len(doc_ids), 2000):
                    cut = np.concatenate(([ends[k] - lengths[k]], ends[k:k + 2000]))
                    data = raw.slice(int(cut[0]) * 4, int(cut[-1] - cut[0]) * 4)
                    values = pa.Array.from_buffers(pa.binary(), len(cut) - 1, [None, pa.py_buffer(((cut - cut[0]) * 4).astype(np.int32)), data])
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids[k:k + 2000]), pa.array(start + cut[:-1]), values],
                                                     names=["doc_id", "start", "ids"])

    return (segments.join(checked_broadcast(starts), "first_id").select("start", "payload")
            .mapInArrow(read, "doc_id long, start long, ids binary"))
