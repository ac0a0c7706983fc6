"""Byte-pair encoding and decoding of a text column, merging many words at once with numpy.

The symbols of all new words of a batch lie in one flat array.  Each round looks up
every neighbouring pair by binary search over the sorted pair keys, finds the
lowest rank in each word and merges it there; rounds go on until no word has a
known pair left.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Encoded words that a worker remembers before it starts afresh.
MAX_REMEMBERED = 400_000
#: Text handled at once, so that the memory of a task does not follow the batch size.
SLICE_BYTES = 1 << 21
NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with the vocabulary, merges and text rules of one tokenizer file.

    Files whose pre-tokenizer drops white space are supported, so that a text can be
    encoded piece by piece between ASCII white space.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model, self.library = rules["model"], Tokenizer.from_str(definition)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.final = np.array([vocab[c + suffix] for c in characters], np.int64)
        self.byte_of = {c: b for b, c in enumerate(characters)}
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [b""] * (max([self.size - 1, *self.special.values()]) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token.encode()
        self.plain_words = self._plain_words(rules)
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _plain_words(rules: dict):
        """The file's own word pattern, for use on plain Latin pieces; None if its rules differ from lower-casing and splitting."""
        steps = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if steps == ["NFC", "Replace", "Lowercase"] and split.get("type") == "Split" and split["invert"]:
            return regex.compile(split["pattern"]["Regex"]).findall
        return None

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids of each word."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[raw]
        symbols[np.cumsum(length) - 1] = self.final[raw[np.cumsum(length) - 1]]
        word = np.repeat(np.arange(len(words)), length)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            begins = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            pair = (self.keys[at] == key) & (word[1:] == word[:-1])
            rank = np.append(np.where(pair, self.ranks[at], NO_RANK), NO_RANK)
            lowest = np.minimum.reduceat(rank, begins)
            per_symbol = np.repeat(lowest, np.diff(np.append(begins, len(symbols))))
            finished = per_symbol == NO_RANK
            hit = (rank == per_symbol) & ~finished
            # In a run of equal symbols every second pair merges, from the left.
            index = np.arange(len(hit))
            run = index - np.maximum.accumulate(np.where(hit & ~np.concatenate(([False], hit[:-1])), index, 0))
            hit &= run % 2 == 0
            where = np.flatnonzero(hit)
            symbols[where] = self.merged[at[where]]
            keep = ~finished
            keep[where + 1] = False
            done.append((word[finished], symbols[finished]))
            symbols, word = symbols[keep], word[keep]
        owner = np.concatenate([w for w, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([s for _, s in done])[order], np.bincount(owner, minlength=len(words))

    def words_of(self, piece: bytes) -> list[bytes | int]:
        """The words that the file's text rules make of a piece without ASCII white space; special tokens as ids."""
        text = piece.decode()
        # Precomposed Latin letters need no normal form, and every library agrees on their case and class.
        if self.plain_words and text.isprintable() and max(text) < "\u0250" and not (self.special and self.special_split.search(text)):
            return [w.encode() for w in self.plain_words(text.lower())]
        words: list[bytes | int] = []
        for part in self.special_split.split(text) if self.special else [text]:
            if part in self.special:
                words.append(self.special[part])
            elif part:
                normal = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                words += [bytes(map(self.byte_of.__getitem__, w))
                          for w, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return words

    def learn(self, pieces: Iterable[bytes]) -> None:
        """Encode pieces not seen before, all in one run of merge rounds."""
        new = [p for p in pieces if p not in self.known]
        parts = [[p.lower()] if p.isalpha() and p.isascii() else self.words_of(p) for p in new]
        plain = [w for part in parts for w in part if isinstance(w, bytes)]
        if plain:
            ids, counts = self.merge(plain)
            data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
        at = begin = 0
        for piece, part in zip(new, parts):
            coded = []
            for w in part:
                if isinstance(w, int):
                    coded.append(w.to_bytes(4, "little"))
                else:
                    coded.append(data[begin:ends[at]])
                    begin, at = ends[at], at + 1
            self.known[piece] = b"".join(coded)

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; NULL counts as empty."""
        begin = 0
        while begin < len(texts):
            end, size = begin, 0
            while end < len(texts) and (size < SLICE_BYTES or end == begin):
                size, end = size + len(texts[end] or b""), end + 1
            split = [(t or b"").split() for t in texts[begin:end]]
            if len(self.known) > MAX_REMEMBERED:
                self.known.clear()
            self.learn(set().union(*split))
            for pieces in split:
                yield b"".join(map(self.known.__getitem__, pieces))
            begin = end

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of ids: without a decoder in the file, its tokens joined by blanks."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """One encoder per worker process and file, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def _map_text(docs: DataFrame, id_col: str, value_col: str, path: str, field: str, work) -> DataFrame:
    """Run ``work(encoder, values)`` over a binary column; the file is read here and sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                out = list(work(coder, part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(out, pa.binary())], names=["id", field])

    rows = docs.select(F.col(id_col).alias("id"), F.col(value_col).cast("binary").alias("value"))
    return rows.mapInArrow(per_batch, f"id {rows.schema['id'].dataType.simpleString()}, {field} binary")


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): each whole text's token ids as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids.  Repeated rows are encoded each; other
    columns are ignored.
    """
    return _map_text(docs, id_col, text_col, path, "ids", lambda coder, texts: coder.encode(texts))


def decode_ids(encoded: DataFrame, path: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """(id, text): the text that the ids stand for, in UTF-8; NULL counts as no ids."""
    decoded = _map_text(encoded, id_col, ids_col, path, "text",
                        lambda coder, values: (coder.decode(v or b"") for v in values))
    return decoded.withColumn("text", F.decode("text", "UTF-8"))


def encode_and_decode(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, text): the ids of each text and the text decoded from them, in one pass."""
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                ids = list(coder.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()),
                                                  pa.array(map(coder.decode, ids), pa.binary())], names=["id", "ids", "text"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("value"))
    return rows.mapInArrow(per_batch, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, text binary")
