"""A class-based bigram language model with exchange-clustered word classes.

A word's probability is that of its class after the class before it, times that of
the word within its class.  Exchange clustering gives a class to every word that
occurs more than once.  The most frequent words start it: they move one by one while the
likelihood of their bigrams rises.  Then Spark jobs move all words, a half at a time, each to the class in
which its neighbours are likeliest, and recount the classes after each move.  Words seen once form a
class of their own, which shows how likely words never seen are.

Tasks know the most frequent words by number; the classes of all others are joined by the word.

Texts are split at ASCII white space with A-Z in lower case; each ends with one end
token, which is the empty word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.common import folded_words, stored

#: Words that are known by number in every task, by falling frequency.  This bounds what is broadcast, not which words are clustered.
LEXICON = 200_000
#: The words that start the clustering.
STARTERS = 500
CLASSES = 24
ROUNDS = 12
#: Recounts of all words' neighbours, each followed by a move of half of them.
MOVES = 4
#: Count added to every class transition, spread by how frequent the class is.
TRANSITION_PRIOR = 10.0
#: Taken from each rare word's count for words never seen.
DISCOUNT = 0.5
#: Added to counts in the unigram baseline.
BASE_PRIOR = 0.1
MAX_ENTRIES = 400_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(folded_words(text.as_py()))
            counts[b""] += 1
            if len(counts) > MAX_ENTRIES:
                yield flush()
                counts.clear()
    if counts:
        yield flush()


def _number_words(lexicon):
    """Each text as lexicon numbers (0: outside it) and the outside words, joined by blanks.

    An end token outside the lexicon, as there is without training rows, is written as a line feed, which no word holds.
    """
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w: i for i, w in enumerate(lexicon.value, 1)}.get
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                numbers, outside = [], []
                for text in part.column(2):
                    words = folded_words(text.as_py()) + [b""]
                    found = np.array(list(map(number, words, repeat(0))), np.int32)
                    numbers.append(found.tobytes())
                    outside.append(b" ".join([words[i] or b"\n" for i in np.flatnonzero(found == 0)]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(numbers, pa.binary()),
                                                  pa.array(outside, pa.binary())], names=["id", "training", "numbers", "outside"])
    return per_partition


def _numbers(column: pa.Array) -> np.ndarray:
    """The numbers of several texts in a row, each text standing between two end tokens."""
    numbers = np.frombuffer(b"".join(column.to_pylist()), np.int32)
    return np.concatenate((numbers[-1:], numbers))


def _pair_counts(make):
    """Count the codes that ``make(numbers)`` returns, a partition's counts at a time."""
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            codes, back = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
            return codes, np.bincount(back, np.concatenate([n for _, n in held])).astype(np.int64)

        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                held.append(np.unique(make(_numbers(batch.column(0).slice(k, 1000))), return_counts=True))
                size += len(held[-1][0])
                if size > 3_000_000:
                    held = [merged()]
                    size = len(held[0][0])
                    if size > 2_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(a) for a in held.pop()], names=["code", "n"])
                        size = 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in merged()], names=["code", "n"])
    return per_partition


def _codes(numbered: DataFrame, make) -> DataFrame:
    """(code, n): how often the training texts give each code, summed within each task."""
    return numbered.where("training").select("numbers").mapInArrow(_pair_counts(make), "code long, n long")


def _totals(codes: DataFrame, size: int) -> np.ndarray:
    """The summed count of each code below ``size``."""
    found = codes.groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[found["code"].to_numpy()] = found["n"].to_numpy()
    return out


def frequent_words(counts: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """Up to ``most`` words and their counts, by falling count; equal counts are all in or all out.

    The lowest count is read off the number of words per count, so no more
    than the wanted words reach the driver.  Words seen once stay out.
    """
    kinds = np.array([tuple(r) for r in counts.where("n > 1").groupBy("n").count().collect()], np.int64).reshape(-1, 2)
    kinds = kinds[np.argsort(-kinds[:, 0])]
    fits = kinds[np.cumsum(kinds[:, 1]) <= most, 0]
    if not len(fits):
        return [], np.zeros(0)
    table = counts.where(F.col("n") >= int(fits[-1])).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return table["word"].to_pylist(), table["n"].to_numpy().astype(np.float64)


def _n_log_n(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """Class of each word, given the matrix of bigram counts, words by falling frequency.

    Words start dealt out in turn.  Each round takes every word out of its class and puts
    it where the class bigram likelihood is highest, until no word moves.
    """
    size = len(bigrams)
    of = np.arange(size) % classes
    member = np.eye(classes)[of]
    between = member.T @ bigrams @ member
    for _ in range(rounds):
        moved = False
        for w in range(size):
            old = of[w]
            after, before, self_ = bigrams[w] @ member, bigrams[:, w] @ member, bigrams[w, w]
            after[old] -= self_
            before[old] -= self_
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= self_
            rows, columns = between.sum(axis=1), between.sum(axis=0)
            # Gain of class k: its row and column take up the word's neighbours.
            gain = (_n_log_n(between + after) - _n_log_n(between)).sum(axis=1)
            gain += (_n_log_n(between + before[:, None]) - _n_log_n(between)).sum(axis=0)
            own = np.diag(between)
            gain += _n_log_n(own + after + before + self_) - _n_log_n(own + after) - _n_log_n(own + before) + _n_log_n(own)
            gain -= _n_log_n(rows + after.sum() + self_) - _n_log_n(rows)
            gain -= _n_log_n(columns + before.sum() + self_) - _n_log_n(columns)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += self_
            member[w] = 0
            member[w, new] = 1
            of[w] = new
            moved |= new != old
        if not moved:
            break
    return of


class _Clustering(NamedTuple):
    """What the training texts give: all texts as numbers and the class of every training word."""
    numbered: DataFrame
    lexicon: list[bytes]
    #: Count and class of each lexicon word; number 0 stands for all other words.
    seen: np.ndarray
    class_of: np.ndarray
    #: (word, n, class) of the training words outside the lexicon.
    others: DataFrame
    total: int
    kinds: int


def _best_class(codes: DataFrame, key: str, between: np.ndarray) -> DataFrame:
    """(key, n, class): for each word the class in which its neighbours are likeliest, and how many it has.

    ``codes`` counts (key, place), the place being the neighbour's class, plus one more than ``CLASSES``
    if the neighbour stands before the word.  A word has few places, so a frequent word is no hot key.
    """
    smooth = between + 0.5
    fit = np.log(smooth / smooth.sum(axis=1, keepdims=True) / smooth.sum(axis=0, keepdims=True) * smooth.sum())
    weights = F.array(*[F.array(*map(F.lit, map(float, row))) for row in np.vstack((fit[:CLASSES].T, fit[:, :CLASSES]))])
    votes = codes.repartition(key).select(key, "n", F.get(weights, F.col("place").cast("int")).alias("fit"))
    sums = [F.sum(F.col("n") * F.col("fit")[k]).alias(f"c{k}") for k in range(CLASSES)]
    scores = F.array(*[f"c{k}" for k in range(CLASSES)])
    return (votes.groupBy(key).agg(F.sum("n").alias("n"), *sums)
            .select(key, "n", (F.array_position(scores, F.array_max(scores)) - 1).cast("int").alias("class")))


def cluster_words(rows: DataFrame) -> _Clustering:
    """Number the texts of (id, training, text) and give every word of the training texts a class."""
    spark = rows.sparkSession
    counts = stored(rows.where("training").select("text").mapInArrow(_count_words, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top, seen = frequent_words(counts, LEXICON)
    lexicon = spark.sparkContext.broadcast(top)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, training boolean, numbers binary, outside binary"
    numbered = stored(rows.mapInArrow(_number_words(lexicon), schema).withColumn("row", F.monotonically_increasing_id()), "numbered-texts")

    words = min(STARTERS, len(top))

    def starter_pairs(numbers: np.ndarray) -> np.ndarray:
        a, b = numbers[:-1].astype(np.int64), numbers[1:]
        both = (a > 0) & (a <= words) & (b > 0) & (b <= words)
        return (a[both] - 1) * words + b[both] - 1

    size = CLASSES + 1
    class_of = np.full(len(top) + 1, CLASSES)
    class_of[1:words + 1] = exchange(_totals(_codes(numbered, starter_pairs), words * words).reshape(words, words))

    def class_pairs(numbers: np.ndarray) -> np.ndarray:
        classes = class_of[numbers]
        return classes[:-1] * size + classes[1:]

    def neighbours(numbers: np.ndarray) -> np.ndarray:
        classes, a, b = class_of[numbers], numbers[:-1].astype(np.int64), numbers[1:].astype(np.int64)
        after, before = a * 2 * size + classes[1:], (b * 2 + 1) * size + classes[:-1]
        return np.concatenate((after[asked[a]], before[asked[b]]))

    for move in range(MOVES if top else 0):
        # Words without a class all get one; the others take turns, so that neighbours don't swap classes for ever.
        asked = (class_of == CLASSES) | (np.arange(len(class_of)) % 2 == move % 2)
        asked[0] = False
        between = _totals(_codes(numbered, class_pairs), size * size).reshape(size, size)
        codes = _codes(numbered, neighbours).select(F.floor(F.col("code") / (2 * size)).alias("number"), "n",
                                                    F.pmod("code", F.lit(2 * size)).alias("place"))
        found = _best_class(codes, "number", between).select("number", "class").toArrow()  # at most one row per lexicon word
        class_of[found["number"].to_numpy()] = found["class"].to_numpy()

    def outside_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                numbers = _numbers(part.column(0))
                held = b" ".join([o for o in part.column(1).to_pylist() if o]).split(b" ")
                at = np.flatnonzero(numbers[1:] == 0) + 1
                classes = np.append(class_of[numbers], class_of[numbers[1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held * 2, pa.binary()), pa.array(np.concatenate((classes[at + 1], size + classes[at - 1])), pa.int64()),
                     pa.array(np.ones(2 * len(at), np.int64))], names=["word", "place", "n"])

    between = _totals(_codes(numbered, class_pairs), size * size).reshape(size, size)
    codes = numbered.where("training and length(outside) > 0").select("numbers", "outside").mapInArrow(outside_words, "word binary, place long, n long")
    count = (F.col("n") / 2).cast("long")  # each occurrence has two neighbours
    others = stored(_best_class(codes, "word", between)
                    .select("word", count.alias("n"), F.when(count > 1, F.col("class")).otherwise(CLASSES).alias("class")), "other-words")
    return _Clustering(numbered, top, np.concatenate(([0], seen)), class_of, others, total, kinds)


def score_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, training, n_tokens, n_known, train_tokens, base_score, score) for every row.

    ``training`` is a SQL condition that marks the rows to learn from.  Scores are
    log10 probabilities of the whole text with its end token; all words never seen
    in training count as one word.  ``base_score`` is that of a unigram model with
    ``BASE_PRIOR`` added to each count.  NULL and empty texts hold the end token
    alone.  With no training rows every token is unknown.  Rows with a NULL or repeated id are scored each by itself.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.expr(training), F.lit(False)).alias("training"),
                       F.col(text_col).cast("binary").alias("text"))
    numbered, lexicon, seen, class_of, others, total, kinds = cluster_words(rows)
    size = CLASSES + 1
    mass = np.bincount(class_of[1:], seen[1:], minlength=size)
    once = 0
    for row in others.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        mass[row[0]] += row[1]
        once += row[2] if row[0] == CLASSES else 0
    mass[CLASSES] += 1
    emission = np.log10(np.maximum(seen, 1) / np.maximum(mass, 1)[class_of])
    base = np.log10((seen + BASE_PRIOR) / (total + BASE_PRIOR * (kinds + 1)))
    emission[0] = base[0] = 0

    def outside_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                found = [Counter(t.as_py().split(b" ")) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(c) for c in found]))),
                     pa.array([k for c in found for k in range(len(c))], pa.int32()),
                     pa.array([w for c in found for w in c], pa.binary()), pa.array([n for c in found for n in c.values()], pa.int64())],
                    names=["row", "place", "word", "times"])

    # Words outside the lexicon are looked up by a join on the word; each text and word is one row, numbered in order of appearance.
    n, kind = F.coalesce("n", F.lit(0)), F.coalesce("class", F.lit(CLASSES))
    within = F.when(kind < CLASSES, n).when(n > 0, n - DISCOUNT).otherwise(DISCOUNT * once + 1)
    share = within / F.get(F.array(*map(F.lit, map(float, np.maximum(mass, 1)))), kind)
    looked_up = (numbered.where(F.length("outside") > 0).select("row", "outside").mapInArrow(outside_counts, "row long, place int, word binary, times long")
                 .join(others, "word", "left")
                 .groupBy("row").agg(F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
                                     F.sum(F.col("times") * F.log10(share)).alias("more_emission"),
                                     F.sum(F.col("times") * F.log10((n + BASE_PRIOR) / (total + BASE_PRIOR * (kinds + 1)))).alias("more_base"),
                                     F.collect_list(F.when(kind < CLASSES, F.struct("place", "class"))).alias("classed")))

    id_type = numbered.schema["id"].dataType.simpleString()

    def inside_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(t.as_py(), np.int32) for t in batch.column(3)]
            orders = []
            for outside in batch.column(4).to_pylist():
                place: dict[bytes, int] = {}
                orders.append(np.array([place.setdefault(w, len(place)) for w in outside.split(b" ")] if outside else [], np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([class_of[t].astype(np.uint8).tobytes() for t in texts], pa.binary()), pa.array(orders, pa.binary()),
                 pa.array([int(np.count_nonzero(t)) for t in texts], pa.int64()), pa.array([float(emission[t].sum()) for t in texts], pa.float64()),
                 pa.array([float(base[t].sum()) for t in texts], pa.float64())],
                names=["row", "id", "training", "classes", "places", "n_known", "emission", "base_score"])

    inside = (numbered.select("row", "id", "training", "numbers", "outside")
              .mapInArrow(inside_scores, f"row long, id {id_type}, training boolean, classes binary, places binary, n_known long, "
                                         "emission double, base_score double"))

    def fill_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = []
            for known, places, others_ in zip(*batch.columns[:3]):
                found = np.frombuffer(known.as_py(), np.uint8)
                if others_.is_valid and len(others_):
                    of = np.full(len(found), CLASSES, np.uint8)
                    for c in others_.as_py():
                        of[c["place"]] = c["class"]
                    found = found.copy()
                    found[found == CLASSES] = of[np.frombuffer(places.as_py(), np.int32)]
                classes.append(found.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(classes, pa.binary()), *batch.columns[3:]],
                                             names=["classes", "id", "training", "n_known", "emission", "base_score"])

    added = lambda c, more: (F.col(c) + F.coalesce(more, F.lit(0))).alias(c)
    classed = stored(inside.join(looked_up, "row", "left")
                     .select("classes", "places", "classed", "id", "training", added("n_known", "more_known"), added("emission", "more_emission"),
                             added("base_score", "more_base"))
                     .mapInArrow(fill_in, f"classes binary, id {id_type}, training boolean, n_known long, emission double, base_score double"),
                     "classed-texts")

    # Every text ends with the end token, which thus also stands before it.
    def moves_in(classes: bytes) -> np.ndarray:
        found = np.frombuffer(classes, np.uint8).astype(np.int64)
        return np.concatenate((found[-1:], found[:-1])) * size + found

    def count_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counted += np.bincount(moves_in(text.as_py()), minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(counted)], names=["code", "n"])

    moves = _totals(classed.where("training").select("classes").mapInArrow(count_moves, "code long, n long"), size * size).reshape(size, size)
    prior = TRANSITION_PRIOR * mass / mass.sum()
    transition = np.log10(np.maximum(moves + prior, 1e-9) / (moves.sum(axis=1, keepdims=True) + TRANSITION_PRIOR)).ravel()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = [float(transition[moves_in(t.as_py())].sum()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:3], pa.array([len(t.as_py()) for t in batch.column(0)], pa.int64()), batch.column(3),
                                              batch.column(5), pa.array(np.array(moved, float) + batch.column(4).to_numpy())],
                                             names=["id", "training", "n_tokens", "n_known", "base_score", "score"])

    scored = classed.mapInArrow(score, f"id {id_type}, training boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("id", "training", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
