"""Language identification: known words first, then ever shorter character n-grams.

A text's words are scored by their log frequency in each language.  The most frequent
words are known in every task; the counts of other words are joined.  A word that was never
seen is scored by its longest character n-grams that are known, which are joined too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fuelgrid.llm.class_lm import frequent_words
from fuelgrid.llm.common import stored
from fuelgrid.operators.broadcast import checked_broadcast

#: How many of the most frequent words every task knows.
MODEL_WORDS = 200_000
LONGEST_GRAM = 4
#: Scores of n-grams, one for each language, up to which the table is sent to every task; a larger one is shuffled.
MAX_BROADCAST_GRAMS = 2_000_000
#: Counters are handed on at this size.
MAX_ENTRIES = 300_000
UNDETERMINED = "und"
#: Runs of letters; the narrower pattern is faster and serves texts within the Latin blocks.
WORD = regex.compile(r"\p{L}+")
LATIN_WORD = re.compile("[A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
BEYOND_LATIN = re.compile("[^\0-\u024f]")


def letters(text: str | None) -> list[str]:
    """The text's words in lower case: its runs of letters."""
    text = text.lower() if text else ""
    return (WORD if BEYOND_LATIN.search(text) else LATIN_WORD).findall(text)


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word between blanks; a shorter word has none."""
    padded = f" {word} " if length > 1 else word
    return [padded[i:i + length] for i in range(len(padded) - length + 1)]


def _flush(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, counter in counts.items():
        if counter:
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counter)), pa.array(list(counter)),
                                              pa.array(list(counter.values()), pa.int64())], names=["lang", "term", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.setdefault(lang, Counter()).update(letters(text.as_py()))
            if len(counts[lang]) > MAX_ENTRIES:
                yield from _flush({lang: counts.pop(lang)})
    yield from _flush(counts)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    for batch in batches:
        for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            counter = counts.setdefault(lang, Counter())
            for length in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, length):
                    counter[gram] += n
            if len(counter) > MAX_ENTRIES:
                yield from _flush({lang: counts.pop(lang)})
    yield from _flush(counts)


def _per_language(languages: list[str], counts: Column) -> list[Column]:
    """For each language, how much more often a term with these counts occurs there than one that the language lacks, as a logarithm.

    Where a language lacks a term, it counts half an occurrence.
    """
    return [F.log(2 * F.coalesce(F.try_element_at(counts, F.lit(lang)), F.lit(0.5))) for lang in languages]


def _by_term(counts: DataFrame) -> DataFrame:
    """(term, counts): each term's counts by language in one row."""
    return counts.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts"))


def _unseen_words(words: DataFrame, counted: DataFrame, languages: list[str], absent: np.ndarray) -> DataFrame:
    """(term, scores): for each word, the mean log frequencies of its n-grams of the greatest length that has any known.

    Words without any known n-gram are left out.  ``absent`` holds, by length and language, the log frequency of an n-gram that the language lacks.
    """
    def pieces(length: int) -> Column:
        word = F.concat(F.lit(" "), "term", F.lit(" ")) if length > 1 else F.col("term")
        starts = F.sequence(F.lit(1), F.greatest(F.length(word) - length + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.struct(F.lit(length).alias("length"), F.substr(word, i, F.lit(length)).alias("gram")))

    # Dealt by word first: with a small n-gram table in every task, all n-grams of a word are then summed where they are.
    grams_ = words.repartition("term").select("term", F.inline(F.concat(*map(pieces, range(1, LONGEST_GRAM + 1))))).where(F.length("gram") == F.col("length"))
    table = stored(_by_term(counted).select(F.col("term").alias("gram"), F.array(*_per_language(languages, F.col("counts"))).alias("more")), "gram-scores")
    known = grams_.join(checked_broadcast(table, MAX_BROADCAST_GRAMS // len(languages)), "gram")
    means = known.groupBy("term", "length").agg(F.array(*[F.avg(F.col("more")[k]) for k in range(len(languages))]).alias("mean"))
    longest = means.groupBy("term").agg(F.max(F.struct("length", "mean")).alias("m"))
    rest = F.get(F.array(*[F.array(*map(F.lit, map(float, row))) for row in absent]), F.col("m.length"))
    return longest.select("term", F.zip_with("m.mean", rest, lambda x, y: x + y).alias("scores"))


def _score_words(known: Broadcast, keep: int):
    """Adds to each row the summed scores of its known words and the other words, joined by blanks; NULL sums for a text without words."""
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, scores = known.value
        for batch in batches:
            totals, outside = [], []
            for text in batch.column(keep):
                words = letters(text.as_py())
                found = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                totals.append(scores[found].sum(axis=0) if words else None)  # the last row is that of all other words, zero
                outside.append(" ".join([words[i] for i in np.flatnonzero(found < 0)]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:keep], pa.array(totals, pa.list_(pa.float64())), pa.array(outside, pa.string())],
                                             names=[*batch.schema.names[:keep], "_total", "_outside"])
    return per_partition


def identify(docs: DataFrame, training: DataFrame, keep: list[str], text_col: str = "text", lang_col: str = "lang",
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The ``keep`` columns of ``docs`` with each whole text's language and its posterior probability.

    Learns from ``training``'s texts and non-NULL languages, predicts from ``docs``'
    text alone.  Texts that are NULL or hold no letter, and all texts if nothing
    was learned, get ``und`` with score 0.  Ties go to the first language in name order.

    Every word and n-gram of the training texts counts.  Tasks know the ``MODEL_WORDS`` most
    frequent words; which ones these are changes the speed, not the result, since all others are joined.
    """
    rows = training.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    schema = "lang string, term string, n long"
    words = stored(rows.mapInArrow(_count_words, schema).groupBy("lang", "term").agg(F.sum("n").alias("n")), "language-words")
    counted = stored(words.mapInArrow(_count_grams, schema).groupBy("lang", "term").agg(F.sum("n").alias("n")), "language-grams")
    sizes = {(r.lang, 0): r.n for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(lang for lang, _ in sizes)
    if not languages:
        return docs.select(*keep, F.lit(UNDETERMINED).alias(names[0]), F.lit(0.0).alias(names[1]))
    sizes |= {(r.lang, r.length): r.n for r in counted.groupBy("lang", F.length("term").alias("length")).agg(F.sum("n").alias("n")).collect()}
    absent = np.array([[math.log(0.5 / (sizes.get((lang, k), 0) + 1)) for lang in languages] for k in range(LONGEST_GRAM + 1)])

    often, _ = frequent_words(words.groupBy(F.col("term").alias("word")).agg(F.sum("n").alias("n")), MODEL_WORDS)
    chosen = docs.sparkSession.createDataFrame([(w,) for w in often], "term string")
    model = _by_term(words.join(F.broadcast(chosen), "term")).select("term", F.array(*_per_language(languages, F.col("counts"))).alias("more")).collect()
    scores = np.zeros((len(model) + 1, len(languages)))
    if model:
        scores[:-1] = np.array([r.more for r in model]) + absent[0]
    known = docs.sparkSession.sparkContext.broadcast(({r.term: i for i, r in enumerate(model)}, scores))

    texts = docs.select(*keep, F.monotonically_increasing_id().alias("_row"), F.col(text_col).alias("_text"))
    scored = stored(texts.mapInArrow(_score_words(known, len(keep) + 1), texts.drop("_text").schema.add("_total", ArrayType(DoubleType())).add("_outside", "string")),
                    "language-scores")
    outside = scored.where("_outside != ''").select("_row", F.explode(F.split("_outside", " ")).alias("term"))
    asked = outside.select("term").distinct().join(_by_term(words), "term", "left")
    asked = stored(asked.select("term", "counts"), "asked-words")
    seen = F.array(*[c + float(a) for c, a in zip(_per_language(languages, F.col("counts")), absent[0])])
    found = (asked.where("counts is not null").select("term", seen.alias("scores"))
             .union(_unseen_words(asked.where("counts is null"), counted, languages, absent)))
    added = outside.join(found, "term").groupBy("_row").agg(F.array(*[F.sum(F.col("scores")[k]) for k in range(len(languages))]).alias("_added"))
    total = F.when(F.col("_added").isNull(), F.col("_total")).otherwise(F.zip_with("_total", "_added", lambda x, y: x + y))
    best = F.array_max("_total")
    place = F.array_position("_total", best).cast("int")
    odds = F.aggregate("_total", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("_total")))
    return scored.join(added, "_row", "left").withColumn("_total", total).select(
        *keep, F.when(F.col("_total").isNull(), UNDETERMINED).otherwise(F.element_at(F.array(*map(F.lit, languages)), place)).alias(names[0]),
        F.when(F.col("_total").isNull(), 0.0).otherwise(1 / odds).alias(names[1]))
