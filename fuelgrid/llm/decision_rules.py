"""Quality rules that people can read, learned from labelled documents.

A decision list is learned by sequential covering: a rule grows by the threshold condition that
best separates bad documents from good ones until it covers no good one, then loses its
last conditions again as long as that helps on documents kept aside.  The documents that it covers are
taken out and the next rule is learned from the rest.  The list becomes one ordered
conditional expression over document statistics, which Spark evaluates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.common import stored

#: Labelled documents that the rules are learned from, at most: a random choice by the hash of the id.
MAX_LABELLED = 50_000
MAX_RULES = 16
MAX_CONDITIONS = 4
#: Thresholds tried for each measure.
CUTS = 64
#: A rule stays only if this share of what it covers among the documents kept aside is bad.
PRECISION = 0.8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct", "n_capitals", "n_digits", "n_marks", "n_lines"]
_SPACES = b" \t\n\r\x0b\x0c"


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a run of ``window`` words which occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    numbers = np.array([seen.setdefault(w, len(seen)) for w in words])
    if len(seen) == len(words):
        return 0
    # Equal runs get equal numbers, one word longer at each step.
    runs = numbers
    for k in range(1, window):
        _, runs = np.unique(runs[:len(words) - k] * len(seen) + numbers[k:], return_inverse=True)
    again = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[window:window + n] -= again
    return int((np.cumsum(edges[:-1]) > 0).sum())


def count_statistics(text: bytes) -> list[int]:
    """``COUNTS`` of a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    without = lambda some: len(text) - len(text.translate(None, some))
    characters = len(text) - without(bytes(range(128, 192)))
    return [len(words), characters - without(_SPACES), without(b"#*$%&|<>"), len(lines) - len(set(lines)), repeated_words(words),
            len(set(words)), without(bytes(range(65, 91))), without(b"0123456789"), without(b"!?"), len(lines)]


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, one column for each of ``COUNTS``) of every row; a NULL text is an empty one."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([count_statistics(t.as_py() or b"") for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], names=["id", *COUNTS])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(per_batch, f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS))


def measures() -> dict[str, Column]:
    """What conditions may compare, from the counts; shares are of words if not said otherwise."""
    of = lambda count, whole: F.col(count) / F.greatest(F.col(whole), F.lit(1))
    return {"words": F.col("n_words").cast("double"), "letters per word": of("word_chars", "n_words"),
            "symbols": of("n_symbols", "n_words"), "repeated lines of all": of("n_dup_lines", "n_lines"),
            "repeated words": of("n_repeat_words", "n_words"), "distinct words": of("n_distinct", "n_words"),
            "capitals of all characters": of("n_capitals", "word_chars"), "digits of all characters": of("n_digits", "word_chars"),
            "exclamations": of("n_marks", "n_words"), "lines": of("n_lines", "n_words")}


class Condition(NamedTuple):
    """``measure`` is at most ``limit``, or above it."""

    measure: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:g}"

    def column(self) -> Column:
        value = measures()[self.measure]
        return value > self.limit if self.above else value <= self.limit


def _candidates(x: np.ndarray, names: list[str]) -> tuple[list[Condition], np.ndarray]:
    """All threshold conditions, and which rows meet each of them."""
    conditions, met = [], []
    for k, name in enumerate(names):
        cuts = np.unique([float(f"{v:.3g}") for v in np.quantile(x[:, k], np.linspace(0, 1, CUTS))])
        for limit in cuts.tolist():
            for above in (False, True):
                conditions.append(Condition(name, above, limit))
                met.append((x[:, k] > limit) == above)
    return conditions, np.array(met)


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str]) -> list[list[Condition]]:
    """An ordered list of rules, each a conjunction that marks bad rows; every third row is kept aside to prune them.

    ``x`` holds one column for each name.  Without rows of both kinds there are no rules.
    """
    rules: list[list[Condition]] = []
    if not len(x) or bad.all() or not bad.any():
        return rules
    conditions, met = _candidates(x, names)
    aside = np.arange(len(x)) % 3 == 2
    left = np.ones(len(x), bool)
    while len(rules) < MAX_RULES:
        covered, chosen = left & ~aside, []
        while len(chosen) < MAX_CONDITIONS and (covered & bad).any() and (covered & ~bad).any():
            p, n = met[:, covered & bad].sum(axis=1), met[:, covered & ~bad].sum(axis=1)
            now = np.log2((covered & bad).sum() / covered.sum())
            gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - now)
            best = int(gain.argmax())
            if gain[best] <= 0:
                break
            chosen.append(best)
            covered = covered & met[best]

        def worth(size: int) -> float:
            """How purely bad the rows kept aside are that the first ``size`` conditions cover."""
            some = left & aside & met[chosen[:size]].all(axis=0)
            return ((some & bad).sum() + 1) / (some.sum() + 2)

        if not chosen:
            break
        size = max(range(1, len(chosen) + 1), key=worth)
        rule = met[chosen[:size]].all(axis=0)
        seen = left & aside & rule
        if worth(size) < PRECISION or (seen & bad).sum() < PRECISION * seen.sum():
            break
        rules.append([conditions[k] for k in chosen[:size]])
        left &= ~rule
    return rules


def first_rule(rules: list[list[Condition]]) -> Column:
    """The number of the first rule, from 1, that a document meets; NULL if it meets none."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column()
        found = F.when(meets, F.lit(number)).otherwise(found)
    return found


def fit_rules(described: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> list[list[Condition]]:
    """Rules for documents labelled 0, from at most ``MAX_LABELLED`` labelled rows of ``describe``; other labels than 0 and 1 are ignored."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), (F.col(label_col) == 0).alias("bad"))
    columns = measures()
    sample = (described.join(known, "id").orderBy(F.xxhash64("id"), "id", *COUNTS, "bad").limit(MAX_LABELLED)
              .select("bad", F.array(*columns.values()).alias("x")).toArrow())
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(columns))
    return learn_rules(x, sample["bad"].to_numpy(), list(columns))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """(id, ``COUNTS``, base_failed, rule, kept) for every row of ``docs``.

    ``base_failed``: under 10 words, or over a fifth of the words lies in repeated runs of five words.
    ``rule`` is the number of the first learned rule that drops the document (NULL: none), and ``kept`` says
    that neither does.  Without labels of both kinds no rule is learned.  Repeated ids
    are judged row by row; other columns are not read.
    """
    described = stored(describe(docs, id_col, text_col), "document-counts")
    rules = fit_rules(described, labels, id_col, label_col)
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return (described.withColumn("base_failed", failed).withColumn("rule", first_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
