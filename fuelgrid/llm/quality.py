"""Text quality by regularised quadratic discriminant analysis.

A text is described by a few statistics of its characters, words and lines.
Each class is a normal distribution over them whose covariance is shrunk towards
the pooled one and a multiple of the identity; the score compares the two
log densities, each a Mahalanobis distance taken with a cached Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.llm.common import stored

#: Weight of the pooled covariance, and of the identity, in each class's covariance.
POOLED = 0.2
RIDGE = 0.02

_CODES = np.arange(256)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SPACE = np.isin(_CODES, (32, 9, 10, 11, 12, 13))
_COMMON = np.isin(_CODES, [ord(c) for c in ".,;:'\"-()"])
_OTHER = (_CODES < 128) & ~(_LOWER | _UPPER | _DIGIT | _SPACE | _COMMON)
CLASSES = np.array([_UPPER, _DIGIT, _COMMON, _OTHER, _SPACE]).T.astype(np.float64)


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a whole text; an empty one counts as a single blank."""
    text = text or b" "
    upper, digits, marks, others, blanks = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASSES
    words = text.lower().split()
    n = len(words) or 1
    lines = [line for line in text.split(b"\n") if line]
    solid = max(len(text) - blanks, 1.0)
    share = lambda count, whole: float(np.log(count / whole + 0.01))
    return [float(np.log1p(len(words))), float(np.log(solid / n)), share(upper, solid), share(digits, solid),
            share(marks, solid), share(others, solid), share(len(set(words)), n), share(sum(map(eq, words, words[1:])), n),
            share(len(set(lines)), len(lines) or 1), share(len(lines), n)]


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, stats) for every row."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([statistics(t.as_py()) for t in batch.column(1)],
                                                                        pa.list_(pa.float64()))], names=["id", "stats"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(per_batch, f"id {rows.schema['id'].dataType.simpleString()}, stats array<double>")


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class, the sums of products of (1, statistics): row counts, sums and squares in one matrix."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
        x = np.hstack((np.ones((len(x), 1)), x))
        labels = batch.column(0).to_numpy()
        for label in np.unique(labels):
            part = x[labels == label]
            sums[int(label)] = sums.get(int(label), 0) + part.T @ part
    for label, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, label, np.int32)), pa.array(np.arange(total.size, dtype=np.int32)),
                                          pa.array(total.ravel())], names=["label", "cell", "value"])


class Discriminant:
    """Two normal classes with shrunken covariances."""

    def __init__(self, moments: dict[int, np.ndarray]):
        """``moments[label]``: the summed products of (1, statistics) over the rows of that class."""
        counts = {label: m[0, 0] for label, m in moments.items()}
        self.only = None if len(moments) == 2 else next((float(label) for label in moments), 0.5)
        if self.only is not None:
            return
        means = {label: m[0, 1:] / m[0, 0] for label, m in moments.items()}
        spread = {label: m[1:, 1:] / m[0, 0] - np.outer(means[label], means[label]) for label, m in moments.items()}
        pooled = sum(counts[k] * spread[k] for k in spread) / sum(counts.values())
        self.parts = []
        for label in (0, 1):
            own = (1 - POOLED) * spread[label] + POOLED * pooled
            own = (1 - RIDGE) * own + RIDGE * max(np.trace(pooled) / len(pooled), 1e-6) * np.eye(len(own))
            root = np.linalg.cholesky(own)
            constant = np.log(counts[label] / sum(counts.values())) - np.log(np.diag(root)).sum()
            self.parts.append((means[label], np.linalg.inv(root).T, constant))

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        if self.only is not None:
            return np.full(len(stats), self.only)
        low, high = (c - (((stats - mean) @ factor) ** 2).sum(axis=1) / 2 for mean, factor, c in self.parts)
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """(id, score): the probability that a text is of class 1, for every row.

    ``labels`` holds the ids to learn from with 0 or 1 in ``label_col``; NULL labels
    are left out.  All labelled rows count, through sums that Spark adds up.  If only
    one class was seen, every score is that class; with no label, 0.5.
    """
    described = stored(describe(docs, id_col, text_col), "statistics")
    known = (described.join(labels.where(F.col(label_col).isin(0, 1))
                            .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")), "id")
             .select("label", "stats"))
    moments: dict[int, dict[int, float]] = {}
    for r in (known.mapInArrow(_moments, "label int, cell int, value double")
              .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect()):
        moments.setdefault(r.label, {})[r.cell] = r.value
    side = lambda cells: round(len(cells) ** 0.5)
    model = Discriminant({k: np.array([c[i] for i in range(len(c))]).reshape(side(c), -1) for k, c in moments.items()})

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                stats = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(stats))], names=["id", "score"])

    return described.mapInArrow(per_batch, f"id {described.schema['id'].dataType.simpleString()}, score double")
