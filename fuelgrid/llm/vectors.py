"""Reading vector columns into numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that have components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, matrix) for each vector length that occurs."""
    lengths = vectors.value_lengths().to_numpy()
    for n in np.unique(lengths):
        rows = pa.array(np.flatnonzero(lengths == n))
        yield (ids.take(rows).to_numpy(), vectors.take(rows).flatten().to_numpy(zero_copy_only=False)
               .astype(np.float64).reshape(-1, n))
