"""Sums of long count vectors over a whole corpus.

Models here count hashed features, so a model has a fixed width however large
the corpus is. Each task adds up its own documents and sends one vector per
name; the vectors are cut into pieces that are summed on many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE = 1 << 12


def summed_vectors(df: DataFrame, width: int,
                   count: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Sum the vectors that `count` makes of each partition, by name.

    Returns one vector of `width` numbers per name to the caller, so names must be few.
    """
    schema = "name string, piece int, counts binary"

    def rows(sums: dict[tuple[str, int], np.ndarray]):
        keys = sorted(sums)
        if keys:
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys]), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([sums[k].astype(np.int64).tobytes() for k in keys], pa.binary())],
                names=["name", "piece", "counts"])

    def each(batches):
        totals = count(batches)
        yield from rows({(name, i // PIECE): v[i: i + PIECE]
                         for name, v in totals.items() for i in range(0, width, PIECE)
                         if v[i: i + PIECE].any()})

    def add(batches):
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, piece, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = np.frombuffer(counts, np.int64)
                key = (name, piece)
                sums[key] = sums[key] + values if key in sums else values
        yield from rows(sums)

    out: dict[str, np.ndarray] = {}
    for row in df.mapInArrow(each, schema).repartition("name", "piece").mapInArrow(add, schema).toLocalIterator():
        vector = out.setdefault(row["name"], np.zeros(width, np.int64))
        values = np.frombuffer(row["counts"], np.int64)
        vector[row["piece"] * PIECE: row["piece"] * PIECE + len(values)] = values
    return out
