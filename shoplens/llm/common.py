"""Helpers shared by the corpus operators: staging, Arrow batches, hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.config import scratch_folder

# Text is handed to numpy in slices of about this many bytes, so that a
# worker's memory does not depend on Spark's batch size or on long documents
# sharing a batch.
SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARK_BATCH_BYTES = "67108864b"


def prepare(spark: SparkSession) -> None:
    """Settings for tasks that work on long texts in Python.

    Arrow batches hold 8 MB unless the session names another size; Spark's own
    64 MB would be in memory several times over. Local Python workers import the
    library from where this process did; on a cluster it is installed on, or
    shipped to, the executors.
    """
    if spark.conf.get(BATCH_SETTING) == SPARK_BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, "8m")
    environment = spark.sparkContext.environment
    if spark.sparkContext.master.startswith("local") and "PYTHONPATH" not in environment:
        environment["PYTHONPATH"] = str(Path(__file__).resolve().parents[2])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result used more than once to the shared scratch folder and read it back."""
    spark = df.sparkSession
    prepare(spark)
    path = f"{scratch_folder(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that `column` holds about `limit` bytes in each.

    A single longer value gets a slice of its own; no value is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column as one array, and the offsets of its values.

    Null values are empty.
    """
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        width = np.int64
    else:
        width = np.int32
    if column.null_count:
        column = column.fill_null("" if "string" in str(column.type) else b"")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def texts(column: pa.Array) -> list[str]:
    return [x or "" for x in column.to_pylist()]


def with_results(df: DataFrame, text: str, results: T.StructType,
                 work: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, list]]],
                 ) -> DataFrame:
    """Add result columns computed from the column `text` in Arrow batches.

    `work` gets record batches whose column `__text` is the text and yields each
    slice with its result arrays. All other columns pass through; a result
    replaces an input column of the same name.
    """
    taken = {f.name.lower() for f in results.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    schema = T.StructType(kept + list(results.fields))
    names = [f.name for f in kept]
    # The text is sent once, also where it is among the columns that pass through.
    at = next((i for i, f in enumerate(kept) if f.name == text and isinstance(f.dataType, T.StringType)), None)

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)

        def named():
            for batch in batches:
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], batch.column(-1 if at is None else at)],
                                                 names=[*(f"c{i}" for i in range(len(names))), "__text"])

        for batch, arrays in work(named()):
            columns = [c if c.type == f.type else c.cast(f.type)
                       for c, f in zip(batch.columns[:-1] + arrays, out, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in out])

    source = df.select(*(F.col(f"`{n}`") for n in names),
                       *([F.col(f"`{text}`").cast("string").alias("__text")] if at is None else []))
    return source.mapInArrow(run, schema)


def behind_plain_names(df: DataFrame, *needed: str) -> DataFrame:
    """Rename all columns but the needed ones, so that none has the name of a result."""
    return df.toDF(*(c if c in needed else f"column_{i}" for i, c in enumerate(df.columns)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate arange(start, start + length) for every pair."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
