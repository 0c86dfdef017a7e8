"""Token ids of documents in ORC files, ordered by document id.

ORC fits token ids: its stripes hold integers run-length and bit-packed, its
row indexes and Bloom filters on `doc_id` let a reader skip stripes, and
stripes are read in parallel. Documents are dealt into ascending ranges of
`doc_id` before they are encoded, so one range is one file and only text, never
the ids, is shuffled.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm import bpe

END_OF_DOCUMENT = 1
FALSE_POSITIVES = 0.01


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_DOCUMENT,
                      files: int | None = None) -> None:
    """Encode every whole text, append `end_id` and write (doc_id, place, n_tokens, ids) to a new folder.

    `place` ascends in the order of the files and of the rows in them. A null or
    empty text gives a document of the end id alone. Rows with a null `doc_id` come
    first; rows that share a `doc_id` are ordered by their texts, and repeated rows
    are all written. Other columns are left out.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (docs.select("doc_id", "text")
              .repartitionByRange(files, F.col("doc_id").asc_nulls_first())
              .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text"))
    encoded = bpe.encode(placed, tokenizer)
    (encoded.select("doc_id", F.monotonically_increasing_id().alias("place"), (F.size("ids") + 1).alias("n_tokens"),
                    F.concat("ids", F.array(F.lit(end_id))).alias("ids"))
     .write.option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", str(FALSE_POSITIVES))
     .option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents (doc_id, place, n_tokens, ids) of a folder; a filter on `doc_id` skips stripes."""
    return spark.read.orc(path)


def token_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document starts in the sequence of all ids, with its length and CRC-32.

    Lengths are summed within each file in the stored order; the totals of the files
    before it, one row per file, complete the start. Ids are read once, for the checksums.
    """
    stored = read_token_files(spark, path).withColumn("file", F.col("_metadata.file_name"))
    described = stored.select("doc_id", "place", "file", "ids")
    schema = T.StructType([*described.schema.fields[:3], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])

    def checksums(batches):
        for batch in batches:
            lists = batch.column("ids")
            counts = np.asarray(lists.value_lengths())
            view = memoryview(np.asarray(lists.flatten()).astype("<u4", copy=False).tobytes())
            ends = (np.cumsum(counts) * 4).tolist()
            crc = [zlib.crc32(view[e - 4 * n: e]) for e, n in zip(ends, counts.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64()), pa.array(crc, pa.int64())],
                                             names=schema.names)

    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("place").alias("first"))
    before = files.select("file", F.coalesce(F.sum("n").over(
        Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (described.mapInArrow(checksums, schema).withColumn("end", F.sum("n_tokens").over(within))
            .join(F.broadcast(before), "file")
            .select("doc_id", (F.col("before") + F.col("end") - F.col("n_tokens")).alias("start"),
                    "n_tokens", "ids_crc32"))
