"""Clean a document corpus for language-model training, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame. `run` writes
each result as Parquet to the shared scratch folder and hands it to the next
stage, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, decontamination, repeats, simhash, toxicity
from shoplens.llm.common import behind_plain_names, read_table, staged
from shoplens.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, held_out

# Documents at least this likely to be toxic are left out.
TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones takes for toxic."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out())
    rows = behind_plain_names(docs, "text")
    clean = toxicity.score(rows, model).filter(F.col("toxicity") < TOXIC_FROM)
    return clean.select(*rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with linked SimHash fingerprints, that with the smallest id.

    A document is known by its id and text together, so documents that share an
    id, or have none, are told apart; those without an id give way to numbered ones.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), SHINGLE_WORDS, MAX_BIT_DISTANCE)
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key"))
    # Rows that are equal in both are copies.
    return (docs.select(key.alias("key"), F.struct("*").alias("row")).join(kept, "key", "left_semi")
            .dropDuplicates(["key"]).select("row.*"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds, and parts of characters left at a cut.

    `n_chars` is counted again. A null text becomes an empty one. A document of which nothing is left stays, empty.
    """
    rows = behind_plain_names(docs, "doc_id", "text")
    found = repeats.remove_repeats(rows)
    kept = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, kept).otherwise(
        F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")))
    return found.select(*(text.alias(c) if c == "text" else
                          F.length(text).cast("long").alias(c) if c == "n_chars" else F.col(r).alias(c)
                          for c, r in zip(docs.columns, rows.columns, strict=True)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage, known by their text."""
    text = F.xxhash64("text").alias("text_hash")
    leaks = decontamination.leaks(docs.select(text.alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    rows = docs.select(text, F.struct("*").alias("row"))
    return rows.join(leaks.select(F.col("doc_id").alias("text_hash")), "text_hash", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, and the text decoded from them."""
    return bpe.encode(docs, bpe.tokenizer_path(), decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark passages", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the table `documents` of a folder through all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
