"""The corpus operators applied to the tables of a folder.

Each function takes (spark, folder) and returns a DataFrame over the whole
table, with digests in place of long texts and id lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import scratch_folder
from shoplens.llm import (
    alignment, archives, bpe, decontamination, filter_audit, language, license_scan, repeats, simhash, token_files, toxicity,
    vectors,
)
from shoplens.llm.common import read_table

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; lengths and digests of both results."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, bpe.tokenizer_path(), decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC files and list what they hold."""
    path = f"{scratch_folder(spark, 'token-files')}/ids"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, bpe.tokenizer_path())
    return token_files.token_catalog(spark, path)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents by SimHash fingerprints, shown as hexadecimal digits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def held_out() -> Column:
    """Every fourth document by its id, kept from all training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the main language of every document from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs, ~held_out())
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


TOXIC_FROM = 0.3


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, learning from labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out())
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


MIN_COSINE = 0.95


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Count each embedding's near-duplicates and name its group."""
    return vectors.range_join(read_table(spark, folder, "embeddings"), MIN_COSINE)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read all records back through the capture index."""
    target = scratch_folder(spark, "page-archive")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    index = archives.archive(spark, read_table(spark, folder, "pages"), target)
    records = archives.read_records(archives.all_captures(index, f"{target}/index"), f"{target}/archives")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier from all documents; sizes and a digest of what is left."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", (F.size("removed") / 2).cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from the documents of each language, in every order."""
    counts = filter_audit.failure_counts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.filter_report(counts)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, and where licence phrases stand in it."""
    found = license_scan.scan(read_table(spark, folder, "documents"))
    phrases = F.filter("found", lambda x: x["phrase"])
    starts = F.flatten(F.transform(phrases, lambda x: x["starts"]))

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["containment"])), F.lit(0.0)).alias("score"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two tokenizers in every document; sizes, a digest of the groups, and corpus-wide link counts."""
    tokenizer, model = (os.path.join(os.environ["TOKENIZER_DIR"], name)
                        for name in (alignment.BYTE_TOKENIZER, alignment.PIECE_MODEL))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = alignment.align(docs, tokenizer, model).drop("text").withColumn(
        "groups", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
    return alignment.count_links(aligned, model).withColumnRenamed("groups", "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
