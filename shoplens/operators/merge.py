"""Keyed writes expressed as joins: insert-if-absent, upsert, and fact append.

Parquet has no unique constraints, so each write policy is a join against the
stored rows; the result is written as a new table version (or appended).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_ignore(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows unchanged plus batch rows whose key is new (one per key)."""
    new = batch.join(stored.select(*keys), keys, "left_anti").dropDuplicates(keys)
    return stored.unionByName(new.select(*stored.columns))


def upsert_new_rows(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Only the batch rows that upsert_ignore would insert."""
    return batch.join(stored.select(*keys), keys, "left_anti").dropDuplicates(keys)


def upsert_update(stored: DataFrame, batch: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Insert new keys; on a match overwrite only `update_cols`, nulls included.

    A full outer join on the keys; a matched row takes the batch value of each
    updated column (not coalesced with the old one) and keeps the rest.
    """
    others = [c for c in stored.columns if c not in keys]
    b = batch.dropDuplicates(keys).select(
        *keys, *[F.col(c).alias(f"__new_{c}") for c in batch.columns if c not in keys],
        F.lit(True).alias("__in_batch"),
    )
    s = stored.withColumn("__in_stored", F.lit(True))
    j = s.join(b, keys, "full_outer")
    in_batch = F.coalesce(F.col("__in_batch"), F.lit(False))
    in_stored = F.coalesce(F.col("__in_stored"), F.lit(False))
    cols = []
    for c in others:
        new_c = F.col(f"__new_{c}") if c in batch.columns else F.lit(None)
        if c in update_cols:
            expr = F.when(in_batch, new_c).otherwise(F.col(c))
        else:
            expr = F.when(in_stored, F.col(c)).otherwise(new_c)
        cols.append(expr.cast(stored.schema[c].dataType).alias(c))
    return j.select(*keys, *cols).select(*stored.columns)


def stamped(facts: DataFrame, loaded_at=None) -> DataFrame:
    """Facts with the time of their load, by default now."""
    return facts.withColumn("loaded_at", F.localtimestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz"))


def packed_key(key: Column) -> Column:
    """A row key with its digest as 32 bytes instead of 64 digits; any other text is kept as it is."""
    packed = F.concat(F.lit(b"\x01"), F.unhex(F.substring(key, 1, 64)), F.encode(F.substr(key, F.lit(65)), "UTF-8"))
    return F.when(key.rlike("^[0-9a-f]{64}-"), packed).otherwise(F.concat(F.lit(b"\x00"), F.encode(key, "UTF-8")))


def unpacked_key(packed: Column) -> Column:
    """The row key that `packed_key` packed."""
    digits = F.lower(F.hex(F.substring(packed, 2, 32)))
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.concat(
        digits, F.decode(F.substr(packed, F.lit(34)), "UTF-8"))).otherwise(F.decode(F.substr(packed, F.lit(2)), "UTF-8"))


def fact_append(stored: DataFrame, facts: DataFrame, loaded_at=None) -> DataFrame:
    """Facts whose source_row_key is not stored yet, stamped with loaded_at.

    Both sides are shuffled by their keys, which are over half of a fact's size
    and therefore packed on the way.
    """
    key = packed_key(F.col("source_row_key"))
    new = facts.withColumn("source_row_key", key).join(
        stored.select(key.alias("source_row_key")), "source_row_key", "left_anti")
    return stamped(new.withColumn("source_row_key", unpacked_key(F.col("source_row_key"))).select(*facts.columns), loaded_at)
