"""Daily sales revenue kept current while export files stream in.

A stateful streaming aggregation keyed by calendar date: each micro-batch
updates the running revenue and line count of every day it touches, including
days reported earlier (late lines), and no line is dropped for lateness. The
state lives in the checkpoint, so a restart continues without double counting.
Each batch's updated days are written to their own batch folder (overwritten
if the batch is replayed), and the current value of a day is the one from the
latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.rounding import half_even
from shoplens.operators import cleaning
from shoplens.sources.headers import normalize_columns
from shoplens.streaming.exports import small_batches

MONEY = "decimal(22,2)"


def sale_lines(raw: DataFrame) -> DataFrame:
    """Clean sale lines of a raw export batch or stream: date_id and revenue."""
    typed = cleaning.coerce_types(normalize_columns(raw, "export stream"))
    kept = cleaning.filter_valid_lines(typed)
    return kept.where(~cleaning.flag_returns()).select(
        F.to_date("invoice_date").alias("date_id"),
        half_even(F.col("price") * F.col("quantity"), 2, 12).alias("revenue"),
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("date_id").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("sale_lines")
    )


def run_daily_revenue(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str) -> None:
    """Run the streaming aggregation over all available files, then stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    with small_batches(spark):
        query = (
            daily_totals(sale_lines(stream)).writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def current_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """The latest value of every day written by the stream, in date order."""
    updates = spark.read.parquet(output)
    latest = updates.groupBy("date_id").agg(
        F.max_by(F.struct("revenue", "sale_lines"), F.col("batch_id")).alias("v")
    )
    return latest.select("date_id", F.col("v.revenue").cast(MONEY).alias("revenue"),
                         F.col("v.sale_lines").cast("long").alias("sale_lines")).orderBy("date_id")
