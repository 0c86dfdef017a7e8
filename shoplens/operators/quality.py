"""Load quality checks, computed in one aggregate over the clean lines.

Each check yields (check_name, status, observed_value, details). A `failed`
status blocks the fact load; a `warning` does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators import cleaning

# Check names and their fixed detail texts, in report order.
CHECKS = [
    ("clean_rows_available", "Cleaned rows available for loading."),
    ("unique_source_row_keys", "Duplicate deterministic source-row keys found after cleaning."),
    ("required_fact_values_present", "Null values in fields required to create a fact row."),
    ("rejected_source_rows", "Rows removed because price or quantity was missing, or price was not positive."),
    ("negative_quantities_marked_as_returns", "Negative quantities whose invoice number is not marked as a cancellation."),
]
REQUIRED_FACT_FIELDS = ["invoice_no", "stock_code", "invoice_date", "price", "quantity"]


def distinct_texts(text: Column) -> Column:
    """Number of different non-null digests or row keys.

    They are told apart by 96 bits of hash, so that 12 bytes of each are shuffled instead of its 64 or more characters.
    """
    return F.count_distinct(F.when(text.isNotNull(), F.xxhash64(text)), F.hash(text))


def check_measures(clean: DataFrame, raw_rows: int, names: list[str] | None = None) -> DataFrame:
    """One row with the observed values of the named checks, by default all five.

    Only unique_source_row_keys needs a shuffle by row key.
    """
    nulls = sum((F.count_if(F.col(c).isNull()) for c in REQUIRED_FACT_FIELDS), F.lit(0))
    n = F.count(F.lit(1))
    measures = {
        "clean_rows_available": n,
        "unique_source_row_keys": n - distinct_texts(F.col("source_row_key")),
        "required_fact_values_present": nulls,
        "rejected_source_rows": F.lit(int(raw_rows)) - n,
        "negative_quantities_marked_as_returns": F.count_if((F.col("quantity") < 0) & ~F.col("is_return")),
    }
    return clean.agg(*(c.alias(name) for name, c in measures.items() if names is None or name in names))


def line_measures(lines: DataFrame, raw_rows: int) -> DataFrame:
    """The five observed values, as in `check_measures`, from distinct lines with their `copies`.

    Copies are numbered, so only different lines with one digest could share a key.
    """
    copies = F.col("copies")
    nulls = sum((F.when(F.col(c).isNull(), copies).otherwise(0) for c in REQUIRED_FACT_FIELDS), F.lit(0))
    n = F.coalesce(F.sum(copies), F.lit(0))
    unmarked = F.when((F.col("quantity") < 0) & ~cleaning.flag_returns(), copies).otherwise(0)
    return lines.agg(
        n.alias("clean_rows_available"),
        (F.count(F.lit(1)) - distinct_texts(cleaning.line_digest())).alias("unique_source_row_keys"),
        F.coalesce(F.sum(nulls), F.lit(0)).alias("required_fact_values_present"),
        (F.lit(int(raw_rows)) - n).alias("rejected_source_rows"),
        F.coalesce(F.sum(unmarked), F.lit(0)).alias("negative_quantities_marked_as_returns"))


def quality_checks(clean: DataFrame, raw_rows: int, names: list[str] | None = None) -> DataFrame:
    """The checks as rows: check_name, status, observed_value, details."""
    return rated_checks(check_measures(clean, raw_rows, names), names)


def rated_checks(m: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Checks as rows from one row of observed values."""
    rows = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("observed_value"),
                 F.lit(details).alias("details"))
        for name, details in CHECKS if names is None or name in names
    ])
    out = m.select(F.posexplode(rows).alias("pos", "r")).select("pos", "r.*")
    v = F.col("observed_value")
    status = (
        F.when(F.col("check_name") == "clean_rows_available", F.when(v > 0, "passed").otherwise("failed"))
        .when(F.col("check_name").isin("unique_source_row_keys", "required_fact_values_present"),
              F.when(v == 0, "passed").otherwise("failed"))
        .otherwise(F.when(v == 0, "passed").otherwise("warning"))
    )
    return out.orderBy("pos").select("check_name", status.alias("status"), "observed_value", "details")


def single_check(clean: DataFrame, raw_rows: int, name: str) -> DataFrame:
    return quality_checks(clean, raw_rows, [name])
