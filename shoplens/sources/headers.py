"""Canonical column names for raw invoice lines, whatever the header spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.parse import as_text

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# canonical_name runs inside workbook-parsing tasks; ship it by value.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

# The eight columns every raw source must provide, in canonical order.
REQUIRED_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "price", "customer_id", "country",
]

# Header aliases, applied after trimming, lower-casing and turning spaces into
# underscores.
HEADER_ALIASES = {
    "invoice": "invoice_no",
    "stockcode": "stock_code",
    "customerid": "customer_id",
    "invoicedate": "invoice_date",
    "unitprice": "price",
}


class MissingColumnError(ValueError):
    """A raw source lacks one of the required columns."""


def canonical_name(header: str) -> str:
    name = header.strip().lower().replace(" ", "_")
    return HEADER_ALIASES.get(name, name)


def normalize_columns(df: DataFrame, source: str = "source") -> DataFrame:
    """Rename raw headers to canonical names and require the eight columns.

    Values are untouched and other columns are kept under their normalized
    names. Raises MissingColumnError naming the first missing column.
    """
    renamed = df.toDF(*[canonical_name(c) for c in df.columns])
    missing = [c for c in REQUIRED_COLUMNS if c not in renamed.columns]
    if missing:
        raise MissingColumnError(
            f"{source} lacks required column(s) {', '.join(missing)}; "
            f"found {', '.join(df.columns)}"
        )
    return renamed


def as_text_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn the listed columns into text as a spreadsheet export shows them."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(
        *[as_text(F.col(c), types[c]).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def stack_text_sources(frames: list[DataFrame], extra: list[str]) -> DataFrame:
    """Stack normalized sources by name with the eight columns as text.

    Columns in `extra` are carried along when a source has them and are null
    otherwise.
    """
    shaped = []
    for df in frames:
        text = as_text_columns(df, REQUIRED_COLUMNS)
        cols = [F.col(c).cast("string").alias(c) for c in REQUIRED_COLUMNS]
        cols += [
            (F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c)
            for c in extra
        ]
        shaped.append(text.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), shaped)
