"""From raw invoice lines to typed, filtered, keyed and costed clean lines.

Plan at scale: parsing, filtering and defaults are narrow expressions fused
into the scan's code-generated stage. Kept lines are shuffled once, by ranges
of invoice date and number. That brings identical lines together, where they are
collapsed into one row with a copy count, and a stored table comes out in date
order, whose files a date range can skip. The copies are then regenerated with
their ordinals. Every line is cut into blocks of a few copies; a line with more
than one block has them dealt to many tasks before they expand.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.parse import (
    as_text, customer_text, parse_price, parse_quantity, parse_timestamp,
)
from shoplens.functions.rounding import half_even
from shoplens.sources.headers import REQUIRED_COLUMNS, normalize_columns

# Stand-in values for missing customers, descriptions and countries.
GUEST = "GUEST"
UNKNOWN_DESCRIPTION = "UNKNOWN"
UNSPECIFIED_COUNTRY = "Unspecified"

# Copies in one block. Blocks weigh alike when they are dealt to tasks, so this
# is also how much heavier than average a task of repeated lines can get.
COPY_BLOCK = 16

# Lines that one task counts and sorts at once: about 400 MB of memory.
TASK_LINES = 500_000

CLEAN_COLUMNS = REQUIRED_COLUMNS + [
    "is_return", "source_row_key", "unit_cost", "revenue", "profit",
]


def coerce_types(df: DataFrame) -> DataFrame:
    """Typed columns from one normalized raw source; no row is dropped.

    Output: invoice_no, stock_code, description (text as read), quantity int,
    invoice_date timestamp_ntz, price decimal(18,4), customer_id and country
    (text as read) and customer_key, the normalized customer number or null.
    """
    t = dict((f.name, f.dataType) for f in df.schema.fields)
    c = F.col
    return df.select(
        as_text(c("invoice_no"), t["invoice_no"]).alias("invoice_no"),
        as_text(c("stock_code"), t["stock_code"]).alias("stock_code"),
        as_text(c("description"), t["description"]).alias("description"),
        parse_quantity(c("quantity"), t["quantity"]).alias("quantity"),
        parse_timestamp(c("invoice_date"), t["invoice_date"]).alias("invoice_date"),
        parse_price(c("price"), t["price"]).alias("price"),
        as_text(c("customer_id"), t["customer_id"]).alias("customer_id"),
        as_text(c("country"), t["country"]).alias("country"),
        customer_text(c("customer_id"), t["customer_id"]).alias("customer_key"),
    )


def typed_lines(frames: list[DataFrame]) -> DataFrame:
    """Normalize, type and stack raw sources; one row per raw line."""
    typed = [coerce_types(normalize_columns(f, f"source {i + 1}")) for i, f in enumerate(frames)]
    return reduce(lambda a, b: a.unionByName(b), typed)


def valid_line() -> Column:
    """A usable line has a quantity and a positive price (NaN already null)."""
    return F.col("quantity").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0)


def filter_valid_lines(typed: DataFrame) -> DataFrame:
    """Keep lines with a quantity and a positive price; zero or negative units stay."""
    return typed.where(valid_line())


def normalize_customer(c: Column | None = None) -> Column:
    """Normalized customer number, GUEST for lines without one."""
    return F.coalesce(F.col("customer_key") if c is None else c, F.lit(GUEST))


def flag_returns(c: Column | None = None) -> Column:
    """A return is an invoice whose number starts with an upper-case C."""
    c = F.col("invoice_no") if c is None else c
    return F.coalesce(c.startswith("C"), F.lit(False))


def fill_defaults(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "description", F.coalesce(F.col("description"), F.lit(UNKNOWN_DESCRIPTION))
    ).withColumn("country", F.coalesce(F.col("country"), F.lit(UNSPECIFIED_COUNTRY)))


def kept_lines(frames: list[DataFrame]) -> DataFrame:
    """Valid lines with customer, description and country normalized."""
    kept = filter_valid_lines(typed_lines(frames))
    kept = fill_defaults(kept).withColumn("customer_id", normalize_customer())
    return kept.select(*REQUIRED_COLUMNS)


def line_digest() -> Column:
    """SHA-256 hex digest of the eight cleaned values.

    Each value is written as `<length>:<text>`, a null as `-`, joined by `|`;
    the length prefix makes the text form injective, and it depends only on the
    values, never on partitioning, order or run.
    """
    def field(c: Column) -> Column:
        return F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-"))

    parts = [
        F.col("invoice_no"), F.col("stock_code"), F.col("description"),
        F.col("quantity").cast("string"),
        F.date_format(F.col("invoice_date"), "yyyy-MM-dd HH:mm:ss"),
        F.col("price").cast("string"), F.col("customer_id"), F.col("country"),
    ]
    return F.sha2(F.concat_ws("|", *[field(p) for p in parts]), 256)


def distinct_lines(kept: DataFrame) -> DataFrame:
    """One row per distinct cleaned line with its number of copies."""
    return kept.groupBy(*REQUIRED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks for so many lines: as many as keep each in memory, and small tables still use all cores."""
    busy = min(spark.sparkContext.defaultParallelism, -(-rows // (TASK_LINES // 10)))
    return max(1, busy, -(-rows // TASK_LINES))


def in_date_ranges(kept: DataFrame, rows: int | None = None) -> DataFrame:
    """Lines dealt by ranges of invoice date and number, to tasks that fit `rows` lines if given.

    Lines of one invoice stay side by side, which compresses well. Without a number of
    lines the session's settings decide, and tasks of a large table write to disk what they can't hold.
    """
    tasks = [] if rows is None else [task_count(kept.sparkSession, rows)]
    return kept.repartitionByRange(*tasks, "invoice_date", "invoice_no")


def dated_lines(kept: DataFrame, rows: int | None = None) -> DataFrame:
    """`distinct_lines` in ranges of invoice date and number, as in `in_date_ranges`.

    Both are grouping columns, so the ranges serve the count as well and lines are
    shuffled once.
    """
    return distinct_lines(in_date_ranges(kept, rows))


def copy_blocks(lines: DataFrame, block: int = COPY_BLOCK) -> DataFrame:
    """Cut every distinct line into numbered blocks of at most `block` copies."""
    last = F.floor((F.col("copies") - 1) / block)
    return lines.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))


def by_date(blocks: DataFrame) -> DataFrame:
    """Range-partition blocks by date; one busy day, or one line, takes as many tasks as it needs."""
    return blocks.repartitionByRange(F.to_date("invoice_date"), F.xxhash64(*REQUIRED_COLUMNS), "block")


def spread_repeats(blocks: DataFrame) -> DataFrame:
    """Deal the blocks of lines that have several; all other lines stay where they are."""
    several = F.col("copies") > COPY_BLOCK
    return blocks.where(~several).unionByName(by_date(blocks.where(several)))


def expand_blocks(blocks: DataFrame, block: int = COPY_BLOCK) -> DataFrame:
    """Regenerate the copies of every block, numbering those of a line 0..copies-1 in `ordinal`."""
    first = F.col("block") * block
    last = F.least(F.col("copies"), first + block) - 1
    return blocks.withColumn("ordinal", F.explode(F.sequence(first, last))).drop("block")


def clean_lines(frames: list[DataFrame], cost: DataFrame | None = None,
                stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Typed, filtered, keyed and costed clean lines of all raw sources.

    One row per kept raw line (identical lines all stay). `source_row_key` is
    the line digest, a dash and the 0-based ordinal among identical lines.
    `cost` (stock_code, unit_cost) defaults to the unit cost computed from these
    same lines. Rows come range-partitioned by date. `stage` (for example a
    reliable checkpoint) stores the costs first, one row per product, so that their
    size is known and the lines find them without another shuffle.
    """
    return with_row_keys(numbered_lines(frames, cost, stage)).select(*CLEAN_COLUMNS)


def numbered_lines(frames: list[DataFrame], cost: DataFrame | None = None,
                   stage: Callable[[DataFrame], DataFrame] | None = None, rows: int | None = None) -> DataFrame:
    """Clean lines with their `ordinal` among identical lines instead of the source_row_key.

    This is the form to store: the key is over half of a stored line's size, and
    `with_row_keys` derives it from the other columns. `rows`, the number of raw
    lines, sizes the tasks.
    """
    from shoplens.operators.costing import unit_cost_from_lines

    kept = kept_lines(frames)
    if cost is None:
        cost = unit_cost_from_lines(kept)
    return expanded_lines(dated_lines(kept, rows), cost if stage is None else stage(cost), spread=spread_repeats)


def row_key() -> Column:
    return F.concat(line_digest(), F.lit("-"), F.col("ordinal").cast("string"))


def with_row_keys(numbered: DataFrame) -> DataFrame:
    """Numbered lines with their source_row_key."""
    return numbered.withColumn("source_row_key", row_key())


def costed_lines(lines: DataFrame, cost: DataFrame,
                 spread: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Attach cost, revenue, profit and keys to distinct lines and expand them, as in `expanded_lines`."""
    return with_row_keys(expanded_lines(lines, cost, spread)).select(*CLEAN_COLUMNS, "ordinal")


def expanded_lines(lines: DataFrame, cost: DataFrame,
                   spread: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Attach cost, revenue and profit to distinct lines and expand them into numbered copies.

    `spread` deals the blocks of copies to tasks; without it they stay where they are.
    Where lines have a column `first_ordinal`, their copies are numbered from there on.
    """
    # A null-safe key keeps Catalyst from inferring a not-null filter on one
    # side only, so both uses of `lines` plan identically and share one shuffle.
    c = cost.select(F.col("stock_code").alias("_cost_code"), "unit_cost")
    blocks = copy_blocks(lines.join(c, lines["stock_code"].eqNullSafe(c["_cost_code"]), "left").drop("_cost_code"))
    costed = (
        (blocks if spread is None else spread(blocks))
        .withColumn("is_return", flag_returns())
        .withColumn("revenue", half_even(F.col("price") * F.col("quantity"), 2, 12))
        .withColumn(
            "profit",
            half_even(F.col("revenue") - F.col("unit_cost") * F.col("quantity"), 2, 12),
        )
    )
    expanded = expand_blocks(costed)
    if "first_ordinal" in lines.columns:
        expanded = expanded.withColumn("ordinal", F.col("ordinal") + F.col("first_ordinal"))
    return expanded.select(*REQUIRED_COLUMNS, "is_return", "ordinal", "unit_cost", "revenue", "profit")


def keyed_lines(frames: list[DataFrame]) -> DataFrame:
    """Clean lines with their source_row_key, before any cost is attached."""
    blocks = spread_repeats(copy_blocks(dated_lines(kept_lines(frames))))
    return with_row_keys(expand_blocks(blocks)).select(*REQUIRED_COLUMNS, "source_row_key")
