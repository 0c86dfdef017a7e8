"""Incremental load of raw invoice lines into the star schema.

One run: open the run log, clean all raw lines once (checkpointed to the shared
checkpoint folder, cutting the lineage), store the quality checks and stop if
any failed, merge the four dimensions from every clean line, choose the date
chunk after the watermark, append the chunk's facts whose source_row_key is
new, and only then advance the watermark and close the run log.

A run that stops after writing some facts but before the watermark is safe to
repeat: the append skips keys already stored, so nothing is lost or doubled.
Only scalars (counts, dates) reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.config import checkpoint_root
from shoplens.operators import cleaning, merge, quality, star
from shoplens.plans.warehouse import Warehouse

SUCCESS = "success"
FAILED = "failed"
RUNNING = "running"


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


@dataclass
class Chunk:
    start: dt.date | None
    end: dt.date | None
    rows: int = 0

    @property
    def empty(self) -> bool:
        return self.start is None


@dataclass
class LoadResult:
    run_id: int
    status: str
    chunk: Chunk
    source_rows: int = 0
    clean_rows: int = 0
    inserted_rows: int = 0
    error_message: str | None = None
    checks: list = field(default_factory=list)


def raw_row_count(frames: list[DataFrame]) -> int:
    """Raw rows of all sources; a count that reads only file metadata for Parquet."""
    return int(sum(f.count() for f in frames))


def materialized_clean(spark: SparkSession, frames: list[DataFrame], raw_rows: int | None = None) -> DataFrame:
    """Clean lines, written once in date order to the shared checkpoint folder and read back.

    `raw_rows` is the number of raw lines, if known.
    """
    from shoplens.plans.snapshot import checkpointed

    checkpoint_root(spark)
    rows = raw_row_count(frames) if raw_rows is None else raw_rows
    clean = cleaning.numbered_lines(frames, stage=lambda d: checkpointed(d, "unit-costs"), rows=rows)
    stored = checkpointed(star.in_date_order(star.with_dates(clean)), "clean-lines", ["year"])
    return cleaning.with_row_keys(stored).select(*cleaning.CLEAN_COLUMNS, "ordinal", "date_id", "year")


def source_dates(clean: DataFrame):
    row = star.with_dates(clean).agg(F.min("date_id"), F.max("date_id")).first()
    return row[0], row[1]


def next_chunk(clean: DataFrame, watermark: dt.date | None, chunk_days: int = 0,
               bounds=None) -> Chunk:
    """Dates of the next load: the day after the watermark (or the first date)
    to the last date, or a `chunk_days` window when that ends sooner."""
    first, last = bounds if bounds is not None else source_dates(clean)
    if last is None or (watermark is not None and watermark >= last):
        return Chunk(None, None, 0)
    start = first if watermark is None else watermark + dt.timedelta(days=1)
    end = last
    if chunk_days and chunk_days > 0:
        end = min(last, start + dt.timedelta(days=chunk_days - 1))
    rows = dated_between(clean, start, end).count()
    return Chunk(start, end, int(rows))


def dated_between(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of the given days; of a stored table only their years and files are read."""
    return star.with_dates(rows).where(
        F.col("year").between(start.year, end.year) & F.col("date_id").between(F.lit(start), F.lit(end)))


def chunk_frame(spark: SparkSession, chunk: Chunk) -> DataFrame:
    return spark.createDataFrame(
        [(chunk.start, chunk.end, int(chunk.rows))], "chunk_start date, chunk_end date, chunk_rows bigint"
    )


# ------------------------------------------------------------------ run log

def next_run_id(wh: Warehouse) -> int:
    row = wh.read("etl_run_log").agg(F.max("run_id")).first()
    return int(row[0] or 0) + 1


def log_run(wh: Warehouse, run_id: int, started_at, status: str, source_path: str, **metrics) -> None:
    row = {
        "run_id": run_id, "started_at": started_at, "status": status, "source_path": source_path,
        "finished_at": metrics.pop("finished_at", None), "logged_at": now(), **metrics,
    }
    schema = wh.schema("etl_run_log")
    wh.append("etl_run_log", wh.spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema))


def run_log_view(wh: Warehouse) -> DataFrame:
    """The latest state of every run: one row per run_id."""
    log = wh.read("etl_run_log")
    cols = [c for c in log.columns if c not in ("run_id", "logged_at")]
    latest = log.groupBy("run_id").agg(
        F.max_by(F.struct(*cols), F.struct("logged_at", (F.col("status") != RUNNING).alias("closed"))).alias("r")
    )
    return latest.select("run_id", "r.*")


# ------------------------------------------------------------------ steps

def store_checks(wh: Warehouse, clean: DataFrame, raw_rows: int, run_id: int, checks: list | None = None) -> list:
    """Compute the five checks (unless given) and store them against `run_id`."""
    if checks is None:
        checks = quality.quality_checks(clean, raw_rows).collect()
    checked_at = now()
    rows = [(run_id, c.check_name, c.status, int(c.observed_value), c.details, checked_at) for c in checks]
    wh.append("etl_quality_check", wh.spark.createDataFrame(rows, wh.schema("etl_quality_check")))
    return checks


def merge_dimensions(wh: Warehouse, clean: DataFrame, products: DataFrame | None = None) -> None:
    """Merge the four dimensions built from every clean line.

    Products are upserted (description and unit_cost overwritten, first seen
    date kept) into a new version; customers, dates and locations only gain
    new keys, appended; stored location ids never change. `products` stands in for
    the product dimension of `clean`.
    """
    products = star.dim_product(clean) if products is None else products
    merged = merge.upsert_update(wh.read("dim_product"), products, ["stock_code"], ["description", "unit_cost"])
    wh.replace("dim_product", merged)
    wh.append("dim_customer", merge.upsert_new_rows(wh.read("dim_customer"), star.dim_customer(clean), ["customer_id"]))
    wh.append("dim_date", merge.upsert_new_rows(wh.read("dim_date"), star.dim_date(clean), ["date_id"]))
    stored_loc = wh.read("dim_location")
    located = star.dim_location(clean, stored_loc)
    wh.append("dim_location", located.join(stored_loc.select("country"), "country", "left_anti"))


def chunk_facts(wh: Warehouse, clean: DataFrame, chunk: Chunk, loaded_at=None) -> DataFrame:
    """Facts of the chunk whose source_row_key is not stored yet.

    The stored facts are read only for the chunk's dates, so partition pruning
    limits the anti-join to the years the chunk touches. Where none are stored for
    those dates, as in most loads, there is nothing to compare and no shuffle.
    """
    in_chunk = dated_between(clean, chunk.start, chunk.end)
    facts = star.fact_sales(in_chunk, wh.read("dim_location"), with_line=True)
    stored = dated_between(wh.read("fact_sales"), chunk.start, chunk.end)
    return merge.stamped(facts, loaded_at) if stored.isEmpty() else merge.fact_append(stored, facts, loaded_at)


def append_facts(wh: Warehouse, new_facts: DataFrame) -> int:
    obs = Observation("appended_facts")
    wh.append("fact_sales", star.in_date_order(new_facts.observe(obs, F.count(F.lit(1)).alias("n"))))
    return int(obs.get.get("n", 0))


# ------------------------------------------------------------------ job

def incremental_load(spark: SparkSession, frames: list[DataFrame], wh: Warehouse, chunk_days: int = 0,
                     source_path: str = "", clean: DataFrame | None = None,
                     raw_rows: int | None = None, bounds=None, checks: list | None = None,
                     dimensions_current: bool = False, run_id: int | None = None,
                     products: DataFrame | None = None) -> LoadResult:
    """Load the next chunk of clean lines after the watermark into the warehouse.

    `clean`, `raw_rows`, `bounds` and `checks` let a caller that runs several
    loads over the same input (a staged backfill) clean and check it once;
    `dimensions_current` says the dimensions were already merged from this
    same input, so merging again would change nothing. Log and checks are stored
    under `run_id`, by default the next free one. `products` is the product dimension
    to merge where `clean` doesn't hold all of its lines.
    """
    run_id = next_run_id(wh) if run_id is None else int(run_id)
    started = now()
    log_run(wh, run_id, started, RUNNING, source_path)
    result = LoadResult(run_id, RUNNING, Chunk(None, None, 0))
    try:
        if raw_rows is None:
            raw_rows = raw_row_count(frames)
        if clean is None:
            clean = materialized_clean(spark, frames, raw_rows)
        result.source_rows = raw_rows
        checks = store_checks(wh, clean, raw_rows, run_id, checks)
        result.checks = checks
        by_name = {c.check_name: c for c in checks}
        result.clean_rows = int(by_name["clean_rows_available"].observed_value)
        if bounds is None:
            bounds = source_dates(clean)
        failed = [c.check_name for c in checks if c.status == FAILED]
        if failed:
            result.status = FAILED
            result.error_message = "quality checks failed: " + ", ".join(failed)
        else:
            if not dimensions_current:
                merge_dimensions(wh, clean, products)
            chunk = next_chunk(clean, wh.watermark(), chunk_days, bounds)
            result.chunk = chunk
            if not chunk.empty:
                result.inserted_rows = append_facts(wh, chunk_facts(wh, clean, chunk, now()))
                wh.set_watermark(chunk.end)
            result.status = SUCCESS
    except Exception as exc:
        result.status = FAILED
        result.error_message = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        log_run(
            wh, run_id, started, result.status, source_path, finished_at=now(),
            source_rows=result.source_rows, clean_rows=result.clean_rows,
            candidate_fact_rows=result.chunk.rows, inserted_fact_rows=result.inserted_rows,
            rejected_rows=result.source_rows - result.clean_rows,
            last_source_date=bounds[1] if bounds else None, error_message=result.error_message,
        )
    return result


def staged_backfill(spark: SparkSession, frames: list[DataFrame], wh: Warehouse, chunk_days: int = 30,
                    source_path: str = "") -> list[LoadResult]:
    """Repeat incremental_load with `chunk_days` until a run finds nothing new.

    The raw input is cleaned and checked once and shared by all runs; every run
    still stores the checks against its own run id and logs itself. The first
    run merges the dimensions from all clean lines; later runs would merge the
    same rows again, which changes nothing, so they skip it. The final empty
    run is logged but not returned. A run that fails is logged and raised.
    """
    if chunk_days <= 0:
        raise ValueError("chunk_days must be positive for a staged backfill")
    raw_rows = raw_row_count(frames)
    clean = materialized_clean(spark, frames, raw_rows)
    bounds = source_dates(clean)
    results = []
    checks = None
    while True:
        r = incremental_load(spark, frames, wh, chunk_days, source_path, clean, raw_rows, bounds,
                             checks=checks, dimensions_current=checks is not None)
        checks = r.checks or None
        if r.status != SUCCESS:
            raise RuntimeError(f"load run {r.run_id} failed: {r.error_message}")
        if r.chunk.empty:
            break
        results.append(r)
    return results
