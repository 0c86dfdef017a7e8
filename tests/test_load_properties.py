"""Laws of the incremental load: replays, staged backfills, restarts and partitioning."""

import pytest
from pyspark.sql import functions as F

from shoplens import entrypoints
from shoplens.operators import cleaning, merge, star
from shoplens.plans import load
from shoplens.plans.warehouse import Warehouse
from shoplens.sources import tables

FACT_KEY = ["source_row_key"]


def _facts(wh):
    cols = [c for c in star.FACT_COLUMNS]
    return sorted(tuple(r) for r in wh.read("fact_sales").select(*cols).collect())


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    frames = tables.read_raw_sources(spark, small_dir)
    clean = load.materialized_clean(spark, frames)
    return frames, clean, load.raw_row_count(frames), load.source_dates(clean)


def test_full_load_then_replay_adds_nothing(spark, inputs, tmp_path):
    frames, clean, raw, bounds = inputs
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    first = load.incremental_load(spark, frames, wh, 0, "test", clean, raw, bounds)
    assert first.status == "success" and first.inserted_rows == clean.count()
    assert wh.watermark() == bounds[1]
    again = load.incremental_load(spark, frames, wh, 0, "test", clean, raw, bounds)
    assert again.chunk.empty and again.inserted_rows == 0
    assert wh.read("fact_sales").count() == clean.count()
    log = load.run_log_view(wh).orderBy("run_id").collect()
    assert [r.status for r in log] == ["success", "success"] and log[0].inserted_fact_rows == first.inserted_rows
    checks = wh.read("etl_quality_check").where("run_id = 1").count()
    assert checks == 5


def test_staged_backfill_equals_full_load(spark, inputs, tmp_path):
    frames, clean, raw, bounds = inputs
    full = Warehouse(spark, str(tmp_path / "full")).init()
    load.incremental_load(spark, frames, full, 0, "test", clean, raw, bounds)
    staged = Warehouse(spark, str(tmp_path / "staged")).init()
    runs = load.staged_backfill(spark, frames, staged, chunk_days=150)
    assert sum(r.inserted_rows for r in runs) == clean.count()
    for a, b in zip(runs, runs[1:]):
        assert (b.chunk.start - a.chunk.end).days == 1
    assert runs[0].chunk.start == bounds[0] and runs[-1].chunk.end == bounds[1]
    assert _facts(staged) == _facts(full)


def test_restart_after_partial_facts(spark, inputs, tmp_path):
    frames, clean, raw, bounds = inputs
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    load.merge_dimensions(wh, clean)
    chunk = load.next_chunk(clean, None, 0, bounds)
    partial = load.chunk_facts(wh, clean, chunk).where(F.pmod(F.xxhash64("source_row_key"), F.lit(3)) == 0)
    kept = load.append_facts(wh, partial)
    assert 0 < kept < clean.count() and wh.watermark() is None
    rerun = load.incremental_load(spark, frames, wh, 0, "test", clean, raw, bounds)
    assert rerun.inserted_rows == clean.count() - kept
    uninterrupted = Warehouse(spark, str(tmp_path / "uninterrupted")).init()
    load.incremental_load(spark, frames, uninterrupted, 0, "test", clean, raw, bounds)
    assert _facts(wh) == _facts(uninterrupted)
    assert load.incremental_load(spark, frames, wh, 0, "test", clean, raw, bounds).inserted_rows == 0


def test_keys_do_not_depend_on_partitioning(spark, small_dir):
    frames = tables.read_raw_sources(spark, small_dir)
    a = cleaning.keyed_lines(frames).select("source_row_key")
    shuffled = [f.repartition(7) for f in frames]
    b = cleaning.keyed_lines(shuffled).select("source_row_key")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_failed_check_blocks_the_load(spark, tmp_path):
    # Made-up lines whose invoice dates cannot be parsed: a required value is missing.
    lines = spark.createDataFrame(
        [("1", "A", "x", "1", "not a date", "1.00", None, "UK", "f.csv")],
        "Invoice string, StockCode string, Description string, Quantity string, InvoiceDate string, "
        "UnitPrice string, CustomerID string, Country string, export_file string")
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    r = load.incremental_load(spark, [lines], wh, 0, "test")
    assert r.status == "failed" and "required_fact_values_present" in r.error_message
    assert wh.read("fact_sales").count() == 0 and wh.watermark() is None
    assert load.run_log_view(wh).first().status == "failed"


def test_dimension_merge_is_idempotent(spark, inputs, tmp_path):
    _, clean, _, _ = inputs
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    load.merge_dimensions(wh, clean)
    before = {t: sorted(tuple(r) for r in wh.read(t).collect())
              for t in ["dim_product", "dim_customer", "dim_date", "dim_location"]}
    load.merge_dimensions(wh, clean)
    after = {t: sorted(tuple(r) for r in wh.read(t).collect()) for t in before}
    assert before == after


def test_upserts(spark):
    stored = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    batch = spark.createDataFrame([("a", None, "z"), ("c", 3, "q")], "k string, v int, w string")
    ignored = sorted(tuple(r) for r in merge.upsert_ignore(stored, batch, ["k"]).collect())
    assert ignored == [("a", 1, "x"), ("b", 2, "y"), ("c", 3, "q")]
    updated = sorted(tuple(r) for r in merge.upsert_update(stored, batch, ["k"], ["v"]).collect())
    assert updated == [("a", None, "x"), ("b", 2, "y"), ("c", 3, "q")]
    empty = spark.createDataFrame([], "k string, v int, w string")
    assert sorted(tuple(r) for r in merge.upsert_ignore(stored, empty, ["k"]).collect()) == [("a", 1, "x"), ("b", 2, "y")]


def test_stored_facts_hold_their_line_instead_of_the_row_key(spark, small_dir, tmp_path):
    clean = entrypoints.clean(spark, small_dir)
    wh = Warehouse(spark, str(tmp_path / "keys")).init()
    load.append_facts(wh, merge.stamped(star.fact_sales(clean, with_line=True)))
    assert spark.read.parquet(wh.current_path("fact_sales")).where("source_row_key is not null").isEmpty()
    keys = clean.select("source_row_key")
    stored = wh.read("fact_sales").select("source_row_key")
    assert stored.count() == keys.count() and keys.exceptAll(stored).isEmpty()
