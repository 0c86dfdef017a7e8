"""Recovery of lines that earlier loads skipped as late.

A load passes over lines dated on or before its watermark, also when their
export file has only just arrived. This job compares everything that the
exports hold with the stored facts and appends what is missing, however old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.operators import cleaning, costing, merge, reconcile, star
from shoplens.plans.load import now, raw_row_count
from shoplens.plans.snapshot import checkpointed
from shoplens.plans.warehouse import Warehouse


def recover_late_lines(wh: Warehouse, exports: list[DataFrame], cost_sources: list[DataFrame]) -> DataFrame:
    """Append the dated clean lines of `exports` that the fact table lacks; returns the appended facts.

    Unit costs are taken over `cost_sources`, as in a full load. New countries get
    location ids first; stored facts and the watermark stay as they are. The
    missing facts are stored before they are appended, so a run that is
    interrupted and repeated appends what is still missing and nothing twice.
    """
    lines = checkpointed(cleaning.dated_lines(cleaning.kept_lines(exports), raw_row_count(exports)), "export-lines")
    cost = checkpointed(costing.unit_cost_from_lines(cleaning.kept_lines(cost_sources)), "unit-costs")
    stored = wh.read("dim_location")
    wh.append("dim_location", star.dim_location(lines, stored).join(stored.select("country"), "country", "left_anti"))
    missing = reconcile.missing_facts(lines, wh.read("fact_sales"), cost, wh.read("dim_location"))
    appended = checkpointed(star.in_date_order(star.without_keys(merge.stamped(missing, now()))), "late-facts")
    wh.append("fact_sales", star.in_date_order(appended))
    return star.with_keys(appended).select(*star.FACT_COLUMNS)
