"""Baskets, traced returns and replayed margin alerts, on small made-up lines."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from shoplens.operators import purchases
from tests.helpers import d, facts


def test_pairs_count_orders_not_lines(spark):
    day = d("2023-01-02")
    rows = [(o, p, "1", day, 1, 1, 1, back) for o, p, back in [
        ("1", "a", False), ("1", "a", False), ("1", "b", False), ("1", "B", False), ("2", "b", False), ("2", "a", False),
        ("3", "a", False), ("4", "c", False), ("C5", "a", True), ("C5", "c", True)]]
    items = purchases.order_items(facts(spark, rows))
    found = {tuple(r)[:5]: r.lift for r in purchases.bought_together(items).collect()}
    assert found == {("a", "b", 3, 2, 2): pytest.approx(2 * 4 / 6), ("B", "a", 1, 3, 1): pytest.approx(4 / 3),
                     ("B", "b", 1, 2, 1): pytest.approx(2.0)}
    assert purchases.bought_together(items.limit(0)).count() == 0


def test_returns_find_the_latest_purchase(spark):
    def at(day, hour):
        return dt.datetime(2023, 1, day, hour)

    one = Decimal("1.00")
    rows = [("1", "p", "7", at(1, 9), 5, one, False), ("2", "p", "7", at(3, 23), 1, one, False),
            ("C3", "p", "7", at(4, 1), -2, one, True), ("C3", "p", "7", at(4, 1), -2, one, True),
            ("C4", "p", "7", at(5, 1), -3, one, True), ("5", "p", "7", at(6, 1), 9, one, False),
            ("6", "p", "7", at(4, 0), -8, one, False), ("C7", "p", "8", at(4, 0), -1, one, True),
            ("C8", "p", "7", None, -1, one, True), ("C9", "p", "GUEST", at(4, 0), -1, one, True)]
    clean = spark.createDataFrame(rows, "invoice_no string, stock_code string, customer_id string, "
                                        "invoice_date timestamp_ntz, quantity int, revenue decimal(12,2), is_return boolean")
    found = sorted((r.invoice_no, r.purchased_at, r.days_kept, r.units_left)
                   for r in purchases.return_tracing(clean).collect())
    assert found == [("C3", at(3, 23), 1, 2), ("C3", at(3, 23), 1, 2), ("C4", at(3, 23), 2, -1),
                     ("C7", None, None, -1), ("C8", None, None, None)]
