"""What customers buy together, and what they bring back.

Both start from lines summed to a much smaller table: one row for each product
of an order, and one for each moment at which a customer took or returned a
product. Repeated lines, busy products and busy hours cost no more after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.cleaning import GUEST


def order_items(facts: DataFrame) -> DataFrame:
    """The products of each order, once each: invoice_no and stock_code of all sales lines."""
    return facts.where(~F.col("is_return")).select("invoice_no", "stock_code").dropna().distinct()


def bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with its lift over chance.

    Takes `order_items`. product_a sorts before product_b. Lift is the number of
    shared orders over the number expected if both products were spread over all
    orders independently. Products are numbered in their order, so that a pair is one
    number while it is counted. Pairs are counted inside each task before they are
    shuffled, and adaptive execution splits the tasks of very large orders.
    """
    n = items.select("invoice_no").distinct().count()
    # The ranking window sees each product once, a short list.
    products = items.groupBy("stock_code").agg(F.count("*").alias("orders")).withColumn(
        "number", F.row_number().over(Window.orderBy("stock_code")).cast("long"))
    numbered = items.join(F.broadcast(products.select("stock_code", "number")), "stock_code").select("invoice_no", "number")
    a, b = (numbered.withColumnRenamed("number", x) for x in "ab")
    pairs = (a.join(b, "invoice_no").where("a < b").groupBy(F.expr("shiftleft(a, 32) + b").alias("pair"))
             .agg(F.count("*").alias("shared_orders"))
             .select("shared_orders", F.shiftright("pair", 32).alias("a"), F.expr("pair & 4294967295").alias("b")))
    for x in "ab":
        pairs = pairs.join(F.broadcast(products.toDF(f"product_{x}", f"orders_{x}", x)), x)
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_a", "orders_b", "shared_orders",
                        (F.col("shared_orders") * F.lit(float(n)) / expected).alias("lift"))


def return_tracing(clean: DataFrame) -> DataFrame:
    """Each line that a registered customer returned, with the latest purchase before it.

    units_left is what the customer still has of the product after that moment,
    as far as the lines show; below zero, more came back than was bought. A
    return without a date, or without an earlier purchase, has nulls there.
    """
    key = ["customer_id", "stock_code", "invoice_date"]
    lines = clean.where(F.col("customer_id") != GUEST)
    bought = ~F.col("is_return") & (F.col("quantity") > 0)
    # Dealt by customer and product, lines are in place both to be summed and to be followed in time.
    dealt = (lines.where((F.col("is_return") | bought) & F.col("invoice_date").isNotNull())
             .select(*key, "quantity", "is_return").repartition("customer_id", "stock_code"))
    moments = (dealt.groupBy(*key)
               .agg(F.sum("quantity").alias("units"), F.bool_or(bought).alias("bought"),
                    F.bool_or("is_return").alias("returned")))
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("invoice_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    traced = moments.select(
        *key, "returned", F.max(F.when(F.col("bought"), F.col("invoice_date"))).over(so_far).alias("purchased_at"),
        F.sum("units").over(so_far).alias("units_left")).where("returned").drop("returned")
    return lines.where("is_return").join(traced, key, "left").select(
        "invoice_no", "stock_code", "customer_id", F.col("invoice_date").alias("returned_at"), "quantity", "revenue",
        "purchased_at", F.datediff(F.to_date("invoice_date"), F.to_date("purchased_at")).alias("days_kept"), "units_left")
