"""Connected components of a link table too large for one machine.

Rounds of two steps (Kiveris et al., "Connected components in MapReduce and
beyond"): every node points its larger neighbours, then its smaller ones, at
the smallest node it knows. Links turn into stars around the smallest member
in a number of rounds that grows with the logarithm of the longest path. Each
round is a grouped minimum and a join, written to the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import staged


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node among it and them."""
    if larger:
        pairs = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = pairs.groupBy("node").agg(F.min("other").alias("m"))
    least = least.select("node", F.least("node", "m").alias("m"))
    joined = pairs.join(least, "node")
    if larger:
        out = joined.filter("other > node").select(F.col("other").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("other").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return out.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node reachable from it.

    `links` has two integer columns, in any order and with repeats. Returns
    (node, component) for nodes with at least one link to another node; links
    of a node to itself and links with a null say nothing. No links, no rows.
    """
    a, b = links.columns[:2]
    current = staged(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                     .filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    seen = None
    while True:
        summary = current.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)")),
                              F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if not summary[0] or summary == seen:
            break
        seen = summary
        current = staged(_relink(_relink(current, larger=True), larger=False), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
