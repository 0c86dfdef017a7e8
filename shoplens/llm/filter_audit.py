"""What each quality filter removes, in every order in which the filters could run.

A document's failures are one bit mask. Spark counts the masks of each part of
the corpus; a decision diagram then holds the counts, one level per filter, and
equal branches are stored once. Following the branch of passing documents from
the top gives what every filter removes and what it leaves. Two neighbouring
levels are swapped to get the next order, so that all orders are visited
without counting again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import prepare

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PCT = 50
MAX_CAPITALS_PCT = 3
MARKS = b"#$%&*|"

CAPITALS = bytes(range(65, 91))
# In UTF-8 these bytes continue a character that another byte began.
CONTINUATION = bytes(range(0x80, 0xC0))


def failures(text: bytes) -> int:
    """Bits of the filters A to D that a text fails, A being the lowest.

    A: too few words. B: too few different words. C: too many capitals among
    all characters. D: holds a mark of markup or junk. An empty text fails A alone.
    """
    words = text.split()
    characters = len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PCT * len(words),
              100 * capitals > MAX_CAPITALS_PCT * characters, len(text.translate(None, MARKS)) < len(text))
    return sum(1 << i for i, x in enumerate(failed) if x)


def checked_texts(docs: DataFrame, part: str) -> DataFrame:
    """(doc_id, part, failed, digest) of every whole text; a null text is empty, a null part too."""
    source = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([*source.schema.fields[:2], T.StructField("failed", T.IntegerType()),
                           T.StructField("digest", T.BinaryType())])

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(failures, texts), pa.int32()),
                 pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
                names=schema.names)

    return source.mapInArrow(run, schema)


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """(part, failed, docs, good, toxic): how many documents of each part fail exactly these filters.

    Filter E fails if a smaller `doc_id` has the same text anywhere in the table.
    A row whose `doc_id` is null is neither smaller nor larger than others, and
    rows that share one don't fail for each other. A document is good or toxic if any
    of its labels says so. Copies are merged before they meet, so one text that
    fills a third of the table burdens no task.
    """
    prepare(docs.sparkSession)
    flags = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    kind = ["digest", "part", "failed", "good", "toxic"]
    rows = checked_texts(docs, part).join(flags, "doc_id", "left").na.fill(False, ["good", "toxic"])
    same = rows.groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
    merged = same.groupBy(*kind).agg(
        F.sum("n").alias("docs"), F.coalesce(F.sum(F.when(F.col("doc_id").isNull(), F.col("n"))), F.lit(0)).alias("unnumbered"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"))
    # One text has a row for each part and label here, however many copies there are.
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("unnumbered") + F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    copies = F.col("docs") - F.col("originals")
    split = merged.withColumn("originals", originals).select(
        *kind[1:], F.explode(F.array(F.struct("failed", F.col("originals").alias("n")),
                                     F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"),
                                              copies.alias("n")))).alias("x"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("x.n")).otherwise(0)).cast("long")

    return split.groupBy("part", F.col("x.failed").alias("failed")).agg(
        total(F.lit(True)).alias("docs"), total(F.col("good")).alias("good"), total(F.col("toxic")).alias("toxic"))


class Node(NamedTuple):
    """Documents below a place in the diagram, and its branches for the filter of its level."""

    weight: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """Counts of failure masks as a decision diagram whose levels can be swapped.

    The top level decides about the first filter. Equal branches are one node.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        self.nodes: dict[tuple, Node] = {}
        zero = (0,) * len(next(iter(counts.values())))
        self.root = self._build(counts, zero, 0, 0)

    def _build(self, counts: dict[int, tuple[int, ...]], zero: tuple[int, ...], level: int, mask: int) -> Node:
        if level == len(self.order):
            weight = counts.get(mask, zero)
            return self.nodes.setdefault(weight, Node(weight))
        return self._node(self._build(counts, zero, level + 1, mask),
                          self._build(counts, zero, level + 1, mask | 1 << level))

    def _node(self, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in self.nodes:
            weight = tuple(a + b for a, b in zip(passed.weight, failed.weight, strict=True))
            self.nodes[key] = Node(weight, passed, failed)
        return self.nodes[key]

    def swap(self, level: int) -> None:
        """Let the filters of `level` and the next one change places."""
        done: dict[int, Node] = {}

        def swapped(node: Node, above: int) -> Node:
            if id(node) not in done:
                a, b = node.passed, node.failed
                done[id(node)] = (
                    self._node(swapped(a, above - 1), swapped(b, above - 1)) if above else
                    self._node(self._node(a.passed, b.passed), self._node(a.failed, b.failed)))
            return done[id(node)]

        self.root = swapped(self.root, level)
        self.order[level: level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """(filter, weight kept, weight removed) along the path of documents that pass."""
        node = self.root
        for i in self.order:
            yield i, node.passed.weight, node.failed.weight
            node = node.passed


def swaps_through_all_orders(n: int) -> Iterator[int]:
    """Places whose neighbours swap, one after the other, to meet every order of `n` items once.

    The last item wanders from end to end; between its walks the others take one step.
    """
    if n < 2:
        return
    others = swaps_through_all_orders(n - 1)
    leftward = True
    while True:
        yield from range(n - 2, -1, -1) if leftward else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + leftward
        leftward = not leftward


REPORT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def all_orders(counts: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """Rows of the report, without the part, for counts (documents, good, toxic) by failure mask."""
    diagram = Diagram(counts, len(FILTERS))
    walks = [(tuple(diagram.order), list(diagram.steps()))]
    for level in swaps_through_all_orders(len(FILTERS)):
        diagram.swap(level)
        walks.append((tuple(diagram.order), list(diagram.steps())))
    failing, alone, overall = {}, {}, dict.fromkeys(range(len(FILTERS)), 0)
    for _, steps in walks:
        failing[steps[0][0]] = steps[0][2][0]
        alone[steps[-1][0]] = steps[-1][2][0]
        for i, _, removed in steps:
            overall[i] += removed[0]
    return [("".join(FILTERS[k] for k in order), step, kept[0], removed[0], failing[i] - removed[0], alone[i],
             removed[1], removed[2], overall[i])
            for order, steps in walks for step, (i, kept, removed) in enumerate(steps, 1)]


def filter_report(counts: DataFrame) -> DataFrame:
    """For every part, order and step: what the filter removes, and what it costs or adds.

    `counts` is that of `failure_counts`. Columns: `kept` and `removed` documents;
    `redundant`, removed earlier though this filter fails them too;
    `unique_fails`, failing no other filter; `good_lost` and `toxic_lost` among
    the removed; `shapley`, the filter's removals summed over all orders. An empty
    table has no parts and no rows.
    """
    schema = T._parse_datatype_string(REPORT)

    def report(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        found = all_orders({r["failed"]: (r["docs"], r["good"], r["toxic"]) for r in rows})
        columns = [[rows[0]["part"]] * len(found), *zip(*found, strict=True)]
        types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    return counts.groupBy("part").applyInArrow(report, schema)
