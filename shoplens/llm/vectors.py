"""Near-duplicate embeddings by an exact range join on cosine similarity.

On unit vectors a cosine bound is a distance bound, so the vectors lie in a
metric space. Pivots drawn from the data cut it into cells. By the triangle
inequality a vector can only have partners in a cell if its distances to the
two pivots differ by no more than the join radius allows; it is copied to those
cells, and each cell is joined alone. Vectors that are copies of each other are
compared once.

In a cell the home vectors come in blocks of bounded size that stay in memory,
and all vectors of the cell pass by. How many cells a vector is copied to
depends on how clustered the data is: vectors without clusters in many
dimensions reach nearly all cells, and the join then compares all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import staged
from shoplens.llm.components import components

MAX_PIVOTS = 256
VECTORS_PER_PIVOT = 8_192
BLOCK_ROWS = 4_096
ROUNDING = 1e-9


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of a list column scaled to length one in double precision."""
    rows = np.asarray(column.flatten(), np.float64).reshape(-1, width)
    # Scaling by the largest component first keeps squares of extreme values finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _join_width(distinct: DataFrame, width: int, n: int, min_cosine: float) -> DataFrame:
    """Links among distinct vectors of one length: see `range_join`."""
    count = int(min(MAX_PIVOTS, max(1, -(-n // VECTORS_PER_PIVOT))))
    sample = (distinct.orderBy(F.xxhash64("node"), "node").limit(count).select("embedding").collect())
    pivots = unit_rows(pa.array([r[0] for r in sample], pa.list_(pa.float64())), width)
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    radius = float(np.sqrt(2 - 2 * min_cosine))

    def home(rows: np.ndarray) -> np.ndarray:
        return (rows @ pivots.T).argmax(axis=1)

    def sizes(batches):
        total = np.zeros(count, np.int64)
        for batch in batches:
            total += np.bincount(home(unit_rows(batch.column(0), width)), minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count)), pa.array(total)], names=["cell", "n"])

    cells = {r["cell"]: r["n"] for r in distinct.select("embedding").mapInArrow(sizes, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    blocks = np.array([max(1, -(-cells.get(i, 0) // BLOCK_ROWS)) for i in range(count)])
    first_block = np.r_[0, np.cumsum(blocks)]

    def deal(batches):
        for batch in batches:
            rows = unit_rows(batch.column("embedding"), width)
            cosines = rows @ pivots.T
            own = cosines.argmax(axis=1)
            node = np.asarray(batch.column("node"))
            block = first_block[own] + node % blocks[own]
            yield _dealt(batch, np.arange(len(rows)), block, 0)
            away = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            nearest = away[np.arange(len(rows)), own][:, None]
            near = away - nearest <= 2 * radius + ROUNDING
            # The plane halfway between two pivots bounds the distance more closely.
            gap = np.where(apart[own] > 0, apart[own], 1)
            near &= (away ** 2 - nearest ** 2) / (2 * gap) <= radius + ROUNDING
            near[np.arange(len(rows)), own] = True
            for cell in np.flatnonzero(near.any(axis=0)):
                which = np.flatnonzero(near[:, cell])
                for b in range(first_block[cell], first_block[cell + 1]):
                    yield _dealt(batch, which, np.full(len(which), b), 1)

    def join(batches):
        block, home_nodes, home_rows = -1, np.zeros(0, np.int64), np.zeros((0, width))
        links, label = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def finish():
            inside = label != np.arange(len(label))
            yield _found(home_nodes, home_nodes, links)
            yield _found(home_nodes[inside], home_nodes[label[inside]], None)

        for batch in batches:
            keys = np.asarray(batch.column("block")) * 2 + np.asarray(batch.column("guest"))
            cuts = np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                if low == high:
                    continue
                part = batch.slice(low, high - low)
                nodes, rows = np.asarray(part.column("node")), unit_rows(part.column("embedding"), width)
                if keys[low] // 2 != block:
                    yield from finish()
                    block = keys[low] // 2
                    home_nodes, home_rows = np.zeros(0, np.int64), np.zeros((0, width))
                    links, label = np.zeros(0, np.int64), np.zeros(0, np.int64)
                if keys[low] % 2 == 0:
                    home_nodes, home_rows = np.r_[home_nodes, nodes], np.r_[home_rows, rows]
                    links, label = np.zeros(len(home_nodes), np.int64), np.arange(len(home_nodes))
                    continue
                copies = np.asarray(part.column("copies"))
                for at in range(0, len(nodes), 1024):
                    guests = slice(at, at + 1024)
                    guest, mine = np.nonzero(rows[guests] @ home_rows.T >= min_cosine)
                    same = nodes[guests][guest] == home_nodes[mine]
                    guest, mine = guest[~same], mine[~same]
                    if not len(guest):
                        continue
                    links += np.bincount(mine, weights=copies[guests][guest],
                                         minlength=len(home_nodes)).astype(np.int64)
                    # One link out of the block for each guest; its partners here are joined to each other.
                    head = np.r_[True, guest[1:] != guest[:-1]]
                    anchor = mine[head][np.cumsum(head) - 1]
                    label = _merge(label, anchor, mine)
                    yield _found(nodes[guests][guest[head]], home_nodes[mine[head]], None)
        yield from finish()

    return (distinct.mapInArrow(deal, "block long, guest int, node long, copies long, embedding array<float>"
                                if dict(distinct.dtypes)["embedding"] == "array<float>" else
                                "block long, guest int, node long, copies long, embedding array<double>")
            .repartition(int(first_block[-1]), "block").sortWithinPartitions("block", "guest")
            .mapInArrow(join, "a long, b long, links long"))


def _dealt(batch: pa.RecordBatch, which: np.ndarray, block: np.ndarray, guest: int) -> pa.RecordBatch:
    rows = batch.take(pa.array(which))
    return pa.RecordBatch.from_arrays(
        [pa.array(block), pa.array(np.full(len(which), guest, np.int32)), rows.column("node"),
         rows.column("copies"), rows.column("embedding")],
        names=["block", "guest", "node", "copies", "embedding"])


def _found(a: np.ndarray, b: np.ndarray, links: np.ndarray | None) -> pa.RecordBatch:
    counts = pa.nulls(len(a), pa.int64()) if links is None else pa.array(links)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), counts], names=["a", "b", "links"])


def _merge(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked indexes the smallest label that they reach."""
    label = label.copy()
    while True:
        a, b = label[left], label[right]
        if (a == b).all():
            return label
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not (label[label] == label).all():
            label = label[label]


def range_join(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Link all vectors with a cosine of at least `min_cosine`, and group them.

    Takes vec_id and embedding. Returns one row per input row: vec_id, n_links
    (other vectors linked directly), component_id (smallest vec_id reachable,
    itself included) and kept (vec_id = component_id). Null and zero vectors and
    those with null or non-finite components link with nothing; vectors of
    different lengths do not link. Rows are compared by their vectors alone, so
    rows that share a vec_id, or have none, are vectors of their own; only a group
    without any vec_id has a null component_id.
    """
    usable = (F.size("embedding") > 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = staged(rows.filter("usable").groupBy("embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    found = None
    widths = distinct.groupBy(F.size("embedding").alias("width")).count().orderBy("width").collect()
    for width, n in widths:
        part = _join_width(distinct.filter(F.size("embedding") == width), width, n, min_cosine)
        found = part if found is None else found.union(part)
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    if found is None:
        return alone
    found = staged(found, "vector-links")
    groups = components(found.filter("links is null").select("a", "b"))
    # Only linked vectors take their name from a group.
    names = (groups.join(distinct.select("node", "first"), "node").groupBy("component")
             .agg(F.min("first").alias("name")))
    totals = (distinct.join(found.filter("links is not null").select(F.col("a").alias("node"), "links"), "node")
              .join(groups.join(names, "component"), "node", "left")
              .select("embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("name", "first").alias("component_id")))
    linked = (rows.join(totals, (rows.embedding == totals.embedding) & rows.usable, "left")
              .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
