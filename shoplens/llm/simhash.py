"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each position that is set in over half the hashes
of a document's shingles. Fingerprints within a few bits of each other are
found by a self-join of binary tries: pairs of nodes go down together, the
bits in which they differ add up, and a pair over the budget is dropped with
everything below it.

The tries are dealt over the cluster by the pigeonhole rule: of d + 2 blocks
of bits, two fingerprints that differ in at most d bits have two in common. So
each distinct fingerprint goes to one cell for each pair of blocks, named by the
bits of both, and a cell's trie covers the other bits. With d = 4 that is 15
copies of eight bytes, and about two million cells for each pair of blocks.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import mix, slices, staged, text_buffer, with_results
from shoplens.llm.components import components

SEED = 42
BITS = 64
# Node pairs that stand for no more than this many fingerprint pairs are compared directly.
LEAF_PAIRS = 16
# Node pairs taken down at once, which bounds a task's memory.
FRONTIER = 200_000
# Fingerprints whose cells are joined in one go.
CELL_ROWS = 200_000


def shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """XXH64 of every shingle of the lower-cased text, repeats included."""
    parts = text.lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    joined = b" ".join(parts)
    if len(parts) <= words:
        return np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = len(parts) - words + 1
    pieces = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends[words - 1:].tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, n)


def majority(hashes: np.ndarray) -> int:
    """The bits set in over half the hashes; zero without hashes."""
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at: at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Add `fingerprint`, the 64-bit SimHash of the whole text as a signed number.

    Only A to Z are lower-cased; words are split at ASCII white space. A text of
    fewer words is one shingle; a text without words, or null, has fingerprint 0.
    """
    def work(batches):
        for batch in slices(batches, "__text"):
            data, offsets = text_buffer(batch.column("__text"))
            data = data.tobytes()
            found = [majority(shingle_hashes(data[a:b], shingle_words))
                     for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield batch, [pa.array(np.array(found, np.uint64).view(np.int64))]

    return with_results(docs, text, FINGERPRINT, work)


def _labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable over the pairs (left, right) of 0 .. n - 1."""
    label = np.arange(n)
    while True:
        a, b = label[left], label[right]
        open_ = a != b
        if not open_.any():
            return label
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label = up


def trie_join(cells: np.ndarray, values: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Link values of equal cells that differ in at most `budget` bits.

    `cells` and, within a cell, `values` ascend. Returns each value that is
    linked to a smaller one of its cell, and the smallest that it reaches there.
    """
    n = len(values)
    firsts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if n else np.zeros(0, np.int64)
    lasts = np.r_[firsts[1:], n].astype(np.int64)
    label = np.arange(n)
    # A node is a range of the sorted values; zeros[t] counts the values with bit t clear before each place.
    zeros: dict[int, np.ndarray] = {}

    def split(lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
        if bit not in zeros:
            clear = (values >> np.uint64(bit)) & np.uint64(1) == 0
            zeros[bit] = np.r_[0, np.cumsum(clear)]
        return lo + zeros[bit][hi] - zeros[bit][lo]

    whole = lasts - firsts > 1
    stack = [(BITS - 1, firsts[whole], lasts[whole], firsts[whole], lasts[whole],
              np.zeros(int(whole.sum()), np.int64))]
    while stack:
        bit, alo, ahi, blo, bhi, errors = stack.pop()
        if len(alo) > FRONTIER:
            half = len(alo) // 2
            stack.append((bit, *(x[half:] for x in (alo, ahi, blo, bhi, errors))))
            stack.append((bit, *(x[:half] for x in (alo, ahi, blo, bhi, errors))))
            continue
        small = (ahi - alo) * (bhi - blo) <= LEAF_PAIRS
        if bit < 0:
            # All bits are used up: the values of a pair are linked as they are.
            small[:] = True
        if small.any():
            la, lb = (ahi - alo)[small], (bhi - blo)[small]
            which = np.repeat(np.flatnonzero(small), la * lb)
            offset = np.arange(len(which)) - np.repeat(np.cumsum(la * lb) - la * lb, la * lb)
            width = (bhi - blo)[which]
            i, j = alo[which] + offset // width, blo[which] + offset % width
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
            if near.any():
                label = _join(label, i[near], j[near])
            keep = ~small
            alo, ahi, blo, bhi, errors = (x[keep] for x in (alo, ahi, blo, bhi, errors))
        if not len(alo):
            continue
        amid, bmid = split(alo, ahi, bit), split(blo, bhi, bit)
        same = alo == blo
        below = [(alo, amid, blo, bmid, errors), (amid, ahi, bmid, bhi, errors),
                 (alo, amid, bmid, bhi, errors + 1)]
        cross = ~same
        below.append(tuple(x[cross] for x in (amid, ahi, blo, bmid, errors + 1)))
        alo, ahi, blo, bhi, errors = (np.concatenate(x) for x in zip(*below, strict=True))
        alive = (alo < ahi) & (blo < bhi) & (errors <= budget) & ~((alo == blo) & (ahi - alo == 1))
        if alive.any():
            stack.append((bit - 1, *(x[alive] for x in (alo, ahi, blo, bhi, errors))))
    linked = np.flatnonzero(label != np.arange(n))
    return values[linked], values[label[linked]]


def _join(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of linked indexes, touching only those groups."""
    roots, at = np.unique(np.concatenate([label[i], label[j]]), return_inverse=True)
    merged = roots[_labels(len(roots), at[:len(i)], at[len(i):])]
    new = np.arange(len(label))
    new[roots] = merged
    return new[label]


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Link distinct fingerprints (column `fingerprint`) within `max_distance` bits.

    Returns pairs (a, b) that connect all linked fingerprints of a cell through
    its smallest one, so a cell of n fingerprints gives fewer than n pairs.
    """
    blocks = max_distance + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges[:-1], edges[1:], strict=True)]
    pairs = [a | b for a, b in combinations(masks, 2)]

    def deal(batches):
        for batch in batches:
            prints = np.asarray(batch.column(0)).view(np.uint64)
            for k, mask in enumerate(pairs):
                # Cells whose mixed names are equal are joined as one, which adds no link that isn't true.
                cell = mix((prints & np.uint64(mask)) + np.uint64(k)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column(0)],
                                                 names=["cell", "fingerprint"])

    def join(batches):
        held: list[np.ndarray] = []
        size = 0

        def flush(cells, prints):
            unsigned = prints.view(np.uint64)
            order = np.lexsort((unsigned, cells))
            a, b = trie_join(cells[order], unsigned[order], max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                              names=["a", "b"])

        for batch in batches:
            held.append(np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1))]))
            size += batch.num_rows
            if size >= CELL_ROWS:
                rows = np.concatenate(held, axis=1)
                # The last cell may go on in the next batch.
                cut = int(np.searchsorted(rows[0], rows[0, -1]))
                if cut:
                    yield flush(rows[0, :cut], rows[1, :cut])
                held, size = [rows[:, cut:]], rows.shape[1] - cut
        if size:
            rows = np.concatenate(held, axis=1)
            yield flush(rows[0], rows[1])

    return (prints.select("fingerprint").mapInArrow(deal, "cell long, fingerprint long")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(join, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, fingerprint and component_id, the
    smallest doc_id in the group. Equal fingerprints are compared once, so copies
    cost nothing. Rows with a null doc_id belong to groups but do not name them
    unless the group has no other row. Texts without words share fingerprint 0.
    """
    rows = staged(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    prints = staged(prints, "distinct-fingerprints")
    groups = components(fingerprint_links(prints, max_distance))
    joined = prints.join(groups, prints.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    joined = staged(joined, "fingerprint-groups")
    names = joined.groupBy("group").agg(F.min("first").alias("component_id"))
    named = joined.join(names, "group").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
