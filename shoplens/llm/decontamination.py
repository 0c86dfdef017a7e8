"""Benchmark passages in documents, found within an edit budget.

An item that occurs in a document with at most e edits shares many character
q-grams with it, all near one diagonal: at least m - q + 1 - e * q of them for m
characters (the q-gram lemma). Shared q-grams are counted in overlapping
diagonal bands, bands below that bound are dropped, and the rest are verified
by banded alignment. The filter loses nothing. Short items would match by chance
within an edit or two, so they count only where they stand letter for letter.

Benchmark items are a stated query set. They are sent to the tasks in blocks of
bounded size, and each block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import ranges, slices, texts

Q = 10
# Edits allowed per character of an item.
EDIT_RATE = 0.08
# Items with fewer characters must occur unedited, as whole words.
EDITED_FROM = 40
BLOCK_BYTES = 4 << 20
SLICE = 1 << 20
TABLE_BITS = 21
# Alignments done at once.
BATCH = 2_000
# Shared q-grams counted at once, which bounds memory where a text and an item repeat the same letters.
HITS = 1 << 20

_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def plain(text: str) -> bytes:
    """Lower-case letters and digits, with one blank for whatever stands between them."""
    return b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_FOLD).split())


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes at each place."""
    n = len(data) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    head = np.ndarray((n,), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    tail = data[8: 8 + n].astype(np.uint64) | (data[9: 9 + n].astype(np.uint64) << np.uint64(8))
    head ^= (tail + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return head * np.uint64(0xD6E8FEB86659FD93)


@dataclass
class ItemIndex:
    """All q-grams of a block of items, sorted, with the item and place of each."""
    ids: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edits: np.ndarray
    gram: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def build(ids: list[int], items: list[bytes], edit_rate: float) -> ItemIndex:
        lengths = np.array([len(x) for x in items], np.int64)
        found = [grams(np.frombuffer(x, np.uint8)) for x in items]
        counts = np.array([len(x) for x in found], np.int64)
        gram = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(gram, kind="stable")
        # The budget is such that an item keeps at least one q-gram.
        edits = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - Q) // Q)
        return ItemIndex(np.array(ids, np.int64), np.frombuffer(b"".join(items), np.uint8),
                         np.cumsum(lengths) - lengths, lengths, edits, gram[order],
                         np.repeat(np.arange(len(items)), counts)[order],
                         ranges(np.zeros(len(items), np.int64), counts)[order])

    def table(self) -> np.ndarray:
        seen = np.zeros(1 << TABLE_BITS, bool)
        seen[self.gram >> np.uint64(64 - TABLE_BITS)] = True
        return seen


def candidates(index: ItemIndex, table: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items and diagonals (start of the band) that meet the q-gram bound in `data`."""
    gram = grams(data)
    at = np.flatnonzero(table[gram >> np.uint64(64 - TABLE_BITS)])
    low = np.searchsorted(index.gram, gram[at], "left")
    hits = np.searchsorted(index.gram, gram[at], "right") - low
    total = np.r_[0, np.cumsum(hits)]
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = []
    start = 0
    while start < len(at):
        end = max(start + 1, int(np.searchsorted(total, total[start] + HITS, "right")) - 1)
        hit = ranges(low[start:end], hits[start:end])
        item = index.item[hit]
        diagonal = np.repeat(at[start:end], hits[start:end]) - index.place[hit] + index.lengths[item]
        # Bands twice as wide as the budget, each starting one budget after the last.
        band = diagonal // (index.edits[item] + 1)
        new, n = np.unique(np.concatenate([item * (1 << 40) + band, (item * (1 << 40) + band - 1)[band > 0]]),
                           return_counts=True)
        keys, which = np.unique(np.concatenate([keys, new]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([counts, n]), len(keys)).astype(np.int64)
        # A band that ends before the next place gets no more q-grams.
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        settled = (band + 2) * (index.edits[item] + 1) <= at[end] if end < len(at) else np.ones(len(keys), bool)
        enough = counts >= np.maximum(1, index.lengths[item] - Q + 1 - index.edits[item] * Q)
        found.append(keys[settled & enough])
        keys, counts = keys[~settled], counts[~settled]
        start = end
    keys = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
    item, band = keys >> 40, keys & ((1 << 40) - 1)
    return item, band * (index.edits[item] + 1) - index.lengths[item]


def align(index: ItemIndex, data: np.ndarray, item: np.ndarray, diagonal: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits of each item against the text beside its diagonals, and that place's start and end.

    Column k of a row stands for the text place (item place + diagonal + k); an
    edit moves by at most one column, so twice the band holds every alignment.
    """
    width = int(3 * (index.edits[item].max() + 1)) + 1
    padded = np.concatenate([data, np.zeros(1, np.uint8)])
    columns = np.arange(width)
    far = np.int64(1 << 30)
    start = diagonal - index.edits[item]
    cost = np.zeros((len(item), width), np.int64)
    origin = start[:, None] + columns
    inside = (origin >= 0) & (origin <= len(data))
    cost[~inside] = far
    best = np.full(len(item), far)
    begin, end = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
    longest = int(index.lengths[item].max())
    for i in range(longest + 1):
        done = index.lengths[item] == i
        if done.any():
            k = cost[done].argmin(axis=1)
            rows = np.flatnonzero(done)
            best[rows], begin[rows], end[rows] = cost[rows, k], origin[rows, k], start[rows] + i + k
        if i == longest:
            break
        place = start[:, None] + i + columns
        inside = (place >= 0) & (place < len(data))
        letter = index.data[np.minimum(index.starts[item] + i, len(index.data) - 1)][:, None]
        matched = cost + np.where(inside, padded[np.clip(place, 0, len(data))] != letter, far)
        skipped = np.concatenate([cost[:, 1:], np.full((len(item), 1), far)], axis=1) + 1
        moved = np.concatenate([origin[:, 1:], origin[:, -1:]], axis=1)
        take = skipped < matched
        cost, origin = np.where(take, skipped, matched), np.where(take, moved, origin)
        # Letters only in the text: the cheapest column to the left, plus one for each step.
        level = cost - columns
        lowest = np.minimum.accumulate(level, axis=1)
        source = np.maximum.accumulate(np.where(level == lowest, columns, 0), axis=1)
        cost, origin = lowest + columns, np.take_along_axis(origin, source, axis=1)
    return best, begin, end


LEAK = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("edits", T.IntegerType()), T.StructField("item_chars", T.IntegerType()),
    T.StructField("passage", T.StringType())])


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[bytes]]]:
    """The items that hold a letter or digit, each text once, in blocks of bounded size."""
    rows = (benchmark.filter("text is not null and item_id is not null").groupBy("text")
            .agg(F.min("item_id").alias("item_id")).toLocalIterator())
    ids, items, size = [], [], 0
    for row in rows:
        item = plain(row["text"])
        if not item:
            continue
        ids.append(row["item_id"])
        items.append(item)
        size += len(item)
        if size > BLOCK_BYTES:
            yield ids, items
            ids, items, size = [], [], 0
    if items:
        yield ids, items


def leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Find every benchmark item that occurs in a document within its edit budget.

    Returns doc_id, item_id, edits, item_chars and the passage, letters folded
    and punctuation aside: one row for each item and document, the occurrence
    with the fewest edits. Null and empty texts hold nothing; of items with
    equal texts the smallest item_id is named; repeated documents give repeated
    rows. Items shorter than EDITED_FROM are found only unedited, as whole words.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    found = spark.createDataFrame([], LEAK)
    for ids, items in _blocks(benchmark):
        short = [(i, x) for i, x in zip(ids, items, strict=True) if len(x) < EDITED_FROM]
        long = [(i, x) for i, x in zip(ids, items, strict=True) if len(x) >= EDITED_FROM]
        index = ItemIndex.build([i for i, _ in long], [x for _, x in long], edit_rate)
        found = found.union(source.mapInArrow(_finder(spark.sparkContext.broadcast((index, short))), LEAK))
    return found


def _whole_words(items: list[tuple[int, bytes]]):
    """A function that names the items standing in a folded text as they are, with a blank on each side."""
    if not items:
        return lambda text: []
    named: dict[str, list[tuple[int, bytes]]] = {}
    for item_id, item in items:
        # Bytes as Latin-1 letters keep their places.
        named.setdefault(f" {item.decode('latin-1')} ", []).append((item_id, item))
    automaton = ahocorasick.Automaton()
    for word, same in named.items():
        automaton.add_word(word, same)
    automaton.make_automaton()
    return lambda text: sorted({x for _, same in automaton.iter(f" {text.decode('latin-1')} ") for x in same})


def _finder(shared):
    def find(batches):
        index, short = shared.value
        table = index.table()
        unedited = _whole_words(short)
        # More line breaks than any item has edits, so that no alignment reaches from one document into the next.
        gap = b"\n" * (int(index.edits.max(initial=0)) + 1)
        for batch in slices(batches, "text", SLICE):
            folded = [plain(x) for x in texts(batch.column("text"))]
            ends = np.cumsum([len(x) + len(gap) for x in folded])
            data = np.frombuffer(gap.join([*folded, b""]), np.uint8)
            item, diagonal = candidates(index, table, data)
            doc_ids = batch.column("doc_id").to_pylist()
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for at in range(0, len(item), BATCH):
                part = slice(at, at + BATCH)
                edits, begin, end = align(index, data, item[part], diagonal[part])
                good = np.flatnonzero(edits <= index.edits[item[part]])
                for i in good.tolist():
                    # Its first or last letters may stand for line breaks, its middle does not.
                    doc = int(np.searchsorted(ends, (begin[i] + end[i]) // 2, "right"))
                    last = int(ends[doc]) - len(gap)
                    key = (doc, int(item[part][i]))
                    best[key] = min(best.get(key, (1 << 30, 0, 0)),
                                    (int(edits[i]), max(int(begin[i]), last - len(folded[doc])), min(int(end[i]), last)))
            rows = [{"doc_id": doc_ids[d], "item_id": int(index.ids[k]), "edits": e,
                     "item_chars": int(index.lengths[k]),
                     "passage": data[a:b].tobytes().decode("utf-8", "replace")}
                    for (d, k), (e, a, b) in sorted(best.items())]
            rows += [{"doc_id": doc_ids[d], "item_id": k, "edits": 0, "item_chars": len(item),
                      "passage": item.decode("utf-8", "replace")}
                     for d, text in enumerate(folded) for k, item in unedited(text)]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()),
                ("item_chars", pa.int32()), ("passage", pa.string())]))

    return find
