"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte goes when it is covered by a string of `length` bytes that also starts
earlier. Equal strings must meet on one machine, though no machine can hold the
corpus. So every window of `length` bytes is dealt by the smallest hash among
its 24-byte grams, and neighbouring windows with the same smallest hash travel
as one segment.

Segments that are copies of each other are kept once, with their first place.
Where different segments share a hash, their texts go into a run-length index:
a Burrows-Wheeler transform cut into runs, each with the place of its first
string. A segment is streamed through the index from its end; every step gives
the row of the text from there on, whose run says whether the same `length`
bytes start earlier. Only where one hash has more segments than an index should
hold are their windows compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import mix, ranges, slices, staged, text_buffer

GRAM = 24
LENGTH = 100
# Windows hashed at once.
PIECE = 1 << 18
# Segments that a task holds before it sends them on.
HELD_SEGMENTS = 1 << 18
# Bytes of text whose segments share a bucket, about.
BUCKET_TEXT = 8 << 20
# Text indexed at once; a group of segments with one hash is never cut.
INDEX_BYTES = 1 << 18
# Segments with one hash and more text than this are compared window by window.
CROWD_BYTES = 1 << 18
END = 255  # occurs in no UTF-8 text
# The place of a byte also says which text it is from, in case a document id repeats.
PLACE_BITS = 40
PLACE_MASK = (1 << PLACE_BITS) - 1
FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))


# Set in a segment's number of windows if it holds its smallest gram twice,
# and so perhaps a window twice.
TWICE = 1 << 40


def window_hashes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every gram, and for every window of `length` bytes the smallest of them."""
    n = len(data) - GRAM + 1
    data = np.ascontiguousarray(data)
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    gram = low = mix(words[:n] * np.uint64(0xC2B2AE3D27D4EB4F) + words[8: 8 + n] * np.uint64(0x165667B19E3779F9)
              + words[16: 16 + n] * np.uint64(0x27D4EB2F165667C5))
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span:])
    return gram, low


def near_repeats(gram: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
    """Which of `keys` occur among the hashes twice within `width` places."""
    table = np.zeros(1 << 20, bool)
    table[keys >> np.uint64(44)] = True
    place = np.flatnonzero(table[gram >> np.uint64(44)])
    place = place[np.argsort(gram[place], kind="stable")]
    again = (gram[place][1:] == gram[place][:-1]) & (np.diff(place) <= width)
    return np.isin(keys, gram[place[1:][again]])


_powers: dict[str, np.ndarray] = {}


def _power(name: str, factor: np.uint64, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(n, factor, np.uint64)
        steps[:1] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of one text: smallest hash, content hash, first window, number of windows and TWICE."""
    out = []
    for at in range(0, max(len(data) - length + 1, 0), PIECE):
        part = data[at: at + PIECE + length - 1]
        gram, low = window_hashes(part, length)
        first = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
        count = np.diff(np.r_[first, len(low)])
        sums = np.r_[np.uint64(0), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _power("up", FACTOR, len(part)))]
        content = (sums[first + count + length - 1] - sums[first]) * _power("down", INVERSE, len(part))[first]
        twice = near_repeats(gram, low[first], length - GRAM + 1)
        out.append((low[first], mix(content ^ count.astype(np.uint64)), first + at, count + twice * TWICE))
    if not out:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def repeated(key: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order segments by hash, content and place; say which are copies of the one before.

    A segment that is listed twice, as part of a repeated row, counts once.
    """
    order = np.lexsort((place & PLACE_MASK, doc, content, key))
    twice = np.ones(max(len(order) - 1, 0), bool)
    for x in (key, content, doc, place):
        twice &= x[order][1:] == x[order][:-1]
    order = order[~np.r_[False, twice][: len(order)]]
    same = np.r_[False, (key[order][1:] == key[order][:-1]) & (content[order][1:] == content[order][:-1])]
    return order, same[: len(order)]


@dataclass
class RunIndex:
    """A text's Burrows-Wheeler transform in runs.

    A run ends where the byte before the suffixes changes, or where the next
    suffix has other first bytes. `leads` is the row to which the step to the
    preceding byte takes the run's first row, `earliest` the first place of the
    string that its suffixes begin with.
    """
    starts: np.ndarray
    leads: np.ndarray
    earliest: np.ndarray

    @staticmethod
    def build(text: np.ndarray, length: int) -> tuple[RunIndex, np.ndarray]:
        """The index, and the row of every suffix that begins with END."""
        rank, head = suffix_ranks(text, length)
        n = len(text)
        place = np.empty(n, np.int64)
        place[rank] = np.arange(n)
        before = text[place - 1]
        string = head[place]
        other = np.r_[True, string[1:] != string[:-1]]
        begins = np.flatnonzero(other)
        first = np.minimum.reduceat(place, begins)[np.cumsum(other) - 1]
        cut = other | np.r_[True, before[1:] != before[:-1]] | (place == 0) | np.r_[False, place[:-1] == 0]
        starts = np.flatnonzero(cut)
        return RunIndex(starts, rank[place[starts] - 1], first[starts]), rank[text == END]

    def stream(self, rows: np.ndarray, steps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Walk back from `rows`, each for its number of steps; yields who moved and the earliest places."""
        alive = np.arange(len(rows))
        rows, step = rows.copy(), 0
        while True:
            alive = alive[steps[alive] > step]
            if not len(alive):
                return
            run = np.searchsorted(self.starts, rows[alive], "right") - 1
            rows[alive] += self.leads[run] - self.starts[run]
            step += 1
            run = np.searchsorted(self.starts, rows[alive], "right") - 1
            yield alive, self.earliest[run]


def suffix_ranks(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank of every suffix, and a number that suffixes with equal first `length` bytes share.

    Prefix doubling from eight bytes on; only suffixes that are still tied are sorted again.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = order[~(new & np.r_[new[1:], True])]
    known, head = 8, None
    while len(tied) or head is None:
        if head is None and 2 * known > length:
            # The first `length` bytes are two overlapping strings of `known` bytes.
            shift = length - known
            after = np.full(n, -1, np.int64)
            after[: n - shift] = rank[shift:]
            head = rank * (n + 1) + after + 1
            if not len(tied):
                break
        after = tied + known
        key = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)], -1) + 1
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        group = rank[tied]
        index = np.arange(len(tied))
        start = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], index, 0)) if len(tied) else index
        new = np.r_[True, key[1:] != key[:-1]][: len(tied)]
        same = np.maximum.accumulate(np.where(new, index, 0)) if len(tied) else index
        rank[tied] = group + same - start
        tied = tied[~(new & np.r_[new[1:], True][: len(tied)])]
        known *= 2
    return rank, head


def earlier_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For texts in order of place: the windows of each that also start earlier, in it or before."""
    text = np.frombuffer(b"".join(x + b"\xff" for x in texts), np.uint8)
    index, rows = RunIndex.build(text, length)
    ends = np.flatnonzero(text == END)
    sizes = np.array([len(x) for x in texts])
    found = np.zeros(len(text), bool)
    for step, (who, earliest) in enumerate(index.stream(rows, sizes), 1):
        if step >= length:
            found[ends[who] - step] = earliest < ends[who] - step
    return [np.flatnonzero(found[e - n: e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]


SPAN = "kind int, doc_id long, place long, windows long, key long"
ARRAYS = ("key", "content", "doc", "place", "windows")


def _spans(kind: int, doc, place, windows, key=None) -> pa.RecordBatch:
    key = np.zeros(len(doc), np.int64) if key is None else key.view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(doc), kind, np.int32)), pa.array(doc), pa.array(place), pa.array(windows % TWICE), pa.array(key)],
        names=["kind", "doc_id", "place", "windows", "key"])


COPY, OPEN = 0, 1
NO_ID = np.iinfo(np.int64).min


def _row(bucket: int, settled: int, values: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int64()), pa.array([settled], pa.int32()),
         *(pa.array([values[k].tobytes() if k in values else b""], pa.binary()) for k in ARRAYS)],
        names=["bucket", "settled", *ARRAYS])


def _send(held: list[tuple], bucket_bits: int) -> Iterator[pa.RecordBatch]:
    """Pack segments by the bucket of their hash.

    Copies among them are settled here, so a passage in very many documents is
    dealt once for each batch of segments.
    """
    values = {k: np.concatenate(x) for k, x in zip(ARRAYS, zip(*held, strict=True), strict=True)}
    order, same = repeated(*(values[k] for k in ARRAYS[:4]))
    again, order = order[same], order[~same]
    # Segments are known by their smallest hashes, which crowd near zero until they are mixed.
    bucket = (mix(values["key"][order]) >> np.uint64(64 - bucket_bits)).astype(np.int64)
    dealt = np.argsort(bucket, kind="stable")
    order, bucket = order[dealt], bucket[dealt]
    cuts = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(bucket)]
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        yield _row(bucket[a], 0, {k: v[order[a:b]] for k, v in values.items()})
    if len(again):
        yield _row(int(again[0]) % (1 << bucket_bits), 1, {k: values[k][again] for k in ARRAYS[2:]})


def _settle(bucket: list[dict]) -> Iterator[pa.RecordBatch]:
    """Find copies among all segments of a bucket, and those whose hash different segments share."""
    key, content, doc, place, windows = (
        np.concatenate([np.frombuffer(r[k], np.uint64 if k in ("key", "content") else np.int64) for r in bucket])
        for k in ARRAYS)

    def alike(order):
        same = key[order][1:] == key[order][:-1]
        return np.r_[False, same][: len(order)] | np.r_[same, False][: len(order)] | (windows[order] >= TWICE)

    # Most hashes occur once, in one place, and are done with.
    order = np.argsort(key)
    use = order[alike(order)]
    key, content, doc, place, windows = (x[use] for x in (key, content, doc, place, windows))
    order, same = repeated(key, content, doc, place)
    yield _spans(COPY, *(x[order[same]] for x in (doc, place, windows)))
    order = order[~same]
    order = order[alike(order)]
    yield _spans(OPEN, *(x[order] for x in (doc, place, windows, key)))


def _sorted_out(dealt: DataFrame) -> DataFrame:
    def sort_out(batches):
        held: list[dict] = []
        for batch in batches:
            for i in range(batch.num_rows):
                r = batch.slice(i, 1).to_pylist()[0]
                if r["settled"]:
                    yield _spans(COPY, *(np.frombuffer(r[k], np.int64) for k in ARRAYS[2:]))
                    continue
                if held and held[-1]["bucket"] != r["bucket"]:
                    yield from _settle(held)
                    held = []
                held.append(r)
        if held:
            yield from _settle(held)

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(sort_out, SPAN)


DEALT = "bucket long, settled int, " + ", ".join(f"{k} binary" for k in ARRAYS)


def segment_copies(docs: DataFrame, length: int, bucket_bits: int) -> DataFrame:
    """Deal all segments by their hash and sort them out.

    Returns segments of kind COPY, whose windows all start earlier elsewhere, and
    of kind OPEN, the first of their content but with a hash that others share.
    """
    def cut(batches):
        held: list[tuple] = []
        size = 0
        for batch in slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            ids, tags = np.asarray(batch.column("doc_id")), np.asarray(batch.column("tag"))
            for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                if b - a >= length:
                    key, content, first, count = segments(data[a:b], length)
                    held.append((key, content, np.full(len(key), ids[i]), first + (tags[i] << PLACE_BITS), count))
                    size += len(key)
            if size > HELD_SEGMENTS:
                yield from _send(held, bucket_bits)
                held, size = [], 0
        if held:
            yield from _send(held, bucket_bits)

    return _sorted_out(docs.mapInArrow(cut, DEALT))


def window_digests(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit digests of every window of `length` bytes."""
    n = len(data) - length + 1
    value = data.astype(np.uint64)
    found = []
    for x in (value + np.uint64(1), mix(value + np.uint64(1))):
        sums = np.r_[np.uint64(0), np.cumsum(x * _power("up", FACTOR, len(data)))]
        found.append(mix((sums[length:] - sums[:n]) * _power("down", INVERSE, len(data))[:n]))
    return found[0], found[1]


def _crowded(texts: DataFrame, length: int, bucket_bits: int) -> DataFrame:
    """Earlier windows among segments whose hash is too common to index them together.

    A boilerplate line has another neighbour in every document, and all those
    edges share a hash. Their windows are dealt one by one, by their digests.
    """
    def cut(batches):
        held: list[tuple] = []
        size = 0
        for batch in slices(batches, "text", PIECE):
            data, offsets = text_buffer(batch.column("text"))
            for doc, place, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("place").to_pylist(),
                                        offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                key, content = window_digests(data[a:b], length)
                held.append((key, content, np.full(len(key), doc), place + np.arange(len(key)),
                             np.ones(len(key), np.int64)))
                size += len(key)
            if size > HELD_SEGMENTS:
                yield from _send(held, bucket_bits)
                held, size = [], 0
        if held:
            yield from _send(held, bucket_bits)

    return _sorted_out(texts.mapInArrow(cut, DEALT)).filter(F.col("kind") == COPY)


def _open_texts(docs: DataFrame, open_segments: DataFrame, length: int) -> DataFrame:
    """Texts of the open segments, and whether their hash is crowded."""
    crowds = (open_segments.groupBy("key").agg(F.sum(F.col("windows") + length - 1).alias("bytes"))
              .filter(F.col("bytes") > CROWD_BYTES).select("key", F.lit(True).alias("crowded")))
    marked = open_segments.join(crowds, "key", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    wanted = marked.groupBy("doc_id", F.shiftrightunsigned("place", PLACE_BITS).alias("tag")).agg(
        F.collect_list("place").alias("places"), F.collect_list("windows").alias("windows"),
        F.collect_list("key").alias("keys"), F.collect_list("crowded").alias("crowded"))

    def fetch(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            places, windows, keys, crowded = (batch.column(k) for k in ("places", "windows", "keys", "crowded"))
            counts = np.asarray(places.value_lengths())
            places, windows, keys = (np.asarray(x.flatten()) for x in (places, windows, keys))
            begin = np.repeat(offsets[:-1], counts) + (places & PLACE_MASK)
            size = windows + length - 1
            data = data[ranges(begin, size)]
            bounds = np.r_[0, np.cumsum(size)].astype(np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.repeat(np.asarray(batch.column("doc_id")), counts)), pa.array(places),
                 crowded.flatten(), text], names=["key", "doc_id", "place", "crowded", "text"])

    texts = docs.join(wanted, ["doc_id", "tag"]).select("doc_id", "text", "places", "windows", "keys", "crowded")
    return texts.mapInArrow(fetch, "key long, doc_id long, place long, crowded boolean, text binary")


def _indexed(texts: DataFrame, length: int) -> DataFrame:
    """Earlier windows of segments, found with run-length indexes of those that share a hash."""
    def search(batches):
        held: list[pa.RecordBatch] = []
        size = 0

        def run(rows: pa.Table):
            doc, place = np.asarray(rows.column("doc_id")), np.asarray(rows.column("place"))
            order = np.lexsort((place & PLACE_MASK, doc))
            # A repeated row brings its segments again.
            again = (doc[order][1:] == doc[order][:-1]) & (place[order][1:] == place[order][:-1])
            order = order[~np.r_[False, again]]
            texts = rows.column("text").to_pylist()
            found = earlier_windows([texts[i] for i in order.tolist()], length)
            spans = []
            for i, windows in zip(order.tolist(), found, strict=True):
                if len(windows):
                    first = np.flatnonzero(np.r_[True, np.diff(windows) > 1])
                    count = np.diff(np.r_[first, len(windows)])
                    spans.append((np.full(len(first), doc[i]), place[i] + windows[first], count))
            if spans:
                yield _spans(COPY, *(np.concatenate(x) for x in zip(*spans, strict=True)))

        for batch in slices(batches, "text", INDEX_BYTES):
            held.append(batch)
            size += batch.column("text").nbytes
            if size >= INDEX_BYTES:
                rows = pa.Table.from_batches(held).combine_chunks()
                keys = np.asarray(rows.column("key"))
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield from run(rows.slice(0, whole))
                    held = rows.slice(whole).to_batches()
                    size = sum(x.column("text").nbytes for x in held)
        if held:
            yield from run(pa.Table.from_batches(held))

    return (texts.select("key", "doc_id", "place", "text").repartition("key").sortWithinPartitions("key")
            .mapInArrow(search, SPAN))


RESULTS = ("n_bytes", "n_removed", "removed", "kept")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same
    document; strings are compared as they are in the input, and never reach over
    the end of a document. In place of `text` the result has n_bytes, n_removed,
    `removed` (start and end of each removed run, one after the other) and `kept`,
    the remaining bytes, which may hold parts of a character. Other columns pass
    through, unless they have the name of a result.

    Null and empty texts stay empty. A null doc_id comes before all others. Rows
    that repeat a doc_id count as the same document, so only their earlier
    places count; equal rows are treated alike, as one.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", *RESULTS)]
    rows = docs.select(F.struct(*others).alias("row"),
                       F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("tag", F.shiftrightunsigned(F.xxhash64("text"), PLACE_BITS))
    source = rows.select("doc_id", "text", "tag")
    total = source.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    bits = max(4, int(total // BUCKET_TEXT).bit_length())
    found = staged(segment_copies(source, length, bits), "segments")
    texts = staged(_open_texts(source, found.filter(F.col("kind") == OPEN), length), "open-segments")
    spans = (found.filter(F.col("kind") == COPY)
             .union(_indexed(texts.filter(~F.col("crowded")), length))
             .union(_crowded(texts.filter("crowded"), length, bits)))
    by_doc = spans.groupBy("doc_id", F.shiftrightunsigned("place", PLACE_BITS).alias("tag")).agg(
        F.collect_list("place").alias("places"), F.collect_list("windows").alias("windows"))

    def remove(batches):
        for batch in slices(batches, "text"):
            data, offsets = text_buffer(batch.column("text"))
            places, windows = batch.column("places"), batch.column("windows")
            counts = np.asarray(places.value_lengths().fill_null(0))
            begin = np.repeat(offsets[:-1], counts) + (np.asarray(places.flatten()) & PLACE_MASK)
            end = begin + np.asarray(windows.flatten()) + length - 1
            cover = np.cumsum(np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[:-1] > 0
            kept = data[~cover]
            before = np.r_[0, np.cumsum(cover)]
            removed = before[offsets[1:]] - before[offsets[:-1]]
            size = np.diff(offsets)
            # Runs end at the end of a document too.
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            starts = np.flatnonzero(cover & (edge[:-1] | ~np.r_[False, cover[:-1]]))
            ends = np.flatnonzero(cover & (edge[1:] | ~np.r_[cover[1:], False])) + 1
            owner = np.searchsorted(offsets, starts, "right") - 1
            pairs = np.stack([starts - offsets[owner], ends - offsets[owner]], axis=1).ravel()
            bounds = np.r_[0, np.cumsum(2 * np.bincount(owner, minlength=len(size)))].astype(np.int32)
            kept_bounds = np.r_[0, np.cumsum(size - removed)].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(size), pa.array(removed),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(pairs)),
                 pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(kept_bounds), pa.py_buffer(kept)])],
                names=["row", *RESULTS])

    schema = T.StructType([rows.schema["row"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()),
                           T.StructField("removed", T.ArrayType(T.LongType())), T.StructField("kept", T.BinaryType())])
    return (rows.join(by_doc, ["doc_id", "tag"], "left").select("row", "text", "places", "windows")
            .mapInArrow(remove, schema).select("row.*", *RESULTS))
