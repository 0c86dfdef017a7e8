"""Aligns the tokens that two tokenizers make of the same documents.

Tokens of both tokenizers cover the same bytes. One pointer runs over the
tokens of each, and the one whose token ends first advances; wherever both
point at once, two tokens are linked, and where both tokens end, a group ends.
All documents of a slice are merged in lockstep: the pointers are NumPy vectors,
a long document has several places in them, and finished places are dropped.

How many documents of the corpus hold a link of two ids says how firmly they
belong together. Tasks number the id pairs of a bundle of documents and send
each pair once with its count; the corpus-wide counts come back to the bundle
by number. So links themselves are never shuffled one by one.
"""

from __future__ import annotations

import functools
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.bpe import byte_symbols
from shoplens.llm.common import ranges, slices, staged, texts, with_results

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Words remembered by a worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 300_000
# Tokens that one place in the pointer vectors merges.
PLACE_TOKENS = 64
# Bytes of text whose id pairs are numbered together.
BUNDLE_BYTES = 16 << 20

TWO_SPACES = re.compile(r"\s\s")
SPACE_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def words_of(text: str) -> list[str]:
    """Cut a text at single spaces between words, which no token of either tokenizer crosses."""
    if TWO_SPACES.search(text) or text[:1].isspace() or text[-1:].isspace():
        return SPACE_BETWEEN_WORDS.split(text)
    return text.split(" ")


class Tokens(NamedTuple):
    """Tokens of many texts in a row: ids, the byte where each ends, and the number of tokens per text."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class Vocabulary:
    """Ids of the words met so far, and the bytes of every token."""

    def __init__(self, token_bytes: list[bytes], encode):
        self.token_bytes, self.encode = token_bytes, encode
        self.lengths = np.array([len(t) for t in token_bytes], np.int64)
        self.clear()

    def clear(self) -> None:
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> list[bytes]:
        """Encode new words, each with a space before it; returns the bytes that their tokens stand for."""
        found = self.encode(words)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, *(np.array(x, np.int32) for x in found)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        return [b"".join(map(self.token_bytes.__getitem__, x)) for x in found]

    def tokens(self, words: np.ndarray, bounds: np.ndarray) -> Tokens:
        """Tokens of texts that are given as numbers of learned words."""
        starts, counts = self.starts[words], self.starts[words + 1] - self.starts[words]
        ids = self.ids[ranges(starts, counts)]
        return Tokens(ids, np.cumsum(self.lengths[ids]), np.diff(np.r_[0, np.cumsum(counts)][bounds]))


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a piece model (B) and links their tokens."""

    def __init__(self, tokenizer: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        bytewise = Tokenizer.from_str(tokenizer)
        bytewise.encode_special_tokens = True  # their strings in a text are plain text
        pieces = SentencePieceProcessor(model_proto=model)
        value = {s: i for i, s in enumerate(byte_symbols())}
        a_bytes = [bytes(value.get(c, 0) for c in bytewise.id_to_token(i)) for i in range(bytewise.get_vocab_size())]
        names = [pieces.id_to_piece(i) for i in range(pieces.vocab_size())]
        b_bytes = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                   for i, name in enumerate(names)]
        # Words can be encoded alone as long as no piece holds a space after another character.
        self.split = (lambda text: [text]) if any("▁" in n.lstrip("▁") for n in names) else words_of
        self.a = Vocabulary(a_bytes, lambda words: [
            e.ids for e in bytewise.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)])
        self.b = Vocabulary(b_bytes, lambda words: pieces.encode(words, num_threads=1))
        self.known: dict[str, int] = {}
        self.whole = np.zeros(0, bool)
        numbers = [str(i) for i in range(max(len(a_bytes), len(b_bytes)))]
        self.written = pa.array([n + mark for mark in ",|;" for n in numbers])
        self.marks = len(numbers)

    def encode(self, documents: list[str]) -> tuple[Tokens, Tokens]:
        """Tokens of all documents; none where the bytes of either tokenizer aren't those of the text."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.a.clear()
            self.b.clear()
            self.whole = np.zeros(0, bool)
        words: list[str] = []
        bounds = [0]
        for text in documents:
            if text:
                words += self.split(text)
            bounds.append(len(words))
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.whole), len(self.whole) + len(new)), strict=True))
            self.whole = np.concatenate([self.whole, np.array([
                a == b == b" " + w.encode() for w, a, b in
                zip(new, self.a.learn(new), self.b.learn(new), strict=True)], bool)])
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        ends = np.array(bounds)
        broken = np.r_[0, np.cumsum(~self.whole[which])][ends]
        sizes = np.where(np.diff(broken) > 0, 0, np.diff(ends))
        which = which[ranges(ends[:-1], sizes)]
        ends = np.r_[0, np.cumsum(sizes)]
        return self.a.tokens(which, ends), self.b.tokens(which, ends)

    def write_groups(self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """Groups of each document as text: ids of A, a bar and ids of B, and a semicolon between groups.

        `last_a` and `last_b` are the tokens that end a group.
        """
        closing_a, closing_b = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        closing_a[last_a] = closing_b[last_b] = 1
        group_a, group_b = np.cumsum(closing_a) - closing_a, np.cumsum(closing_b) - closing_b
        order = np.empty(len(a.ids) + len(b.ids), np.int64)
        order[np.arange(len(a.ids)) + np.r_[0, last_b + 1][group_a]] = a.ids + closing_a * self.marks
        order[np.arange(len(b.ids)) + (last_a + 1)[group_b]] = b.ids + 2 * closing_b * self.marks
        written = self.written.take(pa.array(order))
        _, offsets, data = written.buffers()
        offsets = np.frombuffer(offsets, np.int32)[np.r_[0, np.cumsum(a.counts + b.counts)]].tolist()
        data = memoryview(data) if data is not None else memoryview(b"")
        return [str(data[s: max(s, e - 1)], "ascii") for s, e in zip(offsets, offsets[1:])]


def merge_in_lockstep(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens of A and B, and which links end a group.

    Every vector element is one place: the next tokens of A and B in a run of
    tokens of one document. All places take a step at once.
    """
    first = np.r_[0, np.cumsum(a.counts)]
    runs = -(-a.counts // PLACE_TOKENS)
    at = np.repeat(first[:-1], runs) + ranges(np.zeros(len(runs), np.int64), runs) * PLACE_TOKENS
    stop = np.minimum(at + PLACE_TOKENS, np.repeat(first[1:], runs))
    other = np.searchsorted(b.ends, np.r_[0, a.ends][at], side="right")
    links_a, links_b, cuts = [at[:0]], [at[:0]], [np.zeros(0, bool)]
    while len(at):
        end_a, end_b = a.ends[at], b.ends[other]
        links_a.append(at)
        links_b.append(other)
        cuts.append(end_a == end_b)
        at, other = at + (end_a <= end_b), other + (end_b <= end_a)
        going = at < stop
        at, other, stop = at[going], other[going], stop[going]
    return np.concatenate(links_a), np.concatenate(links_b), np.concatenate(cuts)


@functools.lru_cache(maxsize=1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


ALIGNED = T.StructType([
    T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()),
    T.StructField("n_links", T.LongType()), T.StructField("groups", T.StringType()),
    T.StructField("bundle", T.LongType()), T.StructField("n_pairs", T.IntegerType()),
    T.StructField("links", T.BinaryType()), T.StructField("bundle_pairs", T.ArrayType(T.LongType())),
    T.StructField("bundle_holders", T.ArrayType(T.IntegerType()))])


def packed(numbers: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending numbers of pairs and how often each is linked, compressed."""
    return pa.compress(np.r_[np.diff(numbers, prepend=0), times].astype("<u4").tobytes(), codec="zstd", asbytes=True)


def unpacked(links: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(pa.decompress(links, 8 * n, codec="zstd", asbytes=True), "<u4").astype(np.int64)
    return np.cumsum(values[:n]), values[n:]


class Bundle:
    """Slices of documents whose id pairs are numbered together."""

    def __init__(self):
        self.slices: list[tuple[pa.RecordBatch, list]] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.bytes = 0

    def results(self, number: int):
        pairs, times = np.concatenate(self.pairs), np.concatenate(self.times)
        distinct, numbers, holders = np.unique(pairs, return_inverse=True, return_counts=True)
        ends = np.cumsum(np.concatenate(self.sizes)).tolist()
        spans = iter(zip([0, *ends], ends))
        for k, (batch, columns) in enumerate(self.slices):
            links = [packed(numbers[s:e], times[s:e]) for s, e in (next(spans) for _ in range(batch.num_rows))]
            # The first document carries the list of pairs for all.
            rest = [None] * (batch.num_rows - 1)
            first = [distinct, holders] if k == 0 else [None, None]
            yield batch, [*columns, pa.array([number] * batch.num_rows, pa.int64()),
                          pa.array(self.sizes[k], pa.int32()), pa.array(links, pa.binary()),
                          pa.array([first[0], *rest], pa.list_(pa.int64())),
                          pa.array([first[1], *rest], pa.list_(pa.int32()))]


def align(docs: DataFrame, tokenizer: str, model: str, text: str = "text") -> DataFrame:
    """Add the alignment of each whole text.

    `tokenizer` is the file of the byte-level tokenizer A, `model` that of the
    piece model B; both encode the text with a space before it. New columns:
    numbers of tokens (`n_a`, `n_b`), groups and links; `groups` as text, such as
    "5,17|9;3|4,8"; and what `count_links` needs. A text that is null or empty, or that a
    tokenizer changes, has no tokens, zeros and empty groups. Other columns pass
    through, unless they have the name of a new one; repeated rows stay.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer, encoding="utf-8") as a, open(model, "rb") as b:
        shared = context.broadcast((a.read(), b.read()))

    def work(batches):
        both = aligner(*shared.value)
        base = len(both.b.token_bytes)
        bundle, number = Bundle(), TaskContext.get().partitionId() << 32
        for batch in slices(batches, "__text"):
            documents = texts(batch.column("__text"))
            a, b = both.encode(documents)
            linked_a, linked_b, cuts = merge_in_lockstep(a, b)
            owner = np.repeat(np.arange(len(documents)), a.counts)
            last_a, last_b = np.sort(linked_a[cuts]), np.sort(linked_b[cuts])
            space = base * len(both.a.token_bytes)
            pairs, times = np.unique(owner[linked_a] * space + a.ids[linked_a].astype(np.int64) * base + b.ids[linked_b],
                                     return_counts=True)
            n = len(documents)
            bundle.slices.append((batch, [
                pa.array(a.counts), pa.array(b.counts), pa.array(np.bincount(owner[last_a], minlength=n)),
                pa.array(np.bincount(owner[linked_a], minlength=n)),
                pa.array(both.write_groups(a, b, last_a, last_b), pa.string())]))
            bundle.pairs.append(pairs % space)
            bundle.times.append(times)
            bundle.sizes.append(np.bincount(pairs // space, minlength=n))
            bundle.bytes += sum(map(len, documents))
            if bundle.bytes >= BUNDLE_BYTES:
                yield from bundle.results(number)
                bundle, number = Bundle(), number + 1
        if bundle.slices:
            yield from bundle.results(number)

    return with_results(docs, text, ALIGNED, work)


def count_links(aligned: DataFrame, model: str) -> DataFrame:
    """Add what the whole corpus says about each document's links.

    The count of an id pair is the number of documents in which it is linked.
    `count_sum` adds up the counts of a document's links; `n_best` is the number of
    its links whose count is the highest of all pairs with the same id of A. The
    columns that only this step needs are left out.
    """
    from sentencepiece import SentencePieceProcessor

    base = SentencePieceProcessor(model_file=model).vocab_size()
    inner = {f.name for f in ALIGNED.fields[5:]}
    docs = staged(aligned, "alignments")
    asked = docs.filter("bundle_pairs is not null").select(
        "bundle", F.posexplode(F.arrays_zip("bundle_pairs", "bundle_holders")).alias("number", "x")).select(
        "bundle", "number", F.col("x.bundle_pairs").alias("pair"), F.col("x.bundle_holders").alias("holders"))
    counts = staged(asked.groupBy("pair").agg(F.sum("holders").alias("count")), "id-pairs").withColumn(
        "id", F.expr(f"pair div {base}"))
    highest = counts.groupBy("id").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "id").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.join(rated, "pair").select(F.col("bundle").alias("asking"), "number", "count", "best")

    kept = [f for f in docs.schema.fields if f.name not in inner]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def rate(documents: pa.Table, answers: pa.Table) -> pa.Table:
        number = answers.column("number").to_numpy()
        count, best = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        count[number] = answers.column("count").to_numpy()
        best[number] = answers.column("best").to_numpy()
        sums = []
        for links, n in zip(documents.column("links").to_pylist(), documents.column("n_pairs").to_pylist(), strict=True):
            numbers, times = unpacked(links, n)
            sums.append((int(best[numbers] @ times), int(count[numbers] @ times)))
        n_best, count_sum = zip(*sums, strict=True)
        return pa.table([*(documents.column(f.name) for f in kept), pa.array(n_best, pa.int64()),
                         pa.array(count_sum, pa.int64())], names=schema.names)

    needed = docs.select(*(f"`{f.name}`" for f in kept), "bundle", "n_pairs", "links")
    return needed.groupBy("bundle").cogroup(answers.groupBy("asking")).applyInArrow(rate, schema)
