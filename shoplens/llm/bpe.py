"""Byte-pair encoding and decoding of whole documents.

Words repeat far more often than they are new, so each slice of text is cut at
white space, and only pieces not met before are encoded. The symbols of all
their words lie in one flat array; each round merges every word's lowest-ranked
pair in all words at once, and looks up the ranks of the new pairs by binary
search in the sorted pair keys.

The tokenizer file is a JSON description with byte-level symbols, an
end-of-word suffix and lower-casing; it travels to the tasks as its path's
content, a few megabytes.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.common import ranges, slices, texts, with_results

TOKENIZER_FILE = "word_bpe_49k.json"
# Words remembered by a worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 600_000
NO_RANK = np.iinfo(np.int64).max


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


# Separators to str.split() that are no white space to the word pattern.
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")


class BytePairCodec:
    """Encode and decode texts with the vocabulary of one tokenizer file."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model = spec["model"]
        vocab = model["vocab"]
        end = model["end_of_word_suffix"]
        self.size = max(vocab.values()) + 1
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + end] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        tokens = vocab | self.special
        self.tokens = np.full(max(tokens.values()) + 1, "", object)
        for token, i in tokens.items():
            self.tokens[i] = token
        self.known: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        self.known.clear()
        self.ids = np.array(list(self.special.values()), np.int32)
        self.starts = np.arange(len(self.ids) + 1, dtype=np.int64)
        # Special tokens are kept under a key that no word can have.
        self.known.update({f" {token}": i for i, token in enumerate(self.special)})

    def split(self, text: str) -> list[str]:
        """Pieces of a text that are encoded alone; a special token stands after a blank."""
        if "<|" in text and self.marks.search(text):
            found, at = [], 0
            for m in self.marks.finditer(text):
                found += self.split_plain(text[at: m.start()])
                found.append(f" {m[0]}")
                at = m.end()
            return found + self.split_plain(text[at:])
        return self.split_plain(text)

    def split_plain(self, text: str) -> list[str]:
        if not text.isascii():
            # A capital sigma has one lower-case form here, whatever follows it.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if CONTROL_SEPARATORS.search(text):
            return [x for x in regex.split(r"\s+", text) if x]
        return text.split()

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one flat array, and the number per piece."""
        found = [self.words.findall(x) for x in pieces]
        per_piece = np.fromiter(map(len, found), np.int64, len(found))
        words = list(chain.from_iterable(found))
        if not words:
            return np.zeros(0, np.int32), per_piece
        # A word that stands beside different marks is merged once.
        number = {w: i for i, w in enumerate(dict.fromkeys(words))}
        ids, counts = self.merge_words(list(number))
        which = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        total = np.r_[0, np.cumsum(counts[which])]
        ends = np.r_[0, np.cumsum(per_piece)]
        return ids[ranges((np.cumsum(counts) - counts)[which], counts[which])], np.diff(total[ends])

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one flat array, and the number per word."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(lengths) - 1
        symbols = self.inner[data]
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(raw)), lengths)
        place = np.arange(len(symbols))
        # rank[i] is that of the pair (i, i + 1); a word's last symbol begins none.
        rank = np.full(len(symbols), NO_RANK)
        begins = np.flatnonzero(owner[:-1] == owner[1:])
        rank[begins] = self.pair_ranks(symbols[begins], symbols[begins + 1])
        out = []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(symbols)]))
            done = best == NO_RANK
            if done.any():
                out.append((place[done], symbols[done], owner[done]))
            hit = (rank == best) & ~done
            if (hit[1:] & hit[:-1]).any():
                # In a row such as "aaaa" every second pair merges, from the left.
                index = np.arange(len(hit))
                begin = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], index, 0))
                hit &= (index - begin) % 2 == 0
            where = np.flatnonzero(hit)
            symbols[where] = self.merged[rank[where]]
            keep = ~done
            keep[where + 1] = False
            where = (np.cumsum(keep) - 1)[where]
            symbols, owner, place, rank = symbols[keep], owner[keep], place[keep], rank[keep]
            # Only pairs beside a merged symbol have a new rank.
            beside = np.concatenate([where, where[where > 0] - 1])
            rank[beside] = NO_RANK
            beside = beside[beside + 1 < len(owner)]
            beside = beside[owner[beside] == owner[beside + 1]]
            rank[beside] = self.pair_ranks(symbols[beside], symbols[beside + 1])
        places, ids, owners = (np.concatenate(x) for x in zip(*out, strict=True))
        return (ids[np.argsort(places)].astype(np.int32),
                np.bincount(owners, minlength=len(words)))

    def encode(self, documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents in one flat array, and the number per document."""
        if len(self.known) > REMEMBERED_WORDS:
            self._reset()
        words: list[str] = []
        bounds = [0]
        for text in documents:
            words += self.split(text)
            bounds.append(len(words))
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            ids, counts = self.merge(new)
            self.known.update(zip(new, range(len(self.starts) - 1, len(self.starts) - 1 + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
            self.ids = np.concatenate([self.ids, ids])
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        starts = self.starts[which]
        counts = self.starts[which + 1] - starts
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[ranges(starts, counts)], np.diff(total[bounds])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Join the tokens of each document with blanks."""
        tokens = self.tokens[ids].tolist()
        ends = np.cumsum(counts).tolist()
        return [" ".join(tokens[e - n: e]) for e, n in zip(ends, counts.tolist(), strict=True)]


@functools.lru_cache(maxsize=2)
def codec(description: str) -> BytePairCodec:
    return BytePairCodec(description)


def id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))


IDS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])
ROUND_TRIP = T.StructType([*IDS.fields, T.StructField("decoded", T.StringType())])


def encode(docs: DataFrame, tokenizer: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add `ids`, the token ids of each whole text, and with `decoded` the text decoded from them.

    A null or empty text has no ids and decodes to an empty text. Other columns
    pass through; a column called `ids` or `decoded` is replaced. Repeated rows
    stay.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(batches):
        coder = codec(shared.value)
        for batch in slices(batches, "__text"):
            ids, counts = coder.encode(texts(batch.column("__text")))
            results = [id_lists(ids, counts)]
            if decoded:
                results.append(pa.array(coder.decode(ids, counts), pa.string()))
            yield batch, results

    return with_results(docs, text, ROUND_TRIP if decoded else IDS, work)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add `decoded`, the text that a column of token ids stands for; null ids give an empty text."""
    with open(tokenizer, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())
    kept = [f for f in encoded.schema.fields if f.name.lower() != "decoded"]
    schema = T.StructType([*kept, T.StructField("decoded", T.StringType())])

    def run(batches):
        coder = codec(shared.value)
        for batch in batches:
            lists = batch.column(ids)
            counts = np.asarray(lists.value_lengths().fill_null(0))
            decoded = coder.decode(np.asarray(lists.flatten()), counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.select(*(f"`{f.name}`" for f in kept)).mapInArrow(run, schema)
