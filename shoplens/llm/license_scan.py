"""Finds licence phrases and licence notices in documents, wherever they stand.

An exact set-similarity join in DataFrame operations. Words are ordered by how
rare they are in the whole corpus. A notice must share most of its words with a
block of text, so it must share one of its rarest few, its prefix: only
documents that hold such a word are cut into blocks at all. Blocks then meet
notices on prefix words, and a pair is compared only if the words that are left
on both sides can still reach the threshold. A phrase is a notice that needs
all its words, side by side; its places are read off the block.

Blocks are runs of words that overlap by half, twice as long as the notices
they are compared with, so each passage of a notice's length lies whole in one.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import staged

# A word is a run of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.85


class Notice(NamedTuple):
    """A licence label and words that announce it; as a phrase, they stand side by side."""

    label: str
    text: str
    phrase: bool = False


PHRASES = [
    Notice("cc-by", "cc by", True),
    Notice("gpl", "general public license", True),
    Notice("reserved", "all rights reserved", True),
]
# Sentences by which well-known licences are applied to a work.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    Notice("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Notice("mit", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
]


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none if it is null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def span_of(notice: Notice) -> int:
    """Words by which the blocks for a notice advance: its length, rounded up to a power of two."""
    return 1 << (len(notice.text.split()) - 1).bit_length()


def word_ranks(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The words of all notices, from the rarest in the corpus to the most frequent."""
    counts = (docs.select(F.explode(words_of(F.col("text"))).alias("word")).filter(F.col("word").isin(vocabulary))
              .groupBy("word").count())
    found = {r["word"]: r["count"] for r in counts.collect()}
    return sorted(vocabulary, key=lambda w: (found.get(w, 0), w))


def notice_table(spark: SparkSession, notices: list[Notice], rank: dict[str, int], containment: float) -> DataFrame:
    """One row per notice and word of its prefix; `place` is the word's place in the notice, rarest first."""
    rows = []
    for number, notice in enumerate(notices):
        ordered = [rank[w] for w in notice.text.split()]
        ranks = sorted(set(ordered))
        # The small allowance keeps a product such as 0.7 * 10 from being rounded up.
        need = len(ranks) if notice.phrase else math.ceil(containment * len(ranks) - 1e-9)
        for place, word in enumerate(ranks[:len(ranks) - need + 1], 1):
            rows.append(F.struct(
                F.lit(number).alias("notice"), F.lit(notice.label).alias("label"), F.lit(notice.phrase).alias("phrase"),
                F.lit(span_of(notice)).alias("span"), F.lit(need).alias("need"), F.lit(place).alias("place"),
                F.lit(word).alias("rank"), F.array(*map(F.lit, ranks)).alias("ranks"),
                F.array(*map(F.lit, ordered)).alias("in_order")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def blocks_of(marked: DataFrame, spans: list[int]) -> DataFrame:
    """(row, span, block, ranks, hits): blocks with their words of any notice, rarest first, and where they stand."""
    hits = marked.select("row", F.explode("hits").alias("hit"))
    spread = hits.select("row", "hit", F.explode(F.array(*map(F.lit, spans))).alias("span"))
    last = F.floor(F.col("hit.at") / F.col("span")).cast("int")
    placed = spread.select("row", "hit", "span", F.explode(F.array(last - 1, last)).alias("block")).filter("block >= 0")
    return placed.groupBy("row", "span", "block").agg(
        F.array_sort(F.collect_set("hit.rank")).alias("ranks"), F.collect_list("hit").alias("hits"))


def matches(blocks: DataFrame, notices: DataFrame) -> DataFrame:
    """Pairs of blocks and notices that share enough words, with the starts of a phrase in the block.

    A pair meets once, on the rarest word that both hold.
    """
    block_words = blocks.select("*", F.posexplode("ranks").alias("before", "rank")).withColumnRenamed("ranks", "block_ranks")
    met = block_words.join(F.broadcast(notices), ["span", "rank"])
    left = F.least(F.size("ranks") - F.col("place"), F.size("block_ranks") - F.col("before") - 1)
    able = met.filter((F.size("block_ranks") >= F.col("need")) & (1 + left >= F.col("need")))
    shared = able.withColumn("shared", F.array_intersect("ranks", "block_ranks")).filter(
        (F.size("shared") >= F.col("need")) & (F.element_at("shared", 1) == F.col("rank")))

    def begins(hit: Column) -> Column:
        # A phrase belongs to the block in whose first half it begins; the second half holds its end.
        wanted = F.transform("in_order", lambda rank, i: F.struct((hit["at"] + i).alias("at"), rank.alias("rank")))
        return (F.floor(hit["at"] / F.col("span")) == F.col("block")) & (F.size(F.array_except(wanted, "hits")) == 0)

    starts = F.when(F.col("phrase"), F.transform(F.filter("hits", begins), lambda hit: hit["at"]))
    return shared.select(
        "row", "label", "phrase", (F.col("block") * F.col("span")).alias("from_word"),
        (F.size("shared") / F.size("ranks")).alias("containment"), starts.alias("starts")
    ).filter(~F.col("phrase") | (F.size("starts") > 0))


def scan(docs: DataFrame, notices: list[Notice] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, n_words, found) for every document.

    `found` lists phrases and notices: `label`, `phrase`, `from_word` where the
    block begins, `containment`, and for phrases `starts`, the words where they
    begin, counted from 0. A notice that crosses two blocks is listed for both. A null
    or empty text has no words. Repeated rows and repeated or null ids are
    scanned row by row; an empty table gives no rows. Other columns are left out.
    """
    notices = PHRASES + NOTICES if notices is None else notices
    spark = docs.sparkSession
    ordered = word_ranks(docs, sorted({w for n in notices for w in n.text.split()}))
    table = notice_table(spark, notices, {w: i for i, w in enumerate(ordered)}, containment)
    prefix = [ordered[r["rank"]] for r in table.select("rank").distinct().collect()]
    ranks = F.create_map(*(F.lit(x) for i, w in enumerate(ordered) for x in (w, i)))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), F.when(w.isin(ordered), ranks[w]).alias("rank"))),
                    lambda hit: hit["rank"].isNotNull())
    # Stored, so that row numbers stay as they are; documents without a prefix word carry no hits.
    marked = staged(rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.when(
        F.arrays_overlap("words", F.array(*map(F.lit, prefix))), hits).alias("hits")), "licence-words")
    found = matches(blocks_of(marked, sorted({span_of(n) for n in notices})), table)
    per_row = found.groupBy("row").agg(F.collect_list(
        F.struct("label", "phrase", "from_word", "containment", "starts")).alias("found"))
    return marked.select("row", "doc_id", "n_words").join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("found", F.array().cast(per_row.schema["found"].dataType)).alias("found"))
