"""Operators on vectors, links, pages and conversations, over small made-up rows."""

import base64
import hashlib
import math
import random

import pytest

from shoplens.llm import archives, vectors
from shoplens.llm.common import prepare
from shoplens.llm.components import components
from shoplens.llm.preferences import preference_pairs


@pytest.fixture(autouse=True, scope="module")
def prepared(spark):
    prepare(spark)


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)]
    ring = [(200, 201), (201, 202), (202, 200), (5, 5), (None, 7)]
    found = components(spark.createDataFrame(chain + star + ring, "x long, y long")).collect()
    expected = {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)} | {i: 200 for i in (200, 201, 202)}
    assert len(found) == len(expected)
    assert {r.node: r.component for r in found} == expected


@pytest.mark.parametrize("per_pivot,block", [(8192, 4096), (10, 7)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, per_pivot, block):
    monkeypatch.setattr(vectors, "VECTORS_PER_PIVOT", per_pivot)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rnd = random.Random(1)
    rows = []
    for _ in range(12):
        centre = [rnd.gauss(0, 1) for _ in range(8)]
        rows += [[c + rnd.gauss(0, 0.25) for c in centre] for _ in range(rnd.randint(1, 12))]
    rows += [rows[0], rows[0], [2 * x for x in rows[0]], None, [0.0] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7,
             [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0], []]

    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        size = math.sqrt(sum(x * x for x in v))
        return [x / size for x in v]

    units = [unit(v) for v in rows]
    near = [[j for j, b in enumerate(units) if j != i and a and b and len(a) == len(b)
             and sum(x * y for x, y in zip(a, b, strict=True)) >= 0.95] for i, a in enumerate(units)]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(rows))]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.range_join(table, 0.95).collect()}
    assert found == {i: (len(near[i]), group[i], group[i] == i) for i in range(len(rows))}
    assert vectors.range_join(table.limit(0), 0.95).count() == 0


def test_vectors_that_share_an_id_or_have_none_are_told_apart(spark):
    east, north, up = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(1, east), (1, north), (2, [1.0, 0.1, 0.0]), (3, [0.1, 1.0, 0.0]), (None, [1.0, 0.0, 0.1]), (None, up), (None, None)]
    found = vectors.range_join(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        (1, 2, 1, True), (1, 1, 1, True), (2, 2, 1, False), (3, 1, 1, False), (None, 2, 1, False),
        (None, 0, None, False), (None, 0, None, False)], key=repr)


def test_archives_give_back_every_page(spark, tmp_path):
    # Made-up pages: copies, an empty and a null one, a record mark in the text, odd URLs.
    pages = [(1, "http://a.example.com/x", "same"), (2, "https://b.example.com/", "same"), (3, None, None), (4, "", ""),
             (5, "http://a.example.com/x", "\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n é"), (6, "not a url\r\nX: y", "6" * 100_000),
             (7, "http://A.example.com:80/x?q=1%0A", "seven")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    target = f"file://{tmp_path}/archive"
    index = archives.archive(spark, table, target)
    captures = archives.all_captures(index, f"{target}/index")
    rows = {r.page_id: r for r in archives.read_records(captures, f"{target}/archives").collect()}
    assert len(rows) == len(pages)
    for page, url, html in pages:
        data = (html or "").encode()
        refers = {1: 2, 3: 4}.get(page)
        r = rows[page]
        assert (r.url, r.payload_bytes, r.refers_to) == (url, len(data), refers)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.record_type == ("revisit" if refers else "response")
        assert refers or bytes(r.payload) == data
    urls = spark.createDataFrame([("http://a.example.com/x",), ("http://nowhere.example/",), (None,)], "url string")
    found = archives.find_captures(urls, index, f"{target}/index")
    assert sorted(r.page_id for r in found.collect()) == [1, 5]


def test_shared_turns_become_the_prompt(spark):
    # Made-up chat turns.
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "joke?"), (1, 3, "assistant", "good one"),
              (2, 0, "user", "same"), (3, 0, "user", "alone"), (4, 0, None, None), (4, 1, "assistant", "a"),
              (None, 0, "user", "x")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "joke?"), (1, 3, "assistant", "no"),
                (1, 4, "user", "why"), (2, 0, "user", "same"), (4, 0, None, None)]
    schema = "conv_id long, turn long, role string, text string"
    found = {r.conv_id: r for r in preference_pairs(spark.createDataFrame(chosen, schema),
                                                   spark.createDataFrame(rejected, schema)).collect()}
    assert set(found) == {1, 2, 4}
    assert found[1].prompt == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\njoke?\n"
    assert [tuple(x) for x in found[1].chosen] == [("<|assistant|>\ngood one\n", True)]
    assert [tuple(x) for x in found[1].rejected] == [("<|assistant|>\nno\n", True), ("<|user|>\nwhy\n", False)]
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (1, [], [])
    assert (found[4].prompt_turns, len(found[4].chosen), found[4].rejected) == (1, 1, [])
