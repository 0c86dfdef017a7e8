"""Every stage of the corpus pipeline, on rows without ids, with repeated ids and with empty texts."""

import itertools
import random

import pytest

import corpus_pipeline
from shoplens.llm.common import prepare

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


VOCABULARY = ["".join(c) for c in itertools.product("bdfklmnprst", "aeiou", "lmnrst", "ae")]


def prose(rnd, n):
    """Made-up words in random order."""
    return " ".join(rnd.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and benchmark items made up for the test."""
    prepare(spark)
    path = str(tmp_path_factory.mktemp("corpus"))
    rnd = random.Random(3)
    bad = [(i, f"{prose(rnd, 40)} {'vile awful slur ' * 12}") for i in range(100, 140)]
    good = [(i, prose(rnd, 60)) for i in range(200, 600)]
    item = prose(rnd, 30)
    rows = [(i, t, "en", "s", len(t)) for i, t in bad + good]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, _ in bad + good], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], COLUMNS)


def kept(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def test_only_near_copies_go(spark, folder):
    rnd = random.Random(8)
    texts = [prose(rnd, 80) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4]), (7, texts[5]),
            (7, texts[5]), (3, texts[5]), (None, texts[5]), (9, ""), (8, None)]
    found = kept(corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), folder))
    assert found == sorted([*rows[:5], (3, texts[5]), (8, None)], key=repr)


def test_a_leak_takes_no_other_document_along(spark, folder):
    rnd = random.Random(9)
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    leak = f"{prose(rnd, 20)} {item} {prose(rnd, 20)}"
    rows = [(None, leak), (None, prose(rnd, 50)), (4, leak), (4, prose(rnd, 50)), (6, None), (6, "")]
    found = kept(corpus_pipeline.drop_benchmark_leaks(spark, frame(spark, rows), folder))
    assert found == sorted([r for r in rows if r[1] != leak], key=repr)


def test_toxic_documents_go_and_others_stay(spark, folder):
    rnd = random.Random(10)
    clean = [(None, prose(rnd, 60)), (1, prose(rnd, 60)), (1, None), (2, "")]
    known = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    new = f"{prose(rnd, 40)} {'vile awful slur ' * 12}"
    found = kept(corpus_pipeline.drop_toxic(spark, frame(spark, [*known, *clean, (None, new), (1, new)]), folder))
    assert new not in [t for _, t in found]
    assert set(clean) <= set(found)


def test_repeated_passages_are_cut(spark, folder):
    rnd = random.Random(11)
    line = prose(rnd, 40)
    rows = [(1, line), (2, f"Own start. {line}"), (None, "no id"), (3, None)]
    found = corpus_pipeline.drop_repeated_passages(spark, frame(spark, rows), folder)
    assert found.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == {
        1: (line, len(line)), 2: ("Own start. ", 11), None: ("no id", 5), 3: ("", 0)}


def test_stages_take_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), folder).count() == 0


def test_run_returns_tokens_of_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(range(200, 600))
    assert all(r.ids and r.decoded for r in rows)
