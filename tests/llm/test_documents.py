"""Operators on documents, held against plain definitions over small made-up texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shoplens.llm import (bpe, decontamination, language, queries, repeats, simhash, token_files,
                          toxicity)
from shoplens.llm.common import prepare

COLUMNS = "doc_id long, text string, lang string, ids string, score string, row string"


def words(rnd, n):
    return " ".join("".join(rnd.choice("abcdeilnorst") for _ in range(rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, near copies, shared lines, odd characters, empty and null ones."""
    rnd = random.Random(5)
    line = words(rnd, 40)
    base = words(rnd, 150)
    found = [words(rnd, rnd.randint(1, 120)) for _ in range(30)]
    found += [base, base, base.replace("a", "b", 1), base + " more", words(rnd, 30) + line + words(rnd, 20), line, line * 3]
    found += ["a" * 700, "ab " * 200, "", None, "x", "\n\t ", "Ünï-cödé ΣΑΣ 漢字 😀 <|endoftext|> it's 42", "a\x1cb \x85c", line]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    prepare(spark)
    # The extra columns have the names of results.
    rows = [(i, t, "en", "own", "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_encoding_equals_the_tokenizer(docs, texts, empty):
    path = bpe.tokenizer_path()
    known = Tokenizer.from_file(path)
    rows = bpe.encode(docs, path, decoded=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = known.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == expected
        assert r.decoded == known.decode(expected, skip_special_tokens=False)
        assert r.row == "own"
    again = bpe.decode(bpe.encode(docs, path), path).select("doc_id", "decoded").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.decoded) for r in rows}
    assert bpe.encode(empty, path).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs, texts, tmp_path):
    path = bpe.tokenizer_path()
    known = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{tmp_path}/ids", path, files=3)
    start = 0
    rows = token_files.token_catalog(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 1]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(data))
        start += len(ids)
    one = token_files.read_token_files(spark, f"{tmp_path}/ids").filter("doc_id = 3")
    assert "EqualTo(doc_id,3)" in one._jdf.queryExecution().toString()
    assert one.count() == 1


def test_starts_point_into_the_files_for_repeated_ids(spark, tmp_path):
    rows = [(1, "one two three four"), (1, "a"), (1, None), (None, "no id"), (1, "a"), (0, "zero zero"), (None, "b c d")]
    path = f"{tmp_path}/ids"
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, bpe.tokenizer_path(), files=2)
    stored = token_files.read_token_files(spark, path).orderBy("place").collect()
    assert [r.doc_id for r in stored] == [None, None, 0, 1, 1, 1, 1]
    everything = [i for r in stored for i in r.ids]
    found = token_files.token_catalog(spark, path).orderBy("start").collect()
    assert [r.start for r in found] == [sum(len(r.ids) for r in stored[:k]) for k in range(len(stored))]
    for r, s in zip(found, stored, strict=True):
        ids = everything[r.start: r.start + r.n_tokens]
        assert (r.doc_id, ids) == (s.doc_id, s.ids)
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_simhash_groups_equal_all_pairs(docs, texts, empty):
    def fingerprint(text):
        parts = (text or "").encode().lower().split()
        shingles = [b" ".join(parts[i: i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in range(len(prints))]
    rows = simhash.near_duplicates(docs, 4, 4).collect()
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in rows} == set(
        zip(range(len(prints)), prints, group, strict=True))
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_trie_join_equals_all_pairs():
    import numpy as np

    rnd = random.Random(2)
    centre = [rnd.getrandbits(64) for _ in range(20)]
    values = sorted({c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 5))) for c in centre for _ in range(30)})
    linked, least = simhash.trie_join(np.zeros(len(values), np.int64), np.array(values, np.uint64), 4)
    group = list(range(len(values)))
    changed = True
    while changed:
        new = [min(group[j] for j in range(len(values)) if (values[i] ^ values[j]).bit_count() <= 4)
               for i in range(len(values))]
        changed, group = new != group, new
    assert dict(zip(linked.tolist(), least.tolist(), strict=True)) == {
        v: values[g] for v, g in zip(values, group, strict=True) if values[g] != v}


def removed_bytes(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            piece = data[i: i + length]
            if piece in seen:
                gone.update(range(i, i + length))
            seen.add(piece)
        out.append((len(data), len(gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


@pytest.mark.parametrize("crowd", [repeats.CROWD_BYTES, 0])
def test_repeated_passages_equal_a_set_of_windows(docs, texts, empty, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD_BYTES", crowd)
    rows = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows] == removed_bytes(texts, 100)
    assert all(sum(r.removed[1::2]) - sum(r.removed[::2]) == r.n_removed for r in rows)
    assert {r.row for r in rows} == {"own"}
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_rows_and_null_ids_are_kept(spark, texts):
    rows = [(None, texts[30]), (None, texts[30]), (1, texts[30]), (1, "other"), (1, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed > 0) for r in found) == [
        (0, len(texts[30]), False), (0, len(texts[30]), False), (1, 0, False), (1, 5, False), (1, len(texts[30]), True)]


def test_leaks_are_found_within_the_edit_budget(spark, docs, empty):
    rnd = random.Random(9)
    items = [words(rnd, 25) for _ in range(6)]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (8, None), (9, ""), (10, "too short"), (11, items[0])], "item_id long, text string")
    budget = int(len(items[1]) * decontamination.EDIT_RATE)
    edited = items[1][:30] + "zz" + items[1][33:70] + items[1][72:]
    changed = "".join("z" if i % 6 == 0 else c for i, c in enumerate(items[2]))
    rows = [(0, f"{words(rnd, 40)} {items[0].upper()}! {words(rnd, 9)}"), (1, f"{words(rnd, 90)} {edited} end"),
            (2, changed), (3, items[3]), (3, items[3]), (4, None), (5, ""), (6, words(rnd, 500)), (7, items[4][: len(items[4]) // 2])]
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (3, 3), (3, 3)]
    assert all(0 < r.edits <= budget for r in found if r.doc_id == 1)
    assert {r.edits for r in found if r.doc_id != 1} == {0}
    assert decontamination.leaks(empty, benchmark).count() == 0
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    # Made-up questions; two differ only in marks.
    items = [(1, "Who wrote it?"), (2, "x"), (3, "?!"), (4, "who wrote it"), (5, "été 1900")]
    docs = [(1, "They ask: who WROTE it, and x."), (2, "who wrote item"), (3, "xx L'été (1900)"), (4, ""), (5, None), (6, "x x x")]
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits, r.passage) for r in found) == [
        (1, 1, 0, "who wrote it"), (1, 2, 0, "x"), (1, 4, 0, "who wrote it"), (3, 5, 0, "été 1900"), (6, 2, 0, "x")]


def test_candidates_do_not_depend_on_the_pieces_they_are_counted_in(monkeypatch):
    rnd = random.Random(2)
    items = [b"a" * 60, b"ab" * 40, words(rnd, 20).encode(), words(rnd, 30).encode()]
    data = np.frombuffer(b"a" * 3000 + items[2] + b"ab" * 500 + items[3][:70] + b"q" + items[3][70:] + b"a" * 200, np.uint8)
    index = decontamination.ItemIndex.build([1, 2, 3, 4], items, decontamination.EDIT_RATE)
    whole = decontamination.candidates(index, index.table(), data)
    assert set(whole[0]) == {0, 1, 2, 3}
    for hits in (1, 500, 20_000):
        monkeypatch.setattr(decontamination, "HITS", hits)
        parts = decontamination.candidates(index, index.table(), data)
        assert all((a == b).all() for a, b in zip(whole, parts, strict=True))


def fewest_edits(item, text):
    """Edits between an item and the part of a text that is closest to it."""
    above = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for b, corner, up in zip(text, above, above[1:], strict=False):
            row.append(min(corner + (a != b), up + 1, row[-1] + 1))
        above = row
    return min(above)


@pytest.mark.parametrize("size", [decontamination.SLICE, 1])
def test_leaks_equal_plain_edit_distance(spark, monkeypatch, size):
    monkeypatch.setattr(decontamination, "SLICE", size)
    rnd = random.Random(12)
    items = [words(rnd, 12) for _ in range(4)]
    rows = []
    for item in items:
        half = len(item) // 2
        # Made-up documents: one holds the first half and the next the second, then copies with more and more edits.
        rows += [f"{words(rnd, 5)} {item[:half]}", f"{item[half:]} {words(rnd, 5)}", item, item[1:], f"x{item[1:]}", f"{item[:-1]}x"]
        for edits in range(2, 11, 2):
            letters = list(item)
            for i in rnd.sample(range(len(item)), edits):
                letters[i] = rnd.choice(["", "q", "qq"])
            rows.append(f"{words(rnd, 3)} {''.join(letters)} {words(rnd, 3)}")
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string").coalesce(1)
    found = decontamination.leaks(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    expected = {}
    for d, text in enumerate(rows):
        for k, item in enumerate(items):
            edits = fewest_edits(item, decontamination.plain(text).decode())
            if edits <= int(len(item) * decontamination.EDIT_RATE):
                expected[d, k] = edits
    assert {(r.doc_id, r.item_id): r.edits for r in found} == expected
    assert all(r.passage in rows[r.doc_id] for r in found)


def test_mixed_languages_are_told_apart(spark):
    # Made-up languages: each has its own letters to choose from.
    rnd = random.Random(4)
    alphabets = {"aa": "abcdef", "bb": "defghijk", "cc": "klmnop"}

    def text(name, n):
        return " ".join("".join(rnd.choice(alphabets[name]) for _ in range(5)) for _ in range(n))

    known = [(i, text(name, 60), name) for i, name in enumerate([*alphabets] * 10)] + [(90, None, "aa"), (91, "abc", None)]
    from pyspark.sql import functions as F

    model = language.train(spark.createDataFrame(known, "doc_id long, text string, lang string"), F.lit(True))
    asked = [(0, text("aa", 30)), (1, text("cc", 30)), (2, text("aa", 40) + " " + text("cc", 20)), (3, None), (4, "123 !"), (5, "")]
    rows = {r.doc_id: r for r in language.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["aa", "cc", "aa", "und", "und", "und"]
    assert set(rows[0].lang_shares) == {"aa"}
    assert set(rows[2].lang_shares) == {"aa", "cc"}
    assert rows[2].score == pytest.approx(2 / 3, abs=0.05)
    nothing = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"), F.lit(True))
    assert nothing.languages == []


def test_passages_are_the_maximal_ones():
    import numpy as np

    # The example of the published algorithm.
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5], float)
    assert toxicity.passages(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]
    assert toxicity.passages(np.array([-1.0, -2.0])) == []


def held_out_quality(spark, folder, query, table, truth):
    found = query(spark, folder).filter("held_out").drop("lang")
    known = spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", truth).filter(f"{truth} is not null")
    return found.join(known, "doc_id").collect()


def test_languages_of_held_out_documents(spark):
    rows = held_out_quality(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), queries.document_languages, "documents", "lang")
    assert sum(r.lang == r.lang_pred for r in rows) > 0.95 * len(rows)


def test_toxicity_of_held_out_documents(spark):
    rows = held_out_quality(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), queries.document_toxicity, "labels", "toxic")
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    above = sum((a > b) + 0.5 * (a == b) for a in toxic for b in clean)
    assert above > 0.9 * len(toxic) * len(clean)
    assert all(0 <= r.score <= 1 for r in rows)


def test_digests_of_the_round_trip(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    known = Tokenizer.from_file(bpe.tokenizer_path())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in queries.token_round_trip(spark, folder).collect():
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
