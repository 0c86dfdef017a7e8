"""Filter audit, licence scan and token alignment, held against plain definitions over small made-up texts."""

import collections
import itertools
import os
import random
import re
import string

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplens.llm import alignment, filter_audit, license_scan
from shoplens.llm.bpe import byte_symbols
from shoplens.llm.common import prepare

COLUMNS = "doc_id long, text string, lang string, bundle string, found string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose, junk, licence lines, copies, repeated and missing ids, empty and null texts."""
    rnd = random.Random(6)
    vocabulary = ["".join(rnd.choices(string.ascii_lowercase, k=rnd.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rnd.choices(vocabulary, k=n))

    texts = [prose(rnd.choice([20, 190, 230])) for _ in range(25)]
    texts += [f"{prose(30)}\nLicensed under CC BY-NC 4.0. {prose(9)}", "All rights reserved. " * 3, "cc", "cc\nby cc-by",
              f"{prose(100)} This work is licensed under the GNU General Public\n License, version 3.", "GENERAL public, license",
              f"Released under the MIT License. {prose(40)}", "released by mit under a license", "word " * 300, "A# B& " * 120]
    texts += ["", None, " ", "x  y\n\n z ", "▁mark", "tab\t tab ", "<s> <|endoftext|>", "Ünï-cödé ΣΑΣ 漢字 😀", "a" * 500, "\x00\x1c \x85"]
    found = [(i, t, ("en", "de", None)[i % 3]) for i, t in enumerate(texts)]
    found += [(90, texts[0], "de"), (90, texts[0], "en"), (None, texts[0], "en"), (None, texts[1], "en"), (0, texts[1], "en")]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    prepare(spark)
    # The extra columns have the names of results.
    return spark.createDataFrame([(*r, "own", "own") for r in rows], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_every_order_of_filters_equals_applying_them(spark, docs, rows, empty):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 40)] + [(3, 0, 1), (4, None, None)]
    labelled = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, x in labels if x == 1}
    smallest = {}
    for i, text, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    failed = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text),
                 i is not None and i > smallest[text])
        failed.append((part or "", {f for f, t in zip("ABCDE", tests, strict=True) if t}, i in good, i in toxic))
    expected = set()
    for part in ("en", "de", ""):
        own = [f for f in failed if f[0] == part]
        steps, overall = [], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                overall[name] += len(gone)
                steps.append((name, part, "".join(order), step, len(left), len(gone),
                              sum(name in f[1] for f in own) - len(gone), sum(f[1] == {name} for f in own),
                              sum(f[2] for f in gone), sum(f[3] for f in gone)))
        expected |= {(*s[1:], overall[s[0]]) for s in steps}
    found = filter_audit.filter_report(filter_audit.failure_counts(docs, labelled)).collect()
    assert len(found) == 3 * 600 and {tuple(r) for r in found} == expected
    assert filter_audit.filter_report(filter_audit.failure_counts(empty, labelled)).count() == 0


def test_swaps_meet_every_order_once():
    for n in range(6):
        order = list(range(n))
        seen = [tuple(order)]
        for i in filter_audit.swaps_through_all_orders(n):
            order[i: i + 2] = order[i + 1], order[i]
            seen.append(tuple(order))
        assert sorted(seen) == sorted(itertools.permutations(range(n)))


def test_licence_phrases_and_notices(docs, rows, empty):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    expected, notices = collections.Counter(), collections.Counter()
    for i, text, _ in rows:
        words = re.findall(license_scan.WORD, (text or "").translate(lower))
        places = [(at, n.label) for n in license_scan.PHRASES for at in range(len(words))
                  if words[at: at + len(n.text.split())] == n.text.split()]
        expected[i, len(words), tuple(sorted(places))] += 1
        for n in license_scan.NOTICES:
            wanted, span = set(n.text.split()), license_scan.span_of(n)
            notices[i, n.label] += sum(
                len(wanted & set(words[at: at + 2 * span])) >= license_scan.CONTAINMENT * len(wanted)
                for at in range(0, len(words), span))
    found = license_scan.scan(docs).collect()
    assert expected == collections.Counter(
        (r.doc_id, r.n_words, tuple(sorted((at, f.label) for f in r.found if f.phrase for at in f.starts))) for r in found)
    assert +notices == collections.Counter((r.doc_id, f.label) for r in found for f in r.found if not f.phrase)
    assert {"mit", "gpl-3.0", "cc-by-nc"} <= {label for _, label in +notices}
    assert license_scan.scan(empty).count() == 0


def test_licence_scan_stays_in_sql(docs):
    plan = license_scan.scan(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan


def aligned(a, b):
    """Groups and links of two lists of (id, bytes) over the same bytes."""
    def spans(tokens):
        ends = list(itertools.accumulate(len(t) for _, t in tokens))
        return [(i, s, e) for (i, _), s, e in zip(tokens, [0, *ends], ends, strict=False)]

    a, b = spans(a), spans(b)
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    cuts = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = [",".join(str(i) for i, _, e in a if s < e <= c) + "|" + ",".join(str(i) for i, _, e in b if s < e <= c)
              for s, c in zip([0, *cuts], cuts, strict=False)]
    return ";".join(groups), links


def test_alignment_equals_overlapping_byte_ranges(docs, rows, empty):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, model = f"{folder}/{alignment.BYTE_TOKENIZER}", f"{folder}/{alignment.PIECE_MODEL}"
    bytewise = Tokenizer.from_file(tokenizer)
    bytewise.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=model)
    value = {s: i for i, s in enumerate(byte_symbols())}
    results, held = [], collections.Counter()
    for i, text, _ in rows:
        a = [(t, bytes(value[c] for c in bytewise.id_to_token(t)))
             for t in (bytewise.encode(f" {text}", add_special_tokens=False).ids if text else [])]
        b = [(t, bytes([t - 3]) if pieces.is_byte(t) else pieces.id_to_piece(t).replace("▁", " ").encode())
             for t in (pieces.encode(text) if text else [])]
        if b"".join(t for _, t in a) != b"".join(t for _, t in b) or b"".join(t for _, t in a) != f" {text}".encode():
            a = b = []
        groups, links = aligned(a, b)
        held.update(set(links))
        results.append((i, len(a), len(b), groups, links))
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    expected = [(i, a, b, len(groups.split(";")) if a else 0, len(links), groups, sum(held[x] == best[x[0]] for x in links),
                 sum(held[x] for x in links)) for i, a, b, groups, links in results]
    found = alignment.count_links(alignment.align(docs, tokenizer, model), model)
    assert [r.found for r in found.select("found").distinct().collect()] == ["own"]
    got = [tuple(r) for r in found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum").collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(e[1] == 0 for e in expected) >= 3
    assert alignment.count_links(alignment.align(empty, tokenizer, model), model).count() == 0
