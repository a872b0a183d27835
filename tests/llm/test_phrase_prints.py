"""Fingerprints follow the passages of a text, wherever they stand; neighbours equal a plain sort."""

import hashlib
import random

import numpy as np

from emporia.llm.phrase_prints import compare_edited, edited_prints, fingerprints, likeness, parse_once, three_labels


def test_labels_differ_from_their_neighbours():
    draw = np.random.default_rng(1)
    names = np.repeat(draw.integers(0, 2**63, 4000, np.uint64), 1)
    names[1::7] = 0
    first = draw.random(4000) < 0.1
    first[0] = True
    labels = three_labels(names, first)
    assert set(labels.tolist()) <= {0, 1, 2}
    assert not ((labels[1:] == labels[:-1]) & ~first[1:]).any()


def test_equal_passages_have_equal_phrases_inside():
    draw = random.Random(2)
    passage = bytes(draw.choices(b"abcdefgh  ", k=3000)) + b"a" * 50 + b"xyxyxyxyxyxyxyxy" * 9
    texts = [passage, bytes(draw.choices(b"klmno", k=37)) + passage, b"", passage + b"!", b"b" * 4096]
    names = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(5, dtype=np.uint64), [len(t) for t in texts])
    for level in range(3):
        names, owner = parse_once(names, owner)
        a, b, c = (names[owner == i].tolist() for i in (0, 1, 3))
        inside = slice(12, len(a) - 12)
        assert any(b[i:i + len(a[inside])] == a[inside] for i in range(len(b))), level
        assert c[inside] == a[inside]
        assert sum(owner == 4) == 1


def plain(rows):
    """Edited texts by a plain sort; ``rows`` are distinct in their ids."""
    order = sorted(rows, key=lambda r: -2**63 if r[0] is None else r[0], reverse=True)
    out = {}
    for i, (doc_id, text) in enumerate(order):
        text, other = text or "", order[(i + 1) % len(order)][1] or ""
        half = len(text) // 2
        out[doc_id] = (len(text), hashlib.sha256((text[:len(text) - half] + other[:half]).encode()).hexdigest())
    return out


def check(rows, found):
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == plain(rows)
    texts, prints = dict(rows), {r.doc_id: r.fingerprint for r in found}
    alone = {i: fingerprints([(t or "").encode()])[0].tobytes().hex() for i, t in texts.items()}
    assert prints == alone
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_neighbours_and_edits(spark):
    draw = random.Random(3)
    rows = [(i * i - 500, "".join(draw.choices("abc déf日本😀 ", k=draw.randrange(300)))) for i in range(23, 120)]
    rows += [(None, "no id"), (-7, None), (2**53 + 1, ""), (2**53 + 2, "x"), (2**62, "word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as copied", "3 as part")
    check(rows, compare_edited(docs).collect())


def test_few_and_repeated_rows(spark):
    one = compare_edited(spark.createDataFrame([(5, "abcdef")], "doc_id long, text string")).first()
    assert (one.n_chars, one.edited_sha256) == (6, hashlib.sha256(b"abcabc").hexdigest())
    assert compare_edited(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    twice = compare_edited(spark.createDataFrame([(5, "abcdef")] * 2 + [(4, "xyz")], "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in twice) == [4, 5, 5]
    assert len({r.fingerprint for r in twice}) == 2


def test_stored_documents(spark, sf_small):
    """Half of a text is still found after the other half has changed; the next text is another one."""
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    found = edited_prints(spark, sf_small).collect()
    check(rows, found)
    long = [r for r in found if r.n_chars > 300]
    assert 0.4 < np.median([r.near_edited for r in long]) < 0.65
    assert np.median([r.near_next for r in long]) < 0.05


def test_empty_prints_are_alike():
    a = fingerprints([b"", b"", b"some text"])
    assert likeness(a[:2], a[1:]).tolist() == [1.0, 0.0]
