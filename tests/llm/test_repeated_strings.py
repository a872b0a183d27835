"""Removed bytes equal those of a search through all windows of small made-up texts."""

import random

import numpy as np

from emporia.llm.repeated_strings import remove_repeats, repeats


def expected(texts, length):
    seen, out = set(), []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            window = text[i:i + length]
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def test_equals_full_search(spark):
    draw = random.Random(3)
    word = lambda: draw.choice(["the", "of", "é", "longer", "x", "syllable", "ing", "tion"]) + str(draw.randrange(40))
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 101, "a" * 350, "ab" * 130, "abcdefghij" * 12, passage, passage]
    for _ in range(40):
        own = [word() for _ in range(draw.randrange(5, 120))]
        start = draw.randrange(0, len(passage) - 130)
        own.insert(draw.randrange(len(own)), passage[start:start + draw.randrange(90, 400)])
        texts.append(" ".join(own))
        edited = list(texts[draw.randrange(11, len(texts))])
        edited[draw.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    texts.append(texts[20] * 3)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)][::-1], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    for i, want in enumerate(expected([(t or "").encode() for t in texts], 100)):
        assert got[i] == want, (i, got[i][:3], want[:3])


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "z" * 120), (1, "z" * 120), (None, "z" * 120), (None, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect())
    assert rows == [(0, 0), (0, 120), (1, 119), (1, 119)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_windows_that_all_differ():
    texts = [bytes(range(60, 170)), bytes(range(100, 210)), bytes(range(10, 115))]
    assert repeats(texts, np.zeros(3, np.int64), 100) == []
    assert repeats([texts[0], texts[1], texts[0]], np.zeros(3, np.int64), 100) == [(2, 0, 10)]
