"""Groups equal those of a full comparison of small made-up texts."""

import random

import numpy as np
import pytest

from emporia.llm.shingle_join import candidates, keep_one_of_each, ngram_sets, part_keys, part_rows, similar_sets


def shingles(text, n=3):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(texts, percent, n=3):
    sets = [shingles(t, n) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {frozenset(i for i, g in enumerate(group) if g == k) for k in group}


@pytest.mark.parametrize("percent, n", [(90, 3), (80, 3), (80, 5)])
def test_equals_full_comparison(spark, percent, n):
    draw = random.Random(percent)
    texts = [None, "", " \n ", "one", "one two", "One Two", "one two three", "a a a a a a a a"]
    for size in (9, 12, 20, 40, 41, 150, 400):
        base = [f"w{draw.randrange(500)}" for _ in range(size)]
        texts += [" ".join(base)] * 2
        for edits in (1, 1, 2, 2, 3, 3, 4, 5):
            words = list(base)
            for _ in range(edits):
                at = draw.randrange(len(words))
                words[at:at + 1] = draw.choice([[], ["new"], [words[at], f"x{draw.randrange(99)}"]])
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups: dict = {}
    for r in similar_sets(docs, ["doc_id"], percent, ngram=n).collect():
        assert r.n_shingles == len(shingles(texts[r.doc_id], n))
        groups.setdefault(r.doc_id if r.set_id is None else ("set", r.set_id), set()).add(r.doc_id)
    assert {frozenset(g) for g in groups.values()} == expected(texts, percent, n)
    if n == 5:
        left = {r.doc_id for r in keep_one_of_each(spark, docs, "").collect()}
        assert left == {min(g) for g in expected(texts, percent, n)}


def test_one_changed_word_in_fifty_is_a_near_copy(spark):
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(words), " ".join([*words[:25], "new", *words[26:]])]
    assert len(expected(texts, 90)) == 2 and len(expected(texts, 80, 5)) == 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in keep_one_of_each(spark, docs, "").collect()] == [0]


def test_unrelated_texts_share_no_part():
    texts = [" ".join(f"t{i}w{j}" for j in range(400)).encode() for i in range(50)]
    keys = np.concatenate([np.unique(k) for k in part_keys(*ngram_sets(texts, 5), 80)])
    assert len(np.unique(keys)) == len(keys)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_sets(docs, ["doc_id"]).count() == 0


def test_groups_of_many_blocks(spark, monkeypatch):
    """Near copies that fill several blocks are linked across them."""
    monkeypatch.setattr("emporia.llm.shingle_join.BLOCK_ROWS", 8)
    draw, base = random.Random(5), [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:at] + [f"x{draw.randrange(30)}"] * edits + base[at + edits:])
             for at in range(0, 56, 2) for edits in (0, 1, 2, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups: dict = {}
    for r in similar_sets(docs, ["doc_id"], 90).collect():
        groups.setdefault(r.set_id, set()).add(r.doc_id)
    assert {frozenset(g) for g in groups.values()} == expected(texts, 90)


def test_common_passages_make_no_candidates(spark):
    """Made-up texts with a passage in common are not chained; near copies among them still meet."""
    passage = [f"p{i}" for i in range(40)]
    texts = [[*(f"t{i}w{j}" for j in range(400)), *passage] for i in range(60)]
    texts.append([*texts[0][:200], "new", *texts[0][201:]])
    grams, sizes = ngram_sets([" ".join(t).encode() for t in texts], 5)
    keys, holder, spare = part_rows(grams, sizes, 80)
    assert len(np.unique(keys)) < len(keys) - 60  # the passage fills parts of its own
    rows = spark.createDataFrame(list(zip(keys.tolist(), holder.tolist(), spare.tolist())), "part long, set_hash long, spare long")
    assert {(r.a, r.b) for r in candidates(rows).collect()} == {(60, 0)}
