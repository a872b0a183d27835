"""Scores, rules, mixing and personal data on small made-up tables with odd rows."""

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.llm import factorisation, lattice_model, mixing, personal_data, quality_rules, toxic_spans
from emporia.llm.byte_pairs import read_ranks
from emporia.llm.texts import LETTERS, split_words

SCHEMA = "doc_id long, text string, lang string, source string, score string"
GOOD = "the river ran past old houses and a mill where people met in the evening to talk about work"
# Made up for the test: null and empty texts, null ids and sources, repeated rows, one long text.
ROWS = [(1, None, "en", "a", "x"), (2, "", "en", None, "x"), (None, GOOD, None, "b", "x"), (3, GOOD * 3, "en", "a", "x"),
        (3, GOOD * 3, "en", "a", "x"), (4, "\n".join([GOOD] * 400), "en", "b", "x"), (5, "one", "de", "c", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_rule_counts(docs):
    rows = quality_rules.judge(quality_rules.text_counts(docs)).collect()
    assert len(rows) == len(ROWS)
    texts = {r[0]: r[1] or "" for r in ROWS}
    for row in rows:
        words = texts[row.doc_id].split()
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.kept <= (not row.base_failed)
    assert quality_rules.judge(quality_rules.text_counts(docs.limit(0))).count() == 0


def test_lattice_sums_all_ways():
    pieces = lattice_model.first_pieces({b" a": 0, b"b": 1, b"ab": 2, b" ab": 3, b" ": 4, b"a": 5})
    score = dict(zip(pieces.hashes.tolist(), pieces.scores.tolist()))
    one = lambda piece: score[lattice_model.first_pieces({piece: 0}).hashes[0].item()]
    ways = [[b" ", b"a", b"b"], [b" a", b"b"], [b" ", b"ab"], [b" ab"]]
    want = math.log(sum(math.exp(sum(map(one, way))) for way in ways))
    total, uses = lattice_model.lattice([b"ab", b"b"], pieces, np.array([1.0, 0.0]))
    assert abs(total[0] - want) < 1e-4 and abs((uses > 0).sum() - 6) == 0


def test_text_scores(docs):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = lattice_model.score_texts(docs, F.coalesce(F.col("doc_id"), F.lit(0)) != 5, ranks, frequent_words=5).collect()
    counts = collections.Counter(w for r in ROWS if r[0] != 5 for w in [*(r[1] or "").split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    texts = {r[0]: r[1] or "" for r in ROWS}
    assert len(rows) == len(ROWS)
    for row in rows:
        words = [*texts[row.doc_id].split(), ""]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert abs(row.base_score - base) < 1e-6 * abs(base) and -math.inf < row.score < 0


# Made up for the test: insults whose neighbours differ from text to text, and ones in a set phrase.
def varied_insult(i):
    return f" {'abcdefghijklm'[i % 13]}x nitwit {'nopqrstuvwz'[i % 11]}y nitwit"


def phrased_insult(i):
    return f" k{i % 7} nitwit c{i % 5} nitwit"


@pytest.mark.parametrize("insult", [varied_insult, phrased_insult])
def test_classifiers_learn_and_take_odd_rows(spark, docs, insult):
    # Made up for the test: every third text is junk and every fourth holds an insult.
    texts = [(i, " ".join(f"{'$$' if i % 3 == 0 else ''}w{i * j % 97}" for j in range(30)) + (insult(i) if i % 4 == 0 else ""))
             for i in range(240)]
    made = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i, _ in texts] + [(None, 1, 1), (7, None, None)],
                                   "doc_id long, quality int, toxic int")
    machine = factorisation.fit_quality(made, labels, F.col("doc_id") < 160)
    scored = factorisation.score_quality(made, machine, keep=["doc_id"]).collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id >= 160]) > 0.95
    field = toxic_spans.fit_toxic(made, labels, F.col("doc_id") < 160)
    tagged = {r.doc_id: r for r in toxic_spans.tag_texts(made, field, ["doc_id"]).collect()}
    assert np.mean([(r.score > 0.5) == (i % 4 == 0) for i, r in tagged.items() if i >= 160]) > 0.95
    text = dict(texts)[200]
    assert any("nitwit" in text[s.start:s.end] for s in tagged[200].spans)
    assert factorisation.score_quality(docs, machine, "quality").count() == len(ROWS)
    assert toxic_spans.tag_texts(docs, field, ["doc_id"]).filter("score between 0 and 1").count() == len(ROWS)
    nothing = factorisation.fit_quality(made, labels, F.lit(False))
    assert factorisation.score_quality(docs.limit(0), nothing, "quality").count() == 0


def test_toxic_copies_count_once(spark):
    # Made up for the test: a quarter of the texts holds an insult, and one toxic text has many near copies.
    copied = "harbour lights were seen from far away by a nitwit who walked along the old pier in the rain with ticket"
    texts = [(i, " ".join(f"w{i * j % 97}" for j in range(30)) + (varied_insult(i) if i % 4 == 0 else "")) for i in range(240)]
    copies = [(-i, f"{copied} {i}") for i in range(1, 201)]
    made = spark.createDataFrame(texts + copies, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 0 or i % 4 == 0)) for i, _ in texts + copies], "doc_id long, toxic int")
    field = toxic_spans.fit_toxic(made, labels, F.col("doc_id") < 160)
    other = spark.createDataFrame([(1000, "harbour lights by the old pier")], "doc_id long, text string")
    tagged = {r.doc_id: r.score > 0.5 for r in toxic_spans.tag_texts(made.union(other), field, ["doc_id"]).collect()}
    assert np.mean([tagged[i] == (i % 4 == 0) for i in range(160, 240)]) > 0.95
    assert tagged[-1] and not tagged[1000]


def test_mix_meets_targets(spark, docs):
    sizes = spark.createDataFrame([(i, [None, "a", "b", "c"][i % 4], i % 50) for i in range(2000)], "doc_id long, source string, size long")
    rows = mixing.mix_documents(sizes, block_words=16).collect()
    assert len(rows) == 2000 and all(r.taken <= 2 * r.size for r in rows)
    taken: dict = collections.Counter()
    for r in rows:
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - 1.5 * sum(r.size for r in rows)) < 1
    assert all(abs(taken[s] - t) <= 0.02 * t + 16 for s, t in targets.items())
    again = mixing.mix_documents(sizes.repartition(5), block_words=16).collect()
    assert {r.doc_id: r.taken for r in rows} == {r.doc_id: r.taken for r in again}
    assert set(mixing.mix_texts(spark, docs, "").columns) == set(docs.columns)


def test_mixed_texts_meet_targets(spark, docs):
    # Made up for the test: texts of several blocks, and one row that occurs many times.
    rows = [(i, " ".join(["word"] * (100 + i * 37 % 400)), [None, "a", "b", "c"][i % 4]) for i in range(1200)]
    rows += [(5000, " ".join(["word"] * 300), "b")] * 40
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size: dict = collections.Counter()
    for _, text, source in rows:
        size[source] += len(text.split())
    targets = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(list(size.items()), "source string, size long")).collect()}
    assert any(0.5 < t / size[s] < 0.9 for s, t in targets.items())
    words: dict = collections.Counter()
    for r in mixing.mix_texts(spark, made, "").collect():
        words[r.source] += len(r.text.split())
    assert all(abs(words[s] - t) <= 500 + 2 * mixing.BLOCK_WORDS for s, t in targets.items()), (words, targets)
    empty = [r for r in mixing.mix_texts(spark, docs, "").collect() if not r.text]
    assert len(empty) == sum(not r[1] for r in ROWS)


def test_personal_data(spark):
    # Made up for the test: none of these addresses and numbers is real.
    texts = [None, "", "write to ann.b@mail.example.com or 10.0.0.255, not 10.0.0.256", "card 4111 1111 1111 1111 and 4111 1111 1111 1112",
             "call +1 (202) 555-0143 now"] + [f"reach badge id user{i}@mail.example.com today" for i in range(12)] + ["reach badge id QX-77-12 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, ["doc_id"]).collect()}
    kinds = lambda i: [(s.kind, texts[i][s.start:s.end]) for s in found[i].spans]
    assert kinds(2) == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255")] and not found[0].spans and not found[1].spans
    assert kinds(4) == [("phone", "+1 (202) 555-0143")]
    assert kinds(len(texts) - 1) == [("identifier", "QX-77-12")]
    clean = {r.doc_id: r.text for r in personal_data.redact(spark, docs, "").collect()}
    assert clean[0] is None and clean[4] == "call [PHONE] now" and re.fullmatch(r"write to \[EMAIL\] or \[IP\], not .*", clean[2])


def test_forms_match_in_endless_words():
    draw = random.Random(3)
    forms = [*personal_data.FORMS.values(), personal_data.VALUE]
    for _ in range(5000):
        text = "".join(draw.choices("a1.@-+_%)(= ,2]>:;", k=draw.randrange(1, 24)))
        for form in forms:
            assert [m.span() for m in personal_data.matches(form, text)] == [m.span() for m in re.finditer(form, text)]
    # a million letters would take hours if every one of them began a new attempt
    text = "a" * 1_000_000 + " x@mail.example.com " + "1" * 1_000_000
    assert personal_data.fixed_spans(text) == [("email", 1_000_001, 1_000_019)]


def test_marginals_count_all_tag_sequences(monkeypatch):
    draw = np.random.default_rng(5)
    field = toxic_spans.TagField(draw.normal(0, 0.6, toxic_spans.BUCKETS), -0.5, draw.normal(0, 1.5, (2, 2)))
    words = split_words([b"one two three four five six seven eight", b"", b"nine", b"ten eleven"], LETTERS)
    lean = field.bias + field.words[toxic_spans.features(words)].sum(1)
    want = []
    for text in (0, 2, 3):
        own = lean[words.owner == text]
        tags = np.array(list(itertools.product((0, 1), repeat=len(own))))
        weight = np.exp(tags @ own + field.moves[tags[:, :-1], tags[:, 1:]].sum(1))
        want += list(weight @ tags / weight.sum())
    for chain in (3, 4, 256):  # texts of several rows, the last one full or not, and of one row
        monkeypatch.setattr(toxic_spans, "CHAIN", chain)
        assert np.allclose(field.marginals(words), want)


def test_spans_are_code_points(spark):
    field = toxic_spans.TagField(np.full(toxic_spans.BUCKETS, 5.0), 0.0, np.zeros((2, 2)))
    texts = ["1 \u20ac nitwit 2 \U0001f600 fool", "12 fool"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in toxic_spans.tag_texts(made, field, ["doc_id"]).collect()}
    assert [[(s.start, s.end) for s in spans[i]] for i in (0, 1)] == [[(2, len(texts[0]))], [(3, 7)]]


def test_rules_take_any_column_names(spark):
    # Made up for the test: columns named like the working columns.
    rows = spark.createDataFrame([(1, GOOD * 4, "en", "a", 1, 2, 3)],
                                 "doc_id long, text string, lang string, source string, words int, limits int, places int")
    row = quality_rules.judge(quality_rules.text_counts(rows)).first()
    assert (row.words, row.limits, row.places, row.base_failed) == (1, 2, 3, True)


def test_text_score_is_the_sum_of_its_words(docs, monkeypatch):
    letters = {bytes([b]): b for b in range(256)} | {b" the": 256, b"th": 257, b"river": 258}
    pieces = lattice_model.first_pieces(letters)
    pieces.scores -= 3  # leaves some probability to the end of a text
    monkeypatch.setattr(lattice_model, "fit_pieces", lambda *_: pieces)
    end = math.log10(1 - np.exp(pieces.scores).sum())
    rows = lattice_model.score_texts(docs, F.lit(True), letters, frequent_words=5).collect()
    texts = {r[0]: r[1] or "" for r in ROWS}
    for row in rows:
        words = [w.encode() for w in texts[row.doc_id].split()]
        want = end + sum(lattice_model.lattice(words, pieces)[0]) / math.log(10) if words else end
        assert abs(row.score - want) < 1e-4 * abs(want)
