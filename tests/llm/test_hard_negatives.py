"""Mined rows equal a full comparison of small made-up vectors."""

import math
import random

import numpy as np
import pytest

from emporia.llm import hard_negatives as mining


def plain(rows, is_anchor, positives=5, negatives=10):
    known = {}
    for i, v, label in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            row = (label, [math.floor(256 * x) for x in v])
            known[i] = min(known.get(i, row), row)
    out = []
    for a, (label, v) in known.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            near = [(i, -t) for t, i, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            out += [(a, p, n, i, -s, t) for n, (i, t) in enumerate(near, 1)]
    return sorted(out)


def made_up(n):
    """Vectors around a few centres, some repeated, some with gaps."""
    draw = random.Random(n)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [c + draw.gauss(0, 0.2) for c in centres[i % 6]], draw.randrange(4)) for i in range(n)]
    rows += [(n, None, 1), (n + 1, [1.0, None], 1), (n + 2, [float("nan")], 1), (n + 3, [1.0], None), (None, [1.0], 1),
             (n + 4, [], 2), (n + 5, [0.5, 0.25], 2), (n + 6, rows[0][1], 3), (0, rows[0][1], rows[0][2]), (5, [9.0], 0)]
    return rows


@pytest.mark.parametrize("batch,group", [(2048, 8192), (16, 50)])
def test_equals_full_comparison(spark, monkeypatch, batch, group):
    monkeypatch.setattr(mining, "BATCH_ANCHORS", batch)
    monkeypatch.setattr(mining, "GROUP_ROWS", group)
    rows = made_up(400)
    found = mining.sound_rows(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = mining.hard_negatives(found, found.filter("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_bounds_spare_scores():
    """Along short edges, most candidates that can't be wanted are never scored again."""
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 100, (20, 16))
    vectors = np.floor(np.repeat(centres, 50, 0) + draw.normal(0, 2, (1000, 16))).astype(np.int64)
    anchors = vectors[::10]
    parent, edge = np.arange(-1, 99), np.concatenate([[0], np.sqrt(((anchors[1:] - anchors[:-1]) ** 2).sum(1))])
    scored = 0
    for i, rows, scores in mining.walk(anchors, parent, edge, vectors, lambda i, low, high: high >= 100_000):
        exact = vectors @ anchors[i]
        assert set(np.flatnonzero(exact >= 100_000)) <= set(rows) and (exact[rows] == scores).all()
        scored += len(rows)
    assert scored < 50_000


def test_few_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label long, vector array<bigint>")
    assert mining.hard_negatives(none, none).count() == 0
    two = spark.createDataFrame([(0, 1, [3, 4]), (1, 2, [3, 4])], "vec_id long, label long, vector array<bigint>")
    assert mining.hard_negatives(two, two).count() == 0


def test_stored_vectors(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    moved = [(i, v, (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows]
    got = mining.mined_negatives(spark, sf_small).collect()
    assert sorted(map(tuple, got)) == plain(moved, lambda i: i % 100 == 0)
