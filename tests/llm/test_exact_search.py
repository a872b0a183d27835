"""Search results equal a full comparison of small made-up vectors."""

import math

from emporia.llm.exact_search import top_k, whole_vectors


def test_equals_full_comparison(spark):
    rows = [(i, [math.sin(i * j + j) * (1 + i % 5) for j in range(1, 7)]) for i in range(700)]
    rows += [(700, None), (701, [1.0, None]), (702, [float("nan")]), (None, [1.0]), (703, [float("inf")]), (704, []),
             (5, rows[5][1]), (705, [0.5, 0.25]), (706, rows[3][1]), (100, rows[100][1])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got: dict = {}
    for r in top_k(vectors, vectors.filter("vec_id % 100 = 0"), 10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    known = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    assert set(got) == {i for i in known if i % 100 == 0}
    for q, found in got.items():
        want = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)[:10]
        assert sorted(found) == [(n, i, -s) for n, (s, i) in enumerate(want, 1)]


def test_empty_and_single(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert top_k(none, none).count() == 0
    one = spark.createDataFrame([(0, [1, 2])], "vec_id long, vector array<bigint>")
    assert top_k(one, one).count() == 0
