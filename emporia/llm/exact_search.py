"""Exact top-k search by inner product, block at a time.

Vectors are cut into groups of bounded size, queries into batches, and each batch meets each
group once. Within a group, ranges of ids form blocks that know the largest and smallest value
of every component. A query takes the blocks in the order of the highest score that they could
hold, scores each through its rows, and stops when no block left can reach its k-th best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUP_ROWS = 32_768
BATCH_QUERIES = 512
BLOCK_ROWS = 256
EXACT = 2.0 ** 53  # doubles hold all whole numbers up to here


def whole_vectors(rows: DataFrame, scale: int = 1024, vector: str = "embedding") -> DataFrame:
    """Rows (vec_id, vector) of whole numbers, the floor of ``scale`` times each component.

    Rows with a null id, a null vector, or a null or non-finite component drop out.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col(vector).isNotNull()).filter(sound)
            .select("vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and their vectors; of several rows with one id, the smallest vector counts.

    Shorter vectors are filled up with zeros.
    """
    ids = table["vec_id"].to_numpy()
    lists = table["vector"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(ids), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], out[i].tolist())))
    first = np.concatenate([[True], np.diff(ids[order]) != 0])[: len(ids)]
    return ids[order][first], out[order][first]


def best_of_group(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors of other ids, as query ids, ids and scores; ties to small ids."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    kind = np.float64 if reach < EXACT else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = (f.reduceat(vectors, starts, axis=0) for f in (np.maximum, np.minimum))
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    out: list[tuple[np.ndarray, ...]] = []
    for query_id, query, bound in zip(query_ids, queries, bounds):
        best_ids, best = np.empty(0, np.int64), np.empty(0, kind)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[-1]:
                break
            rows = slice(starts[b], starts[b] + BLOCK_ROWS)
            other = ids[rows] != query_id
            best_ids = np.concatenate([best_ids, ids[rows][other]])
            best = np.concatenate([best, (vectors[rows] @ query)[other]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
        out.append((np.full(len(best), query_id), best_ids, best))
    return tuple(np.concatenate(c) for c in zip(*out))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rows (query_id, rank, vec_id, score) of each query's ``k`` highest inner products.

    Both sides have (vec_id, vector) with whole numbers; a query's own id is left out, and fewer
    other rows give fewer ranks. Batches and groups keep their size as the tables grow.
    """
    groups = -(-vectors.count() // GROUP_ROWS)
    batches = -(-queries.count() // BATCH_QUERIES)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part: Column = F.pmod(F.xxhash64("vec_id"), F.lit(max(parts, 1))).cast("int")
        return rows.select("*", part.alias(own), F.explode(F.sequence(F.lit(0), F.lit(max(copies, 1) - 1))).alias(other))

    def search(batch: pa.Table, group: pa.Table) -> pa.Table:
        if not len(batch) or not len(group):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        found = best_of_group(*matrix(batch), *matrix(group), k)
        return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(("query_id", "vec_id", "score"), found)})

    left = dealt(queries, "batch", batches, "group", groups).groupBy("batch", "group")
    right = dealt(vectors, "group", groups, "batch", batches).groupBy("batch", "group")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
