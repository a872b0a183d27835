"""Hard negatives for contrastive training: rows of other labels that score nearly like a positive.

Anchors are cut into batches, and each batch is spanned by a tree of short edges. A batch meets the
candidates group by group. There, the scores at an anchor bound those at the next one along an
edge: they differ by no more than the edge's length times the candidate's norm. Only candidates whose
bounds still reach the wanted scores are scored again. The first pass finds each anchor's best
rows of its own label, the second one the best rows of other labels within the windows these set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_ANCHORS = 2048
GROUP_ROWS = 8192
SCALE = 256
EXACT = 2.0 ** 53  # doubles hold all whole numbers up to here


def sound_rows(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, label, vector) of whole numbers, the floor of SCALE times each component.

    Rows with a null id, label or vector, or a null or non-finite component, drop out. Repeated rows
    with one id count once, with their smallest label and vector.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return (rows.dropna(subset=["vec_id", "label", "embedding"]).filter(sound)
            .select("vec_id", F.col("label").cast("long"), vector.alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def span(batch: pa.Table) -> pa.Table:
    """The anchors of a batch with their tree: each one's ``parent`` (-1 for the first) and ``edge``.

    Anchors come in an order (``place``) in which every parent precedes its children, and the child
    with the most anchors below it comes last, so that few parents' scores are needed at any time.
    """
    vectors = matrix(batch["vector"]).astype(float)
    n = len(vectors)
    parent, edge = np.full(n, -1), np.zeros(n)
    nearest, distance, joined = np.full(n, -1), np.full(n, np.inf), []
    at = 0
    for _ in range(n):
        joined.append(at)
        parent[at], edge[at] = nearest[at], 0 if nearest[at] < 0 else distance[at]
        distance[at] = -1
        apart = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
        closer = apart < distance
        nearest[closer], distance[closer] = at, apart[closer]
        at = int(np.argmax(np.where(distance < 0, -np.inf, -distance)))
    below = np.ones(n, int)
    children: list[list[int]] = [[] for _ in range(n)]
    for i in reversed(joined[1:]):
        below[parent[i]] += below[i]
        children[parent[i]].append(i)
    place, stack = np.zeros(n, int), [joined[0]]
    for number in range(n):
        i = stack.pop()
        place[i] = number
        stack += sorted(children[i], key=lambda c: -below[c])
    return (batch.append_column("place", pa.array(place)).append_column("edge", pa.array(edge))
            .append_column("parent", pa.array(np.where(parent < 0, -1, place[parent]))))


def walk(anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, vectors: np.ndarray,
         wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the candidates that are ``wanted`` by their bounds, and their exact scores.

    ``wanted`` gets the anchor's place and the lowest and highest possible score of each candidate.
    """
    width = max(anchors.shape[1], vectors.shape[1])
    anchors, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, vectors))
    kind = float if float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width < EXACT else np.int64
    anchors, vectors = anchors.astype(kind), vectors.astype(kind)
    norms = np.sqrt((vectors.astype(float) ** 2).sum(1))
    last_child = np.full(len(parent), -1)
    last_child[parent[1:]] = np.arange(1, len(parent))
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for i, above in enumerate(parent.tolist()):
        if above < 0:
            low, high = np.full(len(vectors), -np.inf), np.full(len(vectors), np.inf)
        else:
            reach = edge[i] * norms * (1 + 1e-9) + 1  # rounding never makes a bound too tight
            low, high = bounds[above][0] - reach, bounds[above][1] + reach
            if last_child[above] == i:
                del bounds[above]
        rows = np.flatnonzero(wanted(i, low, high)) if above >= 0 else np.arange(len(vectors))
        scores = vectors[rows] @ anchors[i]
        low[rows] = high[rows] = scores
        if last_child[i] >= 0:
            bounds[i] = low, high
        yield i, rows, scores.astype(np.int64)


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def kth_highest(values: np.ndarray, k: int) -> float:
    """The k-th highest value, which k candidates reach for certain; with fewer, there is no bound."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives close to that positive.

    ``rows`` has (vec_id, label, vector) as from :func:`sound_rows`, ``anchors`` the vec_id of some.
    Scores are inner products, ties go to smaller ids. The positives are an anchor's best other rows
    of its label; negatives have other labels and score from ``low`` to ``high`` per cent of the
    positive. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score;
    an anchor without positives, or a positive without negatives, has no rows.
    """
    groups, batches = (max(1, -(-d.count() // size)) for d, size in ((rows, GROUP_ROWS), (anchors, BATCH_ANCHORS)))
    batch = F.pmod(F.xxhash64("vec_id"), F.lit(batches)).cast("int").alias("batch")
    tree = (rows.join(anchors.select("vec_id"), "vec_id", "left_semi").select("*", batch).groupBy("batch").applyInArrow(
        span, "vec_id long, label long, vector array<bigint>, batch int, place long, edge double, parent long").checkpoint())
    dealt = rows.select("*", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("group"),
                        F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch")).groupBy("batch", "group")
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")

    def sides(batch: pa.Table, group: pa.Table) -> tuple:
        batch = batch.sort_by("place")
        return (*(batch[c].to_numpy() for c in ("vec_id", "label")), matrix(batch["vector"]), batch["parent"].to_numpy(),
                batch["edge"].to_numpy(), group["vec_id"].to_numpy(), group["label"].to_numpy(), matrix(group["vector"]))

    def same_label(batch: pa.Table, group: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if len(batch) and len(group):
            own, label, vectors, parent, edge, ids, labels, others = sides(batch, group)

            def wanted(i: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
                fits = (labels == label[i]) & (ids != own[i])
                return fits & (most >= kth_highest(least[fits], positives))

            for i, at, scores in walk(vectors, parent, edge, others, wanted):
                fits = (labels[at] == label[i]) & (ids[at] != own[i])
                at, scores = at[fits], scores[fits]
                best = best_first(ids[at], scores, positives)
                found.append((np.full(len(best), own[i]), ids[at][best], scores[best]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))

    score_order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = (tree.select("*", every_group).groupBy("batch", "group").cogroup(dealt)
             .applyInArrow(same_label, "anchor_id long, positive_id long, positive_score long")
             .withColumn("place", F.row_number().over(score_order)).filter(F.col("place") <= positives))
    goals = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("positive_id", "positive_score"))).alias("goals"))

    def other_labels(batch: pa.Table, group: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 5]
        if len(batch) and len(group):
            own, label, vectors, parent, edge, ids, labels, others = sides(batch, group)
            goals = [g or [] for g in batch.sort_by("place")["goals"].to_pylist()]

            def wanted(i: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
                out = np.zeros(len(ids), bool)
                for goal in goals[i]:
                    bottom, top = low * goal["positive_score"] / 100 - 1, high * goal["positive_score"] / 100 + 1
                    fits = (labels != label[i]) & (most >= bottom) & (least <= top)
                    certain = fits & (least >= bottom + 2) & (most <= top - 2)
                    out |= fits & (most >= kth_highest(least[certain], negatives))
                return out

            for i, at, scores in walk(vectors, parent, edge, others, wanted):
                for goal in goals[i]:
                    positive = goal["positive_score"]
                    fits = (labels[at] != label[i]) & (100 * scores >= low * positive) & (100 * scores <= high * positive)
                    best = best_first(ids[at][fits], scores[fits], negatives)
                    found.append((*(np.full(len(best), x) for x in (own[i], goal["positive_id"], positive)),
                                  ids[at][fits][best], scores[fits][best]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (tree.join(goals, "vec_id", "left").select("*", every_group).groupBy("batch", "group").cogroup(dealt)
            .applyInArrow(other_labels, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; labels of every seventh row move on by one first."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = sound_rows(spark.read.parquet(f"{folder}/embeddings.parquet").withColumn("label", moved))
    return hard_negatives(rows, rows.filter(F.col("vec_id") % 100 == 0))
