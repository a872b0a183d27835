"""Quality classifier: a factorisation machine over hashed words and structure statistics.

Each text becomes a bounded row of features: term weights of words hashed into buckets and a
few statistics of its structure and length. The machine adds a linear part and low-rank
interactions of every pair of features, computed in linear time as half of the square of a
sum less the sum of squares. It is fitted on a bounded sample of labelled documents and
scores every document where it lies, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.labels import labelled_sample
from emporia.llm.texts import byte_table, documents, fold, free_name, map_texts, split_words

BUCKETS = 1024
SAMPLE_ROWS = 4000
KEEP_AT = 0.7
UPPER, LOWER, DIGITS = (byte_table(bytes(range(*r))) for r in ((65, 91), (97, 123), (48, 58)))
MARKS = byte_table(b"#*$%&|<>=_~^\\{}[]")
STOPS = byte_table(b".,;:!?")
N_STATS = 12


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of features per text: hashed words, then structure and length statistics."""
    n = len(texts)
    words = split_words(texts)
    count = np.bincount(words.owner, minlength=n)
    bucket = (words.hash % np.uint64(BUCKETS)).astype(np.int64)
    hashed = np.log1p(np.bincount(words.owner * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS))
    hashed /= np.maximum(np.sqrt((hashed ** 2).sum(1, keepdims=True)), 1e-9)

    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    size = np.maximum(np.diff(words.text_start), 1).astype(float)
    share = [np.add.reduceat(table[raw], words.text_start[:-1], dtype=np.int64) / size
             for table in (UPPER, DIGITS, MARKS, STOPS)]
    lines = np.add.reduceat(raw == 10, words.text_start[:-1], dtype=np.int64)
    per_word = np.maximum(count, 1)
    order = np.lexsort((words.hash, words.owner))
    new = np.ones(len(order), bool)
    new[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (words.owner[order][1:] != words.owner[order][:-1])
    distinct = np.bincount(words.owner[order][new], minlength=n)
    runs = np.diff(np.append(np.flatnonzero(new), len(order)))
    most = np.zeros(n)
    np.maximum.at(most, words.owner[order][new], runs)
    again = (words.owner[1:] == words.owner[:-1]) & (words.hash[1:] == words.hash[:-1])
    repeats = np.bincount(words.owner[1:][again], minlength=n)
    stats = np.stack([*share, distinct / per_word, most / per_word, repeats / per_word,
                      np.log1p(count) / 10, np.log1p(size) / 12, size / per_word / 20,
                      np.minimum(lines / per_word, 1), count == 0], axis=1)
    return np.hstack([hashed, stats]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """A fitted machine: features are shifted and scaled, then weighed alone and in pairs."""

    shift: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.shift) * self.scale
        pairs = ((x @ self.factors) ** 2 - (x ** 2) @ (self.factors ** 2)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -40, 40)))


def fit_machine(features: np.ndarray, labels: np.ndarray, rank: int = 6, rounds: int = 250,
                rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Minimise the log loss over all given rows with Adam; without rows every score is 0.5."""
    width = features.shape[1]
    shift, scale = np.zeros(width, np.float32), np.full(width, 4, np.float32)
    if len(features):
        shift[-N_STATS:] = features[:, -N_STATS:].mean(0)
        scale[-N_STATS:] = 1 / (features[:, -N_STATS:].std(0) + 0.02)
    x = (features - shift) * scale
    squares, y = x ** 2, labels.astype(np.float32)
    start = np.random.default_rng(seed).normal(0, 0.01, (width, rank)).astype(np.float32)
    values = [np.zeros(1, np.float32), np.zeros(width, np.float32), start]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, rounds + 1 if len(x) else 1):
        bias, weights, factors = values
        sums = x @ factors
        out = bias + x @ weights + (sums ** 2 - squares @ factors ** 2).sum(1) / 2
        error = (1 / (1 + np.exp(-np.clip(out, -40, 40))) - y) / len(x)
        slopes = [error.sum(keepdims=True), x.T @ error + decay * weights,
                  x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * factors + decay * factors]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope ** 2
            values[i] = values[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    return FactorisationMachine(shift, scale, float(values[0][0]), values[1], values[2])


def fit_quality(docs: DataFrame, labels: DataFrame, training: Column,
                sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents that meet ``training``.

    The features are made in the tasks; the driver gets ``sample_rows`` bounded rows of them.
    """
    sample = labelled_sample(docs, labels, "quality", training, sample_rows)
    made = map_texts(sample, T.StructType().add("features", T.BinaryType()),
                     lambda texts: [[row.tobytes() for row in text_features(texts)]], ["doc_id", "label"])
    rows = sorted(made.select("doc_id", "label", "features").collect())
    features = np.frombuffer(b"".join(bytes(r.features) for r in rows), np.float32)
    return fit_machine(features.reshape(-1, BUCKETS + N_STATS), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, machine: FactorisationMachine, score: str = "score",
                  keep: list[str] | None = None) -> DataFrame:
    """Every row with its probability of being good text; a null text scores as an empty one."""
    return map_texts(docs, T.StructType().add(score, T.DoubleType()),
                     lambda texts: [machine.score(text_features(texts)).astype(float)], keep)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a machine that never saw a quarter of the labels."""
    docs, held_out = documents(spark, folder), fold("doc_id", 4) == 2
    machine = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return (score_quality(docs, machine, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= KEEP_AT).cast("int").alias("predicted")))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts, with their columns unchanged."""
    machine = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), fold("doc_id", 4) != 2)
    score = free_name(docs, "score")
    return score_quality(docs, machine, score).filter(F.col(score) >= KEEP_AT).drop(score)
