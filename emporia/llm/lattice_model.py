"""Language model scores that sum over every way to cut a text into given pieces.

The pieces and their first scores come from an existing vocabulary; expectation-maximisation
over all words of the training documents fits the scores to the corpus. A text's probability
is the sum over all segmentations, by a forward recursion in log space. No piece crosses from
one word into the next, so the sum is a product over words, and each distinct word of the
corpus is solved once. Scores of the most frequent words go to all tasks in a table of fixed
size; the other words of each document meet theirs in a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.byte_pairs import read_ranks
from emporia.llm.texts import documents, fold, mix, prefix_sums, range_hashes, slices, split_words
from emporia.session import checkpoint_dir

CELLS = 1 << 18
FREQUENT_WORDS = 1 << 18
COUNTED_WORDS = 300_000
ROUNDS = 3


@dataclass
class Pieces:
    """Hashes of pieces in sorted order, with natural log scores; ``longest`` is in bytes."""

    hashes: np.ndarray
    scores: np.ndarray
    longest: int

    def __post_init__(self):
        # most hashes find a place of their own in the first table, the rest in the next ones
        self.tables, left = [], np.arange(len(self.hashes))
        while len(left):
            slot = self._slots(self.hashes[left], len(self.tables))
            table = np.full(1 << 20, -1, np.int32)
            table[slot] = left
            self.tables.append(table)
            left = left[table[slot] != left]

    @staticmethod
    def _slots(hashes: np.ndarray, level: int) -> np.ndarray:
        return ((hashes >> np.uint64(10 * level)) & np.uint64((1 << 20) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The index of each hash, or -1."""
        out = np.full(hashes.shape, -1, np.int32)
        for level, table in enumerate(self.tables):
            index = table[self._slots(hashes, level)]
            out = np.where((index >= 0) & (self.hashes[index] == hashes), index, out)
        return out


def first_pieces(ranks: dict[bytes, int]) -> Pieces:
    """Pieces of an existing vocabulary; a piece's first score falls with its rank."""
    chosen = [p for p in ranks if len(p) == 1 or len((b"." + p[1:] + b".").split()) == 1]  # no blank but the first byte
    data = np.frombuffer(b"".join(chosen), np.uint8)
    end = np.cumsum([len(p) for p in chosen])
    hashes = range_hashes(prefix_sums(data), np.concatenate([[0], end[:-1]]), end)
    order = np.argsort(hashes)
    rank = np.array([ranks[p] for p in chosen], float)[order]
    return Pieces(hashes[order], -np.log(rank + 10) - np.log(np.log(len(rank) + 10)), max(map(len, chosen), default=0))


def by_length(words: list[bytes]) -> Iterator[np.ndarray]:
    """Indices of words of about one length, few enough for one matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    start = 0
    while start < len(order):
        size = max(1, CELLS // (int(lengths[order[start]]) + 1))
        part = order[start:start + size]
        part = part[lengths[part] <= 1.25 * lengths[part[0]] + 2]
        yield part
        start += len(part)


def lattice(words: list[bytes], pieces: Pieces, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The log probability of each word after a blank, and expected uses of each piece.

    The uses, weighted by ``weights``, need a backward recursion; without weights they are 0.
    """
    total, uses = np.zeros(len(words)), np.zeros(len(pieces.scores))
    for part in by_length(words):
        texts = [b" " + words[i] for i in part]
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        longest, rows = int(size.max()), np.arange(len(texts))
        sums = prefix_sums(np.frombuffer(b"".join(texts), np.uint8))
        begin = np.cumsum(size) - size
        steps = []
        scores = pieces.scores.astype(np.float32)
        for length in range(1, min(longest, pieces.longest) + 1):
            start = np.arange(longest - length + 1)
            inside = start + length <= size[:, None]
            at = np.where(inside, begin[:, None] + start, 0)
            index = pieces.find(range_hashes(sums, at, at + length * inside))
            index = np.where(inside, index, -1)
            if (index >= 0).any():
                steps.append((length, index, np.where(index >= 0, scores[index], -np.inf)))
        ahead = np.full((len(texts), longest + 1), -np.inf, np.float32)
        ahead[:, 0] = 0
        for j in range(1, longest + 1):
            ways = np.stack([ahead[:, j - n] + s[:, j - n] for n, _, s in steps if n <= j])
            top = np.maximum(ways.max(0), np.float32(-1e30))
            with np.errstate(divide="ignore"):
                ahead[:, j] = top + np.log(np.exp(ways - top).sum(0))
        total[part] = ahead[rows, size]
        if weights is None:
            continue
        back = np.full_like(ahead, -np.inf)
        back[rows, size] = 0
        for i in range(longest - 1, -1, -1):
            ways = np.stack([back[:, i], *(back[:, i + n] + s[:, i] for n, _, s in steps if i + n <= longest)])
            top = np.maximum(ways.max(0), np.float32(-1e30))
            with np.errstate(divide="ignore"):
                back[:, i] = top + np.log(np.exp(ways - top).sum(0))
        for n, index, score in steps:
            share = np.exp(ahead[:, :-n] + score + back[:, n:] - total[part, None]) * weights[part, None]
            used = index >= 0
            uses += np.bincount(index[used], share[used], len(uses))
    return total, uses


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """Every word of all texts in lower case, with its count in the training rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def emit() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "count"])
            counts.clear()
            return out

        for batch in batches:
            for text, learn in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = (text or b"").lower().split()
                counts.update(words if learn else dict.fromkeys(words, 0))
                if len(counts) > COUNTED_WORDS:
                    yield emit()
        yield emit()

    return (docs.select(F.col("text").cast("binary"), training).mapInArrow(run, "word binary, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def fit_pieces(counts: DataFrame, n_texts: int, pieces: Pieces, rounds: int = ROUNDS) -> Pieces:
    """Fit the scores to all counted words and ``n_texts`` ends of texts.

    The driver gets one number per piece and round. Single bytes always keep some probability,
    so every word has one.
    """
    single = np.isin(pieces.hashes, range_hashes(prefix_sums(np.arange(256, dtype=np.uint8)), np.arange(256), np.arange(1, 257)))
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            uses = np.zeros(len(pieces.scores))
            for batch in batches:
                uses += lattice(batch.column(0).to_pylist(), pieces, batch.column(1).to_numpy().astype(float))[1]
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], names=["piece", "uses"])

        found = counts.filter("count > 0").mapInArrow(expect, "piece long, uses double")
        uses = np.where(single, 0.5, 0.0)
        for row in found.groupBy("piece").agg(F.sum("uses").alias("uses")).toLocalIterator():
            uses[row.piece] += row.uses
        with np.errstate(divide="ignore"):
            scores = np.log(uses) - np.log(uses.sum() + n_texts + 1)
        alive = scores > -60
        pieces, single = Pieces(pieces.hashes[alive], scores[alive], pieces.longest), single[alive]
    return pieces


def score_words(counts: DataFrame, pieces: Pieces) -> DataFrame:
    """Rows (hash, count, log10 probability) of all counted words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            score = lattice(words, pieces)[0] / np.log(10)
            yield pa.RecordBatch.from_arrays([pa.array(split_words(words).hash.view(np.int64)), batch.column(1),
                                              pa.array(score)], names=["hash", "count", "score"])

    return counts.mapInArrow(run, "hash long, count long, score double")


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """Words with counts from a bound on, set by a histogram of counts so that at most ``most`` pass."""
    level = F.floor(8 * F.log2(F.col("count") + 1))
    bound, left = 0, most
    for row in sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True):  # some 500 at most
        left -= row["count"]
        if left < 0:
            bound = row.level + 1
            break
    return words.filter(level >= bound)


def score_texts(docs: DataFrame, training: Column, ranks: dict[bytes, int],
                frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Each row's log10 probabilities, learned from the rows that meet ``training``.

    ``docs`` has doc_id and text. Returns doc_id, n_tokens (words and one end), n_known (those
    that the training rows have), train_tokens, base_score (add-one word frequencies) and score
    (the lattice model). A null text is empty and holds just its end. Repeated rows each get
    their result; an empty table gives none.
    """
    checkpoint_dir(docs.sparkSession)
    counts = count_words(docs, training).checkpoint()
    texts = docs.filter(training).count()
    seen = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    total, distinct = seen[0] + texts, seen[1] + (texts > 0)
    pieces = fit_pieces(counts, texts, first_pieces(ranks))
    words = score_words(counts, pieces).checkpoint()

    top = most_frequent(words, frequent_words).toPandas().sort_values("hash")
    known = [top["hash"].to_numpy(), top["count"].to_numpy(), top["score"].to_numpy()]
    shared = docs.sparkSession.sparkContext.broadcast(known)
    smooth = float(np.log10(total + distinct + 1))
    # a text ends with the probability that all pieces leave
    end = (float(np.log10(texts + 1)) - smooth, float(np.log10(max(1 - np.exp(pieces.scores).sum(), 1e-15))))
    names = ["row", "doc_id", "hash", "n", "n_tokens", "n_known", "base", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counted, scores = shared.value
        for batch in batches:
            for start, texts_ in slices(batch.column(2).to_pylist()):
                size = len(texts_)
                found = split_words(texts_)
                hash_, owner = found.hash.view(np.int64), found.owner
                at = np.minimum(np.searchsorted(hashes, hash_), max(len(hashes) - 1, 0))
                hit = hashes[at] == hash_ if len(hashes) else np.zeros(len(hash_), bool)
                at, own = at[hit], owner[hit]
                base = np.bincount(own, np.log10(counted[at] + 1) - smooth, size) + end[0]
                score = np.bincount(own, scores[at], size) + end[1]
                n_known = np.bincount(own, counted[at] > 0, size).astype(np.int64) + (texts > 0)
                n_tokens = np.bincount(owner, minlength=size) + 1
                # one row for each text, under a key that no word shares, then its rarer words
                rows = batch.column(0).slice(start, size).to_numpy()
                rare = np.stack([owner[~hit], hash_[~hit]])
                blank = np.zeros(rare.shape[1])
                ids = batch.column(1).slice(start, size)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([rows, rows[rare[0]]])),
                    pa.concat_arrays([ids, pa.nulls(rare.shape[1], ids.type)]),
                    pa.array(np.concatenate([mix(~rows.astype(np.uint64)).view(np.int64), rare[1]])),
                    pa.array(np.repeat([0, 1], [size, rare.shape[1]])),
                    pa.array(np.concatenate([n_tokens, blank.astype(np.int64)])),
                    pa.array(np.concatenate([n_known, blank.astype(np.int64)])),
                    pa.array(np.concatenate([base, blank])), pa.array(np.concatenate([score, blank]))], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary"))
    parts = rows.mapInArrow(run, f"row long, doc_id {kind}, hash long, n long, n_tokens long, n_known long, "
                                 "base double, score double")
    rare = words.select("hash", "count", F.col("score").alias("word_score"))
    count, n = F.coalesce("count", F.lit(0)), F.col("n")
    joined = parts.join(rare, "hash", "left").select(
        "row", "doc_id", "n_tokens", (F.col("n_known") + F.when(count > 0, n).otherwise(0)).alias("n_known"),
        (F.col("base") + n * (F.log10(count + 1) - smooth)).alias("base"),
        (F.col("score") + n * F.coalesce("word_score", F.lit(0.0))).alias("score"))
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row")


def text_scores(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Scores of all documents by a model that never saw a seventh of them."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held_out = fold("doc_id", 7) == 2
    scored = score_texts(documents(spark, folder).select("doc_id", "text"), ~held_out, read_ranks(rank_file))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
