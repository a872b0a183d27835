"""Toxic spans: a linear-chain conditional random field over the words of a text.

Only documents are labelled, so token labels come first: a word of a toxic document is
tagged when the word or its beginning is frequent there and almost absent from clean ones.
Copies and near copies of one text count once, as they prove no more than one text does. The
field then learns weights of words and beginnings and tag transitions from the tagged sequences.
Every text is scored whole: the forward and backward recursions run over all its words, and the
marginals give the document's score and the offending offsets. Long texts lie in rows of ``CHAIN``
words, and each row takes over the state in which the one before and the one after it leave off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.labels import labelled_sample
from emporia.llm.shingle_join import close_rows, ngram_sets
from emporia.llm.texts import LETTERS, Words, documents, fold, map_texts, range_hashes, split_words

CHAIN = 256
BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6, 7)  # bytes
SAMPLE_ROWS = 2500
SAMPLE_CHAINS = 3000
SKETCH_GRAMS = 256
COPY_PERCENT = 50  # near copies share this much of their word n-grams
MIN_TEXTS = 3


def chains(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place each word in a row of at most CHAIN words of one text: row, column, row's text."""
    counts = np.bincount(words.owner, minlength=len(words.text_start) - 1)
    place = np.arange(len(words.owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = -(-counts // CHAIN)
    row = np.repeat(np.cumsum(rows) - rows, counts) + place // CHAIN
    return row, place % CHAIN, np.repeat(np.arange(len(counts)), rows)


def features(words: Words) -> np.ndarray:
    """Buckets of each word and of its beginnings, one row per word."""
    begun = [range_hashes(words.sums, words.start, np.minimum(words.start + n, words.end)) + np.uint64(n)
             for n in BEGINNINGS]
    return (np.stack([words.hash, *begun], axis=1) % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class TagField:
    """Two tags, clean and toxic: a weight for each bucket and for each pair of tags."""

    words: np.ndarray
    bias: float
    moves: np.ndarray

    def sweep(self, lean: np.ndarray, filled: np.ndarray, before: np.ndarray | None = None,
              after: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log-odds of the toxic tag; padding is at the end of a row.

        ``before`` and ``after`` are the odds that a row's neighbours pass on to it, NaN where it has none.
        """
        # as odds the recursions need no logarithm, and the moves bound every factor
        m, odds = np.exp(self.moves), np.exp(np.clip(lean, -40, 40)).T.copy()
        ahead, back = odds.copy(), np.ones_like(odds)
        follows = filled.T
        if before is not None:
            ahead[0] *= np.where(np.isnan(before), 1, (m[0, 1] + m[1, 1] * before) / (m[0, 0] + m[1, 0] * before))
            back[-1] = np.where(np.isnan(after), 1, (m[1, 0] + m[1, 1] * after) / (m[0, 0] + m[0, 1] * after))
        for t in range(1, len(odds)):
            f = ahead[t - 1]
            ahead[t] *= (m[0, 1] + m[1, 1] * f) / (m[0, 0] + m[1, 0] * f)
        for t in range(len(odds) - 2, -1, -1):
            b = odds[t + 1] * back[t + 1]
            back[t] = np.where(follows[t + 1], (m[1, 0] + m[1, 1] * b) / (m[0, 0] + m[0, 1] * b), 1)
        return np.log(ahead).T, np.log(back).T

    def passed_on(self, lean: np.ndarray, texts: np.ndarray, ends: np.ndarray, forward: bool) -> np.ndarray:
        """The odds that each row gets from the row before it in its text, or from the one after it.

        ``ends`` are the odds with which a row leaves off if it gets none. A whole row maps the odds
        it gets to those it passes on by a 2 x 2 matrix, so long texts take one step for each row.
        """
        m = np.exp(self.moves)
        step, columns = (m.T, range(lean.shape[1])) if forward else (m, range(lean.shape[1] - 1, -1, -1))
        odds = np.exp(np.clip(lean, -40, 40))
        through = np.broadcast_to(np.eye(2), (len(lean), 2, 2))
        for t in columns:
            through = step @ through
            through[:, 1] *= odds[:, t, None]
            through /= through.max((1, 2), keepdims=True)
        out = np.full(len(texts), np.nan)
        way = 1 if forward else -1
        rows = range(1, len(texts)) if forward else range(len(texts) - 2, -1, -1)
        for r in rows:
            last = r - way
            if texts[r] == texts[last]:
                (a, b), (c, d) = through[last]
                out[r] = ends[last] if np.isnan(out[last]) else (c + d * out[last]) / (a + b * out[last])
        return out

    def marginals(self, words: Words) -> np.ndarray:
        """The probability of each word to be toxic, given its whole text."""
        row, column, texts = chains(words)
        width = int(column.max(initial=-1)) + 1
        lean, filled = np.zeros((len(texts), width)), np.zeros((len(texts), width), bool)
        lean[row, column] = self.bias + self.words[features(words)].sum(1)
        filled[row, column] = True
        ahead, back = self.sweep(lean, filled)
        long = np.bincount(texts)[texts] > 1 if len(texts) else np.zeros(0, bool)
        if long.any():
            part, owner = lean[long], texts[long]
            before = self.passed_on(part, owner, np.exp(ahead[long, -1]), True)
            after = self.passed_on(part, owner, np.exp((np.clip(lean, -40, 40) + back)[long, 0]), False)
            ahead[long], back[long] = self.sweep(part, filled[long], before, after)
        return sigmoid((ahead + back)[row, column])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def different_texts(sketches: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """A number for each text, equal for copies and near copies with the same label.

    Sketches are the smallest n-gram hashes of a text, which overlap about as the whole sets do.
    """
    group = np.arange(len(sketches))
    for label in (False, True):
        rows = np.flatnonzero(toxic == label)
        if len(rows):
            sizes = np.array([len(sketches[i]) for i in rows])
            links = close_rows(sizes, np.concatenate([sketches[i] for i in rows]), np.zeros(len(rows)), COPY_PERCENT)
            for a, b in links:
                group[group == group[rows[b]]] = group[rows[a]]
    return group


def telling(values: np.ndarray, filled: np.ndarray, toxic: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the values that tell toxic texts from clean ones; rows are chains of a text."""
    owner = np.broadcast_to(text[:, None], values.shape)

    def texts_with(rows: np.ndarray) -> np.ndarray:
        pairs = np.unique(values[rows][filled[rows]].astype(np.int64) << 32 | owner[rows][filled[rows]])
        return np.bincount(pairs >> 32, minlength=BUCKETS)

    bad, good = texts_with(toxic), texts_with(~toxic)
    n_bad, n_good = len(np.unique(text[toxic])), len(np.unique(text[~toxic]))
    odds = np.log((bad + 0.5) / (n_bad + 1)) - np.log((good + 0.5) / (n_good + 1))
    return (odds > 2.5) & (bad >= max(MIN_TEXTS, 0.02 * n_bad))


def fit_field(where: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, text: np.ndarray, rounds: int = 40,
              rate: float = 0.5, decay: float = 1e-6) -> TagField:
    """Maximise the likelihood of the tags of all chains; without chains every word is clean.

    ``where`` holds the buckets of chains x words, and ``text`` the number of each chain's text,
    which copies share.
    """
    field = TagField(np.zeros(BUCKETS), -4.0, np.zeros((2, 2)))
    if not len(where):
        return field
    filled = np.arange(CHAIN) < lengths[:, None]
    marks = [telling(where[:, :, i], filled, toxic, text) for i in range(where.shape[2])]
    tags = np.any([m[where[:, :, i]] for i, m in enumerate(marks)], axis=0) & filled & toxic[:, None]
    pairs = filled[:, 1:]
    moved = np.array([[(pairs & (tags[:, :-1] == i) & (tags[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    squares = [np.full(BUCKETS, 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    total = max(1, tags.sum())
    for _ in range(rounds):
        weight = sum(field.words[where[:, :, i]] for i in range(where.shape[2]))
        lean = np.where(filled, field.bias + weight, 0)
        ahead, back = field.sweep(lean, filled)
        error = np.where(filled, tags - sigmoid(ahead + back), 0) / total
        later = (lean + back)[:, 1:]
        joint = np.stack([np.full_like(later, field.moves[0, 0]), field.moves[0, 1] + later,
                          field.moves[1, 0] + ahead[:, :-1], field.moves[1, 1] + ahead[:, :-1] + later])
        joint = np.exp(joint - joint.max(0))
        expected = ((joint / joint.sum(0)) * pairs).sum((1, 2)).reshape(2, 2)
        slope = sum(np.bincount(where[:, :, i].ravel(), error.ravel(), BUCKETS) for i in range(where.shape[2]))
        slopes = [slope - decay * field.words, error.sum(), (moved - expected) / total]
        squares = [s + g ** 2 for s, g in zip(squares, slopes)]
        step = [rate * g / np.sqrt(s) for s, g in zip(squares, slopes)]
        field = TagField(field.words + step[0], field.bias + step[1], field.moves + step[2])
    return field


def fit_toxic(docs: DataFrame, labels: DataFrame, training: Column, sample_rows: int = SAMPLE_ROWS,
              sample_chains: int = SAMPLE_CHAINS) -> TagField:
    """Fit on at most ``sample_chains`` chains drawn from ``sample_rows`` labelled documents."""
    def cut(texts: list[bytes]) -> list:
        words = split_words(texts, LETTERS)
        made = features(words)
        row, column, owner = chains(words)
        out: list[list[bytes]] = [[] for _ in texts]
        first = np.flatnonzero(column == 0)
        for start, end, text in zip(first, [*first[1:], len(row)], owner):
            out[text].append(made[start:end].tobytes())
        grams, sizes = ngram_sets(texts)
        return [out, [grams[e - s:e][:SKETCH_GRAMS].tobytes() for s, e in zip(sizes, np.cumsum(sizes))]]

    sample = labelled_sample(docs, labels, "toxic", training, sample_rows)
    outputs = T.StructType().add("chains", T.ArrayType(T.BinaryType())).add("sketch", T.BinaryType())
    made = map_texts(sample, outputs, cut, ["doc_id", "label"])
    rows = (made.select("doc_id", "label", "sketch", F.posexplode("chains").alias("part", "chain"))
            .orderBy(F.xxhash64("doc_id", "part"), "doc_id", "part").limit(sample_chains).collect())
    width = 1 + len(BEGINNINGS)
    where, lengths = np.zeros((len(rows), CHAIN, width), np.int32), np.zeros(len(rows), np.int64)
    for i, row in enumerate(rows):
        chain = np.frombuffer(bytes(row.chain), np.int32).reshape(-1, width)
        where[i, : len(chain)], lengths[i] = chain, len(chain)
    toxic = np.array([bool(r.label) for r in rows], bool)
    _, first, text = np.unique([r.doc_id for r in rows], return_index=True, return_inverse=True)
    group = different_texts([np.frombuffer(bytes(rows[i].sketch), np.uint64) for i in first], toxic[first])
    return fit_field(where, lengths, toxic, group[text])


def text_scores(owner: np.ndarray, chance: np.ndarray, n_texts: int) -> np.ndarray:
    """About the mean of a text's two highest marginals, the higher one weighing a little more.

    One doubtful word doesn't make a text toxic; one certain word does.
    """
    score, rest = np.zeros(n_texts), chance.copy()
    for share in (0.51, 0.49):
        best = np.zeros(n_texts)
        np.maximum.at(best, owner, rest)
        top = np.flatnonzero(rest == best[owner])
        rest[top[np.unique(owner[top], return_index=True)[1]]] = 0
        score += share * best
    return score


def tag_texts(docs: DataFrame, field: TagField, keep: list[str] | None = None) -> DataFrame:
    """Every row with its toxicity ``score`` and its toxic ``spans``.

    The score comes from the two highest marginals; a text without words, or a null one, has 0.
    Spans are code point offsets, end exclusive, of neighbouring words with a marginal of
    at least a half. Repeated rows each get their result.
    """
    span = T.StructType().add("start", T.LongType()).add("end", T.LongType())
    outputs = T.StructType().add("score", T.DoubleType()).add("spans", T.ArrayType(span))

    def work(texts: list[bytes]) -> list:
        words = split_words(texts, LETTERS)
        chance = field.marginals(words)
        score = text_scores(words.owner, chance, len(texts))
        spans: list[list[dict]] = [[] for _ in texts]
        last = -2
        toxic = np.flatnonzero(chance >= 0.5)
        # code points before each byte: all bytes but those that continue one
        points = np.cumsum(np.concatenate([[0], (words.data & 0xC0) != 0x80])) if len(toxic) else None
        for i in toxic:
            text = words.owner[i]
            place = [int(points[p] - points[words.text_start[text]]) for p in (words.start[i], words.end[i])]
            if last == i - 1 and spans[text]:
                spans[text][-1]["end"] = place[1]
            else:
                spans[text].append({"start": place[0], "end": place[1]})
            last = i
        return [score, spans]

    return map_texts(docs, outputs, work, keep)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a field that never saw a fifth of the labels."""
    docs, held_out = documents(spark, folder), fold("doc_id", 5) == 0
    field = fit_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return tag_texts(docs, field, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
