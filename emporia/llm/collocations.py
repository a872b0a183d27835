"""Phrases whose words belong together, found by best-first growth of frequent prefixes.

A phrase scores twice its count over the counts of its two parts, at the cut where that is lowest.
Longer phrases are never more frequent than their prefixes and suffixes, so these bound the scores
of everything that grows out of them. Each round opens the phrases with the best bounds, counts
what they grow into in one pass over the texts, and ends for a language once enough phrases score
at least as high as any bound left closed. The passes know the open phrases from bitmaps of fixed
size; a false hit there costs a row but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.texts import byte_table, documents, mix, slices, split_words
from emporia.session import checkpoint_dir

PIECE_ENDS = byte_table(b".,;:!?\n\x0b\f\r")
WORD_BYTES = ~(PIECE_ENDS | byte_table(b" \t"))
LONGEST = 4
LEAST_COUNT = 30
CONTAINED_PERCENT = 80
SCALE = 2_000_000
BITMAP_BITS = 1 << 26
BUCKET_BITS = 8 * 4096  # bits in one row of Spark's bitmap functions
COUNT_BYTES = 2_000_000  # a worker needs some 50 times as much memory


def phrase_keys(words: np.ndarray, languages: np.ndarray, length: int) -> np.ndarray:
    """Keys of all runs of ``length`` words, from word hashes; equal in one language only."""
    size = max(len(words) - length + 1, 0)
    key = languages[:size].copy()
    for i in range(length):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + words[i:i + size])
    return key


def in_bitmap(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys % np.uint64(BITMAP_BITS)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for each ``key``; the driver gets BITMAP_BITS bits at most, however many keys there are."""
    # bucket numbers start at 1 and positions at 0, both for the values from 1 on
    place = F.expr(f"pmod(key, {BITMAP_BITS}) + 1")
    rows = phrases.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in rows:
        start = (row.bucket - 1) * BUCKET_BITS // 8
        out[start:start + BUCKET_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def count_phrases(texts: DataFrame, length: int, known: DataFrame | None = None,
                  heads: DataFrame | None = None, tails: DataFrame | None = None) -> DataFrame:
    """Counts ``a`` of the phrases of ``length`` words in rows (lang, text), as (lang, key, phrase, a).

    With ``known`` phrases, of one or two words, only phrases made of them count. With ``heads`` and
    ``tails``, a phrase has to begin with one of the former or end with one of the latter, which are
    one word shorter than it. What counts at all is counted everywhere.
    """
    spark = texts.sparkSession
    tests = [None if d is None else spark.sparkContext.broadcast(bitmap(d)) for d in (known, heads, tails)]
    known_length = min(length - 1, 2)

    def count(langs: pa.Array, part: list[bytes]) -> pa.RecordBatch:
        words = split_words(part, WORD_BYTES)
        codes = langs.dictionary_encode()
        tags = np.array([hash_text(x) for x in codes.dictionary.to_pylist()], np.uint64)
        tag = tags[codes.indices.to_numpy()[words.owner]]
        piece = np.cumsum(PIECE_ENDS[words.data])[words.start]
        at = np.flatnonzero(piece[: max(len(piece) - length + 1, 0)] == piece[length - 1:])
        if tests[0]:
            fits = in_bitmap(tests[0].value, phrase_keys(words.hash, tag, known_length))
            at = at[np.logical_and.reduce([fits[at + i] for i in range(length - known_length + 1)])]
        if tests[1]:
            shorter = phrase_keys(words.hash, tag, length - 1)
            at = at[in_bitmap(tests[1].value, shorter[at]) | in_bitmap(tests[2].value, shorter[at + 1])]
        keys, first, number = np.unique(phrase_keys(words.hash, tag, length)[at], return_index=True, return_counts=True)
        begin = at[first]
        column = [byte_ranges(words.data, words.start[begin + i], words.end[begin + i]) for i in range(length)]
        return pa.RecordBatch.from_arrays(
            [codes.dictionary.take(codes.indices.take(pa.array(words.owner[begin]))), pa.array(keys.view(np.int64)),
             pc.binary_join_element_wise(*column, b" ").cast(pa.string()), pa.array(number)], names=["lang", "key", "phrase", "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1).to_pylist(), COUNT_BYTES, 1 << 20):
                yield count(batch.column(0).slice(start, len(part)), part)

    return (texts.select("lang", F.col("text").cast("binary")).mapInArrow(run, "lang string, key long, phrase string, a long")
            .groupBy("lang", "key", "phrase").agg(F.sum("a").alias("a")))


def hash_text(text: str) -> int:
    """A 64-bit number from the bytes of a language's name."""
    return reduce(lambda h, b: (h * 0x100000001B3 + b + 1) % 2**64, text.encode(), 0xCBF29CE484222325)


def byte_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given ranges of ``data`` as an Arrow array of bytes."""
    length = end - start
    offsets = np.concatenate([[0], np.cumsum(length)])
    where = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[where])])


def ratio(a: Column, parts: Column) -> Column:
    """floor(SCALE * a / parts) in exact arithmetic."""
    return F.call_function("div", a.cast("decimal(25,0)") * F.lit(SCALE), parts.cast("decimal(25,0)"))


def score_phrases(phrases: DataFrame, length: int, counts: DataFrame) -> DataFrame:
    """Phrases with their lowest-scoring cut (score, l, r) and the bounds of what grows out of them.

    ``counts`` has the parts. A phrase with a part that was never counted scores below every open
    bound, and drops out.
    """
    words = F.split("phrase", " ")
    cuts = [(k, side, F.array_join(F.slice(words, *span), " ")) for k in range(1, length)
            for side, span in (("l", (1, k)), ("r", (k + 1, length - k)))]
    part = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(s).alias("side"), p.alias("part")) for k, s, p in cuts]))
    found = (phrases.select("lang", "key", "phrase", "a", part.alias("p")).select("lang", "key", "phrase", "a", "p.*")
             .join(counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f")), ["lang", "part"]))
    sums = found.groupBy("lang", "key", "phrase", "a").agg(
        F.count(F.lit(1)).alias("parts"),
        *[F.max(F.when((F.col("k") == k) & (F.col("side") == s), F.col("f"))).alias(f"{s}{k}") for k, s, _ in cuts])
    a = F.col("a")
    best = F.array_min(F.array(*[F.struct(ratio(a, F.col(f"l{k}") + F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                                          F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, length)]))
    return (sums.filter(F.col("parts") == len(cuts)).withColumn("cut", best)
            .select("lang", "key", "phrase", "a", "cut.score", "cut.l", "cut.r",
                    ratio(a, a + F.col("l1")).alias("head_bound"), ratio(a, a + F.col(f"r{length - 1}")).alias("tail_bound")))


def top_phrases(docs: DataFrame, k: int = 2000, batch: int = 4) -> DataFrame:
    """The ``k`` best phrases of 2 to 4 words in each language of rows (lang, text).

    Returns lang, rank, phrase, a, l, r, n and score. A null language counts as ``und``, a null text
    as empty; a language without a frequent phrase has no rows. A phrase goes if a longer one holds
    it in CONTAINED_PERCENT of its uses or more. The first round opens ``batch`` times ``k`` phrases
    of a language, and each further round four times as many.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    all_words = count_phrases(texts, 1).checkpoint()
    totals = all_words.groupBy("lang").agg(F.sum("a").alias("n"))
    frequent = F.col("a") >= LEAST_COUNT
    words = all_words.filter(frequent)
    pairs = count_phrases(texts, 2, words).filter(frequent).checkpoint()
    pairs = score_phrases(pairs, 2, words).checkpoint()
    counts = words.union(pairs.select(words.columns))
    open_languages, settled, opened = pairs.select("lang").distinct(), [], batch * k
    while not open_languages.isEmpty():
        best_first = Window.partitionBy("lang").orderBy(F.desc("score"), "phrase")
        mine = pairs.join(open_languages, "lang", "left_semi")
        floor = (mine.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= opened).groupBy("lang")
                 .agg(F.when(F.count(F.lit(1)) == opened, F.min("score")).otherwise(0).alias("floor"))).checkpoint()
        levels, grown = {2: mine.join(floor, "lang")}, {}
        for length in range(3, LONGEST + 1):
            shorter = levels[length - 1]
            grown[length] = count_phrases(texts, length, pairs, shorter.filter("head_bound >= floor"),
                                          shorter.filter("tail_bound >= floor")).filter(frequent).checkpoint()
            known = reduce(DataFrame.union, [counts, *(levels[i].select(words.columns) for i in range(3, length))])
            levels[length] = score_phrases(grown[length], length, known).join(floor, "lang").checkpoint()
        survivors = [levels[LONGEST]]
        for length in range(2, LONGEST):
            parts = F.split("phrase", " ")
            held = grown[length + 1].select("lang", F.col("a").alias("longer"), F.explode(F.array(
                *[F.array_join(F.slice(parts, i, length), " ") for i in (1, 2)])).alias("phrase"))
            most = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
            survivors.append(levels[length].join(most, ["lang", "phrase"], "left").filter(
                F.coalesce(100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True))).select(levels[length].columns))
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = (reduce(DataFrame.union, survivors).filter("score >= floor")
                  .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).checkpoint())
        done = floor.join(ranked.groupBy("lang").agg(F.max("rank").alias("rank")), "lang", "left").filter(
            (F.col("floor") == 0) | (F.col("rank") == k)).select("lang").checkpoint()
        settled.append(ranked.join(done, "lang", "left_semi"))
        open_languages = open_languages.join(done, "lang", "left_anti").checkpoint()
        opened *= 4
    found = reduce(DataFrame.union, settled) if settled else pairs.withColumns({"floor": F.lit(0), "rank": F.lit(0)})
    return found.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language, over all documents."""
    return top_phrases(documents(spark, folder))
