"""Quality rules with thresholds that each language and source sets for itself.

Structure ratios of every text go into mergeable quantile sketches per language and source.
A document fails when a ratio lies far above the quartiles of its own group; a group with few
documents uses the merged sketches of its language, and a small language those of all.
Only DataFrame functions are used, and texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.texts import documents, free_name
from emporia.session import checkpoint_dir

SPACES = "[ \\t-\\r]+"
EDGES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of words
# A ratio may exceed the upper quartile by this many quartile distances, and by the gap.
FENCE = 4.0
RATIOS = {"symbols": 0.03, "capitals": 0.15, "dup_lines": 0.1, "repeats": 0.1, "word_length": 4.0}
GROUP_ROWS = 100


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of words, symbols, repeated lines and words.

    A null text has no words. Added columns: n_words, word_chars, n_symbols, n_capitals,
    n_dup_lines, n_repeat_words; columns of these names in ``docs`` are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(EDGES))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(EDGES)) != "")
    others = [c for c in docs.columns if c not in (text, "n_words", "word_chars", "n_symbols", "n_capitals",
                                                   "n_dup_lines", "n_repeat_words")]
    words, windows, bits, keyed, alike, places = (free_name(docs, c) for c in (
        "words", "windows", "bits", "keyed", "alike", "places"))
    split = docs.select(
        *others,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES)).alias(words),
        F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))
    n = F.size(words)
    hashes = F.when(n < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    # positions take the low bits that this text needs, part of the window's hash the others
    hashed = split.select(*others, "n_symbols", "n_capitals", "n_dup_lines", n.cast("long").alias("n_words"),
                          F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                          hashes.alias(windows), F.length(F.bin(n.cast("long"))).alias(bits))
    hashed = hashed.withColumn(keyed, F.sort_array(F.transform(windows, lambda h, i: F.call_function(
        "shiftleft", h, F.col(bits)).bitwiseOR(i.cast("long")))))

    def beside(column: str, part: Callable[[Column], Column]) -> Column:
        """The items of a sorted array that agree in ``part`` with one next to them."""
        return F.filter(column, lambda k, i: F.coalesce(part(k) == part(F.get(column, i + 1)), F.lit(False))
                        | F.coalesce((i > 0) & (part(k) == part(F.get(column, i - 1))), F.lit(False)))

    place = lambda k: k.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col(bits)) - 1)
    # few windows agree in a part of their hash; whole hashes settle which of those are equal
    hashed = hashed.withColumn(alike, F.sort_array(F.transform(
        beside(keyed, lambda k: F.call_function("shiftright", k, F.col(bits))),
        lambda k: F.struct(F.get(windows, place(k).cast("int")).alias("hash"), place(k).alias("place")))))
    hashed = hashed.withColumn(places, F.sort_array(F.transform(beside(alike, lambda k: k["hash"]), lambda k: k["place"])))
    covered = F.aggregate(F.transform(places, lambda p, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get(places, i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda a, b: a + b)
    return (hashed.withColumn("n_repeat_words", covered)
            .select(*others, "n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words"))


def _ratios() -> dict[str, Column]:
    """Ratios to judge; a text without words has none."""
    chars = F.when(F.col("word_chars") > 0, F.col("word_chars"))
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    return {"symbols": F.col("n_symbols") / chars, "capitals": F.col("n_capitals") / chars,
            "dup_lines": F.col("n_dup_lines") * 10 / words, "repeats": F.col("n_repeat_words") / words,
            "word_length": F.col("word_chars") / words}


def judge(counts: DataFrame, fence: float = FENCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to counted documents that have ``lang`` and ``source``.

    Null languages and sources form groups of their own. The counts are stored first: the texts are
    counted once, though the thresholds need all counts, and no filter on a count repeats its work.
    """
    checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = counts.withColumn("base_failed", base)
    ratios = _ratios()
    sound = rows.filter(~F.col("base_failed")).select("lang", "source", *(c.alias(k) for k, c in ratios.items()))
    sketches = sound.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *(F.kll_sketch_agg_double(k).alias(k) for k in ratios))

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("rows").alias("rows"),
                                           *(F.kll_merge_agg_double(k).alias(k) for k in ratios))

    def limits(groups: DataFrame, name: str, *keys: str) -> DataFrame:
        def limit(k: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(k, F.lit(q)) for q in (0.25, 0.75))
            return (high + fence * (high - low) + RATIOS[k]).alias(k)
        return groups.select(*keys, F.when(F.col("rows") >= group_rows, F.struct(*(limit(k) for k in ratios))).alias(name))

    lang, source, chosen_limits = (free_name(counts, c) for c in ("lang_", "source_", "limits"))
    own = limits(sketches, "own", "lang", "source")
    by_lang = limits(merged("lang"), "by_lang", "lang").withColumnRenamed("lang", "lang_")
    overall = merged().select(F.struct(*(
        (F.kll_sketch_get_quantile_double(k, F.lit(0.75)) * (1 + fence)
         - fence * F.kll_sketch_get_quantile_double(k, F.lit(0.25)) + RATIOS[k]).alias(k) for k in ratios)).alias("overall"))
    chosen = (own.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_")), "left")
              .join(F.broadcast(overall))  # one row
              .select(F.col("lang").alias(lang), F.col("source").alias(source),
                      F.coalesce("own", "by_lang", "overall").alias(chosen_limits)))
    judged = rows.join(chosen, F.col("lang").eqNullSafe(F.col(lang)) & F.col("source").eqNullSafe(F.col(source)), "left")
    above = F.lit(False)
    for k, ratio in ratios.items():
        above = above | F.coalesce(ratio > F.col(chosen_limits)[k], F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~above).drop(lang, source, chosen_limits)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    counts = text_counts(documents(spark, folder).select("doc_id", "text", "lang", "source"))
    return judge(counts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
