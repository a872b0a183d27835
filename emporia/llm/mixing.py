"""Mixing sources to target weights, in fixed-length blocks of words.

The documents of a source form one stream of words, cut into blocks. Each source gets a whole
number of slots that meets its target; every slot picks one of the output shards at random, so
the counts of the sources in a shard are a multinomial draw given the totals. The slots of a
source, numbered through the shards, run through a pseudorandom permutation of its block
numbers, once or twice, and meet the blocks in a join on source and number. Everything is
derived from hashes, so a rerun gives the same mix. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.texts import documents, free_name
from emporia.session import checkpoint_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
CHUNK_ROWS = 10_000
ROUNDS = 8


def word_count(text: str) -> Column:
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[ \\t-\\r]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """One row per source of (source, size): its number, total size and target.

    Weights repeat over the sources in code point order, null last. Targets share ``share``
    times all sizes by weight; none exceeds ``repeats`` times its source's size, and what that
    cuts off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    # a row for each source, so these windows stay small however many documents there are
    numbered = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights)).cast("double")
    capped = numbered.withColumn("weight", weight).withColumn("cap", repeats * F.col("source_size").cast("double"))
    # Sources reach their caps in this order; the level at which the rest share what is left
    # rises with each capped source and falls after the first free one.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - before) / open_weight
    return (capped.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .select("source", "source_no", "source_size", "rows", "target"))


def shuffled(place: Column, length: Column, key: Column, rounds: int = ROUNDS) -> Column:
    """A pseudorandom permutation of 0 to length - 1, by the swap-or-not shuffle."""
    def turn(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), length) - x, length)
        return F.when(F.xxhash64(F.greatest(x, partner), key, r).bitwiseAND(1) == 1, partner).otherwise(x)

    return F.aggregate(F.array(*map(F.lit, range(rounds))), place, turn)


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix: a row (shard, source_no, slot, block) for each block that it takes."""
    blocks = F.ceil(F.col("source_size") / block_words)
    plan = targets.filter("source_size > 0").select("source_no", blocks.alias("blocks"), F.least(
        REPEATS * blocks, F.round(F.col("target") * blocks / F.col("source_size"))).cast("long").alias("slots"))
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots)
    plan = plan.filter("slots > 0").withColumn("shards", shards)
    # a large source's draws and slots are dealt out to many tasks before they are made; with a number
    # of partitions given, the few short rows that stand for them aren't put together again
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = plan.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / shard_slots))).alias("run"))
    draws = runs.repartition(tasks, "source_no", "run").select("*", F.explode(F.sequence(
        F.col("run") * shard_slots, F.least((F.col("run") + 1) * shard_slots, F.col("slots")) - 1)).alias("draw"))
    counts = (draws.withColumn("shard", F.pmod(F.xxhash64("source_no", "draw"), F.col("shards")))
              .groupBy("source_no", "shard", "blocks").agg(F.count(F.lit(1)).alias("count")))
    ahead = F.sum("count").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("count")
    slots = counts.withColumn("first", ahead).repartition(tasks, "source_no", "shard").select("source_no", "shard", "blocks", F.explode(
        F.sequence(F.col("first"), F.col("first") + F.col("count") - 1)).alias("slot"))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    block = shuffled(F.col("slot") % F.col("blocks"), F.col("blocks"), F.xxhash64("source_no", turn))
    return slots.select("shard", "source_no", "slot", block.alias("block"))


def mix_documents(sizes: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of (doc_id, source, size), and any other columns, the words that the mix takes.

    Adds source_size, target, taken, and the chunk of the source that has the row. Null ids and sources are ordinary values, repeated rows
    count each, and rows of size 0 take nothing. ``sizes`` is read several times.
    """
    targets = source_targets(sizes)
    others = [c for c in sizes.columns if c not in ("source", "size")]
    known = targets.select(F.col("source").alias("source_"), "source_no", "source_size", "rows", "target")
    rows = (sizes.join(known, F.col("source").eqNullSafe(F.col("source_"))).drop("source_")
            .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("rows") / CHUNK_ROWS))))
    # where each row's words lie in its source's stream: chunks of bounded size, then rows
    chunks = rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("chunk_size"))
    first = F.sum("chunk_size").over(Window.partitionBy("source_no").orderBy("chunk")) - F.col("chunk_size")
    chunks = chunks.select("source_no", "chunk", first.alias("chunk_start"))
    within = Window.partitionBy("source_no", "chunk").orderBy(F.xxhash64("doc_id"), *others, "size")
    end = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = (rows.withColumn("place", F.row_number().over(within)).withColumn("end", end)
              .join(chunks, ["source_no", "chunk"])
              .withColumn("end", F.col("end") + F.col("chunk_start")).withColumn("start", F.col("end") - F.col("size")))
    parts = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words)))))
    takes = mix_slots(targets, block_words).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("takes"))
    takes = takes.hint("merge")  # it grows with the words, though its plan starts from a row for each source
    overlap = (F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words))
    kept = ["source", "size", "source_size", "target"]
    return (parts.join(takes, ["source_no", "block"], "left")
            .groupBy("source_no", "chunk", "place")
            .agg(*(F.first(c).alias(c) for c in [*others, *kept]),
                 F.sum(F.coalesce(overlap * F.col("takes"), F.lit(0))).cast("long").alias("taken"))
            .select(*others, *kept, "chunk", "taken"))


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    checkpoint_dir(spark)
    sizes = documents(spark, folder).select("doc_id", "source", word_count("text").alias("size"))
    return mix_documents(sizes.checkpoint()).select("doc_id", "size", "source_size", "target", "taken")


def whole_copies(taken: DataFrame) -> DataFrame:
    """Adds ``copies``: how often each row of mix_documents appears when texts stay whole.

    That is taken / size, rounded up or down so that the expected number is the ratio itself. The
    ratios of a chunk are summed up from a random start in the order of size, and a row gets the
    whole numbers that its ratio passes. Ups and downs thus alternate among rows of like size, and
    a chunk's words differ from those taken by no more than about its longest row.
    """
    order = Window.partitionBy("source", "chunk").orderBy("size", F.xxhash64("row_key"), "row_key", "taken")
    start = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), "chunk"), F.lit(1 << 20)) / (1 << 20)
    ratio = F.when(F.col("size") == 0, 1).otherwise(F.col("taken") / F.col("size"))
    passed = taken.withColumn("passed", F.floor(F.sum(ratio).over(order.rowsBetween(Window.unboundedPreceding, 0)) + start))
    return passed.withColumn("copies", F.col("passed") - F.lag("passed", 1, 0).over(order)).drop("passed")


def mix_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents, with their columns unchanged; ``folder`` isn't needed.

    Documents stay whole: each appears as often as the mix takes all its words, with the remainder
    rounded up or down without bias, so that every source keeps its target. Documents without words
    stay as they are.
    """
    checkpoint_dir(spark)
    key, copies = free_name(docs, "row_key"), free_name(docs, "copies")
    # hashes skip nulls, so the key also has which columns are null
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns, F.array(*(F.col(c).isNull() for c in docs.columns))))
    sizes = keyed.select("doc_id", "source", word_count("text").alias("size"), F.col(key).alias("row_key"))
    taken = whole_copies(mix_documents(sizes.checkpoint()))
    # rows that repeat exactly share a key; one of them stands for the copies of all
    wanted = taken.groupBy(F.col("row_key").alias(key)).agg(F.sum("copies").alias(copies)).filter(F.col(copies) > 0)
    return (keyed.dropDuplicates([key]).join(wanted, key)
            .withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))).select(*docs.columns))
