"""Jaccard join of documents on word n-grams, as a blocked sparse matrix product.

Documents are rows and n-grams columns of an incidence matrix. Rows with equal sets are merged
first. Two sets of similar size that are close enough differ in few columns, so when the columns
are dealt into more parts than that, some parts are equal in both: only rows that share whole parts,
and not just the most frequent ones, are brought together. Such rows form blocks. The product of two
blocks adds up, column by column, how many n-grams their rows share, and leaves out pairs whose
sizes are too far apart. Each product returns the links that join its rows, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.graphs import components
from emporia.llm.texts import documents, free_name, map_texts, mix, slices, split_words
from emporia.session import checkpoint_dir

PERCENT = 90
NGRAM = 3
# Near copies, of which one is kept, share this much of their longer n-grams.
COPY_PERCENT = 80
COPY_NGRAM = 5
BLOCK_ROWS = 4096
BLOCK_ENTRIES = 2_000_000
PRODUCT_TERMS = 4_000_000
OWNER_BITS = np.uint64(10)  # texts come in slices of at most 1024


def ngram_sets(texts: list[bytes], n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, joined, and the set sizes.

    A text with fewer words has its whole sequence as one n-gram, one without words has none.
    """
    words = split_words(texts)
    count = np.bincount(words.owner, minlength=len(texts))
    reach = np.minimum(np.arange(len(words.owner)) + n, np.repeat(np.cumsum(count), count))
    value = np.zeros(len(words.owner), np.uint64)
    for i in range(n):
        at = np.arange(len(words.owner)) + i
        inside = at < reach
        value[inside] = value[inside] * np.uint64(0x9E3779B97F4A7C15) + words.hash[at[inside]]
    place = np.arange(len(words.owner)) - np.repeat(np.cumsum(count) - count, count)
    whole = (place + n <= np.repeat(count, count)) | (place == 0)
    keyed = np.unique(words.owner[whole].astype(np.uint64) << (np.uint64(64) - OWNER_BITS) | mix(value[whole]) >> OWNER_BITS)
    owner = (keyed >> (np.uint64(64) - OWNER_BITS)).astype(np.int64)
    return keyed << OWNER_BITS, np.bincount(owner, minlength=len(texts))


def size_classes(percent: int, largest: int) -> np.ndarray:
    """Lower ends of size classes: linked sets are in one class or in neighbouring ones."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(ends[-1] * 100 // percent + 1)
    return np.array(ends)


def sums_by(group: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums modulo 2^64 of whole numbers by group."""
    low, high = (np.bincount(group, part.astype(float), size).astype(np.uint64)
                 for part in (values & np.uint64(2**32 - 1), values >> np.uint64(32)))
    return low + (high << np.uint64(32))


def part_rows(grams: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the parts of each set, in its own size class and, if need be, the one below.

    Returned are the keys, whose they are, and twice the number of keys that this set can spare in
    this class, plus one for the class below. Close sets have at least one key more than that in
    common, so each of them may leave out so many of those that come first in any common order.

    Empty parts are equal in sets that have nothing in common. A set with more filled parts than
    columns can differ shares a filled one with every close set, so only the others give empty ones.
    """
    ends = size_classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(ends, sizes, "right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    found = []
    spread = mix(grams)
    for below in (0, 1):
        level = own - below
        top = ends[np.clip(level + 1, 0, len(ends) - 1)] - 1  # largest size of the smaller set
        differ = top * (100 - percent) // percent  # columns that are in one of two close sets only
        parts = differ + 1 + np.ceil(3 * differ * np.exp(-percent**2 / (100 * (100 - percent)))).astype(np.int64)
        used = (sizes > 0) & (level >= 0) & (differ > 0) & ((below == 0) | (sizes * percent <= top * 100))
        first = np.cumsum(np.where(used, parts, 0)) - np.where(used, parts, 0)
        mine = used[owner]
        part = (spread[mine] % parts[owner[mine]].astype(np.uint64)).astype(np.int64)
        total = int(np.where(used, parts, 0).sum())
        sums = sums_by(first[owner[mine]] + part, spread[mine] >> np.uint64(1), total)
        filled = np.bincount(first[owner[mine]] + part, minlength=total) > 0
        holder = np.repeat(np.flatnonzero(used), parts[used])
        more = np.bincount(holder, filled, len(sizes)).astype(np.int64) - differ
        given = filled | (more <= 0)[holder]
        number = np.arange(total) - np.repeat(first[used], parts[used])
        salt = np.repeat(level[used], parts[used]) * 1_000_003 + number
        keys = mix(sums + mix(salt.astype(np.uint64))).view(np.int64)
        found.append((keys[given], holder[given], (2 * np.maximum(more - 1, 0) + below)[holder[given]]))
    return tuple(np.concatenate(c) for c in zip(*found))


def part_keys(grams: np.ndarray, sizes: np.ndarray, percent: int) -> list[np.ndarray]:
    """The keys of the parts of each set."""
    keys, holder, _ = part_rows(grams, sizes, percent)
    return [keys[holder == i] for i in range(len(sizes))]


def candidates(parts: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets which may be close, from rows (part, set_hash, spare).

    Each set leaves out the most frequent of its parts, as many as it can spare. Those are the parts
    that hold nothing but a common passage, which would chain sets that are far apart.
    """
    part = Window.partitionBy("part")
    shared = (parts.withColumns({"holders": F.count(F.lit(1)).over(part), "least": F.min("set_hash").over(part),
                                 "most": F.max("set_hash").over(part)}).filter("least < most").drop("least", "most"))
    place = F.dense_rank().over(Window.partitionBy("set_hash", "spare").orderBy(F.desc("holders"), "part"))
    kept = shared.withColumn("place", place).filter("place > shiftright(spare, 1)").select("part", "set_hash")
    return (kept.withColumn("first", F.min("set_hash").over(part)).filter("set_hash > first")
            .select(F.col("set_hash").alias("a"), F.col("first").alias("b")))


def close_rows(sizes: np.ndarray, grams: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all rows whose sets are close; with two sides, rows of different ones only.

    Rows are joined step by step: those that came last are multiplied with all that are left, and
    whatever is close to one of them comes next. So rows of one group are never multiplied
    with each other again.
    """
    n, two = len(sizes), len(np.unique(side)) > 1
    column = np.unique(grams, return_inverse=True)[1]
    mine, end = column, np.cumsum(sizes)  # the columns of each row
    order = np.argsort(column, kind="stable")
    holder, column = np.repeat(np.arange(n), sizes)[order], column[order]  # the rows of each column
    left, links = np.ones(n, bool), []

    def terms(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The columns of rows: which row each one is of, where its holders begin, and how many there are."""
        columns = np.concatenate([mine[end[r] - sizes[r]:end[r]] for r in rows])
        start = np.searchsorted(column, columns)
        return np.repeat(np.arange(len(rows)), sizes[rows]), start, np.searchsorted(column, columns, "right") - start

    def multiply(rows: np.ndarray) -> None:
        """Join what is close to ``rows``, and remember it as the next ones."""
        row, start, count = terms(rows)
        row, place = np.repeat(row, count), np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
        other = holder[place]
        one, two_ = sizes[rows[row]], sizes[other]
        fits = left[other] & (100 * np.minimum(one, two_) >= percent * np.maximum(one, two_))
        if two:
            fits &= side[rows[row]] != side[other]
        sums = np.bincount(row[fits] * n + other[fits])
        pairs = np.flatnonzero(sums)
        overlap, (row, other) = sums[pairs], np.divmod(pairs, n)
        close = 100 * overlap >= percent * (sizes[rows[row]] + sizes[other] - overlap)
        found, at = np.unique(other[close], return_index=True)
        links.extend(zip(rows[row[close][at]].tolist(), found.tolist()))
        left[found] = False
        coming.extend(found.tolist())

    held = n
    for first in range(n):
        coming = [first] if left[first] else []
        left[first] = False
        while coming and left.any():
            if 2 * left.sum() <= held:  # many rows are joined by now: go on with the others only
                holder, column, held = holder[left[holder]], column[left[holder]], left.sum()
            rows = np.array(coming[:1024])
            load = np.add.reduceat(terms(rows)[2], np.cumsum(sizes[rows]) - sizes[rows]) + n
            size = max(1, int(np.searchsorted(np.cumsum(load), PRODUCT_TERMS)))
            coming = coming[size:]
            multiply(rows[:size])
    return links


def similar_sets(docs: DataFrame, keep: list[str], percent: int = PERCENT, text: str = "text",
                 ngram: int = NGRAM) -> DataFrame:
    """Each row's ``keep`` columns, n_shingles, and ``set_id``, equal for all rows of one group.

    Rows are linked when their sets of n-grams, of ``ngram`` words each, overlap in ``percent`` of
    their union or more, and groups are the components of the links. Rows without words, or with a
    null text, have a null set_id and belong to no group. Repeated rows are linked like any others.
    """
    checkpoint_dir(docs.sparkSession)
    text_key = free_name(docs, "text_key")
    keyed = docs.withColumn(text_key, F.xxhash64(text))

    def set_ids(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        owner = np.repeat(np.arange(len(sizes)), sizes)
        return mix(sums_by(owner, mix(grams) >> np.uint64(1), len(sizes)) + sizes.astype(np.uint64)).view(np.int64)

    def describe(texts: list[bytes]) -> list:
        grams, sizes = ngram_sets(texts, ngram)
        return [sizes, pa.array(set_ids(grams, sizes), mask=sizes == 0)]

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0).to_pylist()):
                grams, sizes = ngram_sets(part, ngram)
                ids = set_ids(grams, sizes)
                keys, holder, spare = part_rows(grams, sizes, percent)
                once = np.isin(holder, np.unique(ids, return_index=True)[1])  # equal sets have equal parts
                yield pa.RecordBatch.from_arrays([pa.array(c[once]) for c in (keys, ids[holder], spare)],
                                                 names=["part", "set_hash", "spare"])

    outputs = T.StructType().add("n_shingles", T.LongType()).add("set_hash", T.LongType())
    rows = map_texts(keyed, outputs, describe, [*keep, text_key], text).checkpoint()
    met = docs.select(F.col(text).cast("binary")).mapInArrow(parts, "part long, set_hash long, spare long")
    near = components(candidates(met)).checkpoint()

    one = (rows.join(near.select(F.col("node").alias("set_hash"), "root"), "set_hash")
           .groupBy("set_hash", "root").agg(F.min(text_key).alias(text_key), F.first("n_shingles").alias("size")).checkpoint())
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_ENTRIES)).cast("int")
    blocked = one.join(one.groupBy("root").agg(blocks.alias("blocks")), "root").withColumn(
        "block", F.pmod(F.xxhash64("set_hash"), F.col("blocks")).cast("int"))
    # copies of one text are merged before they move; n-grams take more room than texts, so they are made in place
    texts = keyed.groupBy(text_key).agg(F.first(F.col(text).cast("binary")).alias("body"))
    cells = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "set_hash", text_key).join(texts, text_key).drop(text_key)

    def multiply(cell: pa.Table) -> pa.Table:
        sets = [ngram_sets(part, ngram) for _, part in slices(cell["body"].to_pylist())]
        grams, sizes = (np.concatenate(c) for c in zip(*sets))
        ids = cell["set_hash"].to_numpy()
        links = np.array(close_rows(sizes, grams, cell["block"].to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    links = cells.groupBy("root", "low", "high").applyInArrow(multiply, "a long, b long")
    groups = components(links).select(F.col("node").alias("set_hash"), "root").checkpoint()
    return rows.join(groups, "set_hash", "left").select(*keep, "n_shingles", F.coalesce("root", "set_hash").alias("set_id"))


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its set and the smallest id that its links reach."""
    rows = similar_sets(documents(spark, folder).select("doc_id", "text"), ["doc_id"]).checkpoint()
    first = (rows.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).filter("rows > 1").checkpoint())
    return rows.join(first, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, with its columns; ``folder`` isn't needed.

    Near duplicates have 80% or more of their 5-word n-grams in common. The smallest id stays.
    Documents without words all stay, except for exact repeats of a row.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    rows = similar_sets(keyed, ["doc_id", key], COPY_PERCENT, ngram=COPY_NGRAM)
    best = rows.groupBy(F.coalesce("set_id", key)).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.col(key).alias("key"))).alias("best"))
    return (keyed.join(best.select(F.col("best.key").alias(key)), key, "left_semi").dropDuplicates([key])
            .select(*docs.columns))
