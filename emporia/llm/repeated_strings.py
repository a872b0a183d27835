"""Removal of long strings that occur earlier, by a depth-limited radix sort of suffixes.

Only the first ``length`` bytes of a suffix matter, so suffixes whose first ``length`` bytes are
equal are exactly the repeated windows. The first digit of a window is the smallest hash of the
short strings in it: neighbouring windows mostly share it, so one row stands for a run of them,
and equal windows always meet. Runs with equal bytes are settled by their order alone. Where
different runs share the first digit, their texts are fetched and their windows sorted by one
digit after another; a window that is alone after some digit is unique and goes no further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.texts import documents, map_texts, mix, prefix_sums, range_hashes, slices
from emporia.session import checkpoint_dir

LENGTH = 100
SHORT = 24  # bytes of the strings whose hashes are the first digit
DIGITS = 4
RUN = (T.StructType().add("digit", T.LongType()).add("start", T.IntegerType()).add("count", T.IntegerType())
       .add("content", T.LongType()).add("again", T.BooleanType()))


def window_runs(texts: list[bytes], length: int, short: int) -> list[list[dict]]:
    """For each text the runs of neighbouring windows with one first digit.

    ``content`` is a hash of all bytes of a run's windows; ``again`` tells that the digit occurs
    more than once in them, so that a run may repeat windows of its own.
    """
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    width = length - short + 1
    sums = prefix_sums(data)
    n = len(data) - short + 1
    hashes = range_hashes(sums, np.arange(n), np.arange(n) + short)
    padded = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = hashes
    rows = padded.reshape(-1, width)
    rising = np.minimum.accumulate(rows, axis=1).ravel()
    falling = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = n - width + 1
    least = np.minimum(falling[:windows], rising[width - 1: width - 1 + windows])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - length + 1, 0))
    first = np.maximum(sizes - length + 1, 0)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(first) - first, first) + (ends - sizes)[owner]
    digit = least[at]
    new = np.ones(len(at), bool)
    new[1:] = (digit[1:] != digit[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(at)))
    start, digit, owner = at[begin], digit[begin], owner[begin]
    stop = start + count - 1
    steps = np.arange(width)
    here = hashes[start[:, None] + steps] == digit[:, None]
    last = hashes[stop[:, None] + steps] == digit[:, None]
    again = (last.sum(1) > 1) | (here.argmax(1) + start < stop)
    content = range_hashes(sums, start, stop + length)
    out: list[list[dict]] = [[] for _ in texts]
    columns = (owner, digit.view(np.int64), start - (ends - sizes)[owner], count, content.view(np.int64), again)
    for o, d, s, c, h, a in zip(*(c.tolist() for c in columns)):
        out[o].append({"digit": d, "start": s, "count": c, "content": h, "again": a})
    return out


def repeats(contents: list[bytes], group: np.ndarray, length: int, digits: int = DIGITS) -> list[tuple[int, int, int]]:
    """Windows that an earlier row of the same group, or an earlier place of the row, has too.

    Rows come in the order of their places. Returns (row, first window, last window) runs.
    """
    data = np.frombuffer(b"".join(contents), np.uint8)
    sums = prefix_sums(data)
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    count = sizes - length + 1
    row = np.repeat(np.arange(len(contents)), count)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = offset + (np.cumsum(sizes) - sizes)[row]
    key, index = group[row].astype(np.uint64), np.arange(len(row))
    edges = np.linspace(0, length, digits + 1).astype(int)
    for low, high in zip(edges, edges[1:]):
        key = mix(key * np.uint64(31) + range_hashes(sums, at[index] + low, at[index] + high))
        order = np.argsort(key, kind="stable")
        key, index = key[order], index[order]
        same = key[1:] == key[:-1]
        grouped = np.zeros(len(key), bool)
        grouped[1:] |= same
        grouped[:-1] |= same
        key, index = key[grouped], index[grouped]
    # ``index`` follows the order of places, and the stable sorts have kept it in each group
    later = np.sort(index[1:][key[1:] == key[:-1]])
    if not len(later):
        return []
    cut = np.flatnonzero((np.diff(later) != 1) | (np.diff(row[later]) != 0)) + 1
    begin, end = later[np.insert(cut, 0, 0)], later[np.append(cut, len(later)) - 1]
    return list(zip(row[begin].tolist(), offset[begin].tolist(), offset[end].tolist()))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, short: int = SHORT) -> DataFrame:
    """Byte ranges (key, start, end) of the texts that are covered by earlier strings.

    ``docs`` has key, doc_id and text (binary), with a key for each different row. Texts come in
    the order of doc_id, null last, then key. Ranges may overlap.
    """
    runs = map_texts(docs, T.StructType().add("runs", T.ArrayType(RUN)),
                     lambda texts: [window_runs(texts, length, short)], ["key", "doc_id"])
    runs = runs.select("key", "doc_id", F.explode("runs").alias("run")).select("key", "doc_id", "run.*")
    place = [F.col("doc_id").asc_nulls_last(), F.col("key"), F.col("start")]
    by_digit = Window.partitionBy("digit").orderBy("content", *place)
    whole = by_digit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = {c: F.coalesce(F.lag(c).over(by_digit) == F.col(c), F.lit(False)) for c in ("content", "key", "start")}
    marked = (runs.withColumn("copy", same["content"])
              .withColumn("repeated_row", same["content"] & same["key"] & same["start"])
              .withColumn("mixed", F.first("content").over(whole) != F.last("content").over(whole))
              .filter("(copy or mixed or again) and not repeated_row")
              .select("key", "doc_id", "digit", "start", "count", "copy").checkpoint())
    copies = marked.filter("copy").select("key", "start", (F.col("start") + F.col("count") - 1 + length).alias("end"))
    wanted = marked.filter("not copy").groupBy("key").agg(F.collect_list(F.struct("digit", "start", "count")).alias("runs"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                cut = [text[r["start"]: r["start"] + r["count"] - 1 + length] for r in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r["digit"] for r in found], pa.int64()), pa.array([doc_id] * len(found), batch.schema.field(1).type),
                    pa.array([key] * len(found), pa.int64()), pa.array([r["start"] for r in found], pa.int32()),
                    pa.array(cut, pa.binary())], names=["digit", "doc_id", "key", "start", "content"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(rows: pa.Table) -> pa.RecordBatch:
            keys, starts, digits = (rows[c].to_numpy() for c in ("key", "start", "digit"))
            new = np.ones(len(keys), bool)  # a repeated row of the table brings each run again
            new[1:] = (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1]) | (digits[1:] != digits[:-1])
            rows, keys, starts, digits = rows.filter(pa.array(new)), keys[new], starts[new], digits[new]
            found = np.array(repeats(rows["content"].to_pylist(), digits, length), np.int64).reshape(-1, 3)
            start = starts[found[:, 0]]
            return pa.RecordBatch.from_arrays([pa.array(keys[found[:, 0]]), pa.array((start + found[:, 1]).astype(np.int32)),
                                               pa.array((start + found[:, 2] + length).astype(np.int32))], names=["key", "start", "end"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            digits = batch.column(0).to_numpy()
            # the last digit of a batch may go on in the next one
            cut = int(np.searchsorted(digits, digits[-1])) if len(digits) else 0
            if cut or (held and len(digits) and held[-1].column(0)[0].as_py() != digits[0]):
                yield settled(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            if len(digits) > cut:
                held.append(batch.slice(cut))
        if held:
            yield settled(pa.Table.from_batches(held))

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.join(wanted, "key").select("key", "doc_id", "text", "runs").mapInArrow(
        fetch, f"digit long, doc_id {kind}, key long, start int, content binary")
    sorted_ = texts.repartition("digit").sortWithinPartitions("digit", *place)
    return copies.union(sorted_.mapInArrow(sort, "key long, start int, end int"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each row's doc_id, n_bytes, n_removed, n_spans and the bytes that are ``kept``.

    A byte goes if a string of ``length`` bytes covers it that also starts earlier: in a row with
    a smaller doc_id, or earlier in the same row. A null text is empty. Rows that repeat exactly
    count as one document and get the same result; a null doc_id comes last.
    """
    checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", body.alias("text"))
    ranges = (repeated_ranges(keyed, length).groupBy("key")
              .agg(F.collect_set(F.struct("start", "end")).alias("ranges")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column(2).to_pylist()
            for first, texts in slices(batch.column(1).to_pylist()):
                removed, spans, kept = [], [], []
                for text, found in zip(texts, ranges[first:]):
                    depth = np.zeros(len(text) + 1, np.int64)
                    for r in found or []:
                        depth[r["start"]] += 1
                        depth[r["end"]] -= 1
                    gone = np.cumsum(depth)[:-1] > 0
                    removed.append(int(gone.sum()))
                    spans.append(int((np.diff(gone.view(np.int8), prepend=0) == 1).sum()))
                    kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(map(len, texts), pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(ranges, "key", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    kept = remove_repeats(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
