"""Fingerprints of documents from locally consistent parsing.

A text is parsed bottom-up. On every level, runs of one name become a single name, then coin tossing
compares each name with the one before it until every name has a label from 0 to 2 that differs
from its neighbours'. Names whose label is a local peak begin phrases of 2 to 4 names, and equal
phrases get equal names on the next level. A cut depends on a few names around it, so a
passage is parsed alike wherever it stands, but for its edges. The fingerprint keeps the smallest
hash of the phrase names in each of its slots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.texts import documents, mix, slices

LEVELS = 3
SLOTS = 128
SLOT_BITS = np.uint64(7)
OWNER_BITS = np.uint64(10)  # texts come in slices of at most 1024
STEP = np.uint64(0x9E3779B97F4A7C15)
NO_ID = -2**63


def three_labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels from 0 to 2, different for neighbours, from names that differ from the one before.

    ``first`` marks where texts begin; labels never depend on another text.
    """
    label = names
    for _ in range(4):  # 64 bits leave 128 labels, then 14, 8 and 6
        before = np.concatenate([label[:1], label[:-1]])
        before[first] = ~label[first]
        apart = label ^ before
        bit = np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        label = (bit << np.uint64(1)) | (label >> bit & np.uint64(1))
    label = np.concatenate([[9], label.astype(np.int8), [9]]).astype(np.int8)
    begins = np.concatenate([[True], first, [True]])
    for high in (3, 4, 5):
        at = np.flatnonzero(label[1:-1] == high) + 1
        left, right = np.where(begins[at], 9, label[at - 1]), np.where(begins[at + 1], 9, label[at + 1])
        label[at] = np.where((left != 0) & (right != 0), 0, np.where((left != 1) & (right != 1), 1, 2))
    return label[1:-1]


def parse_once(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases that the names of several texts form, and whose they are."""
    start = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])])[: len(names)])
    length = np.diff(start, append=len(names)).astype(np.uint64)
    names, owner = names[start], owner[start]
    names = np.where(length > 1, mix(names * STEP + length), names)
    first = np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)]
    label = three_labels(names, first)
    left = np.where(first, -1, np.concatenate([[-1], label[:-1]])[: len(label)])
    right = np.where(np.concatenate([first[1:], [True]])[: len(label)], -1, np.concatenate([label[1:], [-1]])[: len(label)])
    start = np.flatnonzero(first | ((label > left) & (label > right)))
    if not len(start):
        return names, owner
    place = np.arange(len(names)) - np.repeat(start, np.diff(start, append=len(names)))
    rise = np.multiply.accumulate(np.full(int(place.max()) + 1, STEP))
    return mix(np.add.reduceat(names * rise[place], start)), owner[start]


def fingerprints(texts: list[bytes], levels: int = LEVELS) -> np.ndarray:
    """One row of SLOTS bytes per text, 0 in slots without a phrase; at most 1024 texts."""
    names = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) for t in texts])
    found = []
    names, owner = parse_once(names, owner)  # phrases of a few letters are in most texts of a language
    for _ in range(levels - 1):
        names, owner = parse_once(names, owner)
        found.append(owner << (np.uint64(64) - OWNER_BITS) | mix(names) >> OWNER_BITS)
    ranked = np.sort(np.concatenate(found))
    cell = (ranked >> (np.uint64(64) - OWNER_BITS - SLOT_BITS)).astype(np.int64)
    least = np.flatnonzero(np.diff(cell, prepend=-1))
    out = np.zeros(len(texts) * SLOTS, np.uint8)
    out[cell[least]] = mix(ranked[least] << OWNER_BITS) % np.uint64(255) + np.uint64(1)
    return out.reshape(-1, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated share of phrases that two fingerprints have in common, row by row; 1 if both are empty."""
    both, either = ((a > 0) & (b > 0)).sum(1), ((a > 0) | (b > 0)).sum(1)
    by_chance = both / 255  # different phrases with one byte
    overlap = np.clip((((a == b) & (a > 0)).sum(1) - by_chance) / np.maximum(either - by_chance, 1e-9), 0, 1)
    return np.where(either == 0, 1.0, 2 * overlap / (1 + overlap))


def splice(text: bytes, other: bytes) -> bytes:
    """``text`` with the last half of its characters replaced by as many from the start of ``other``."""
    whole, other = (t.decode("utf-8", "surrogateescape") for t in (text, other))
    half = len(whole) // 2
    return (whole[:len(whole) - half] + other[:half]).encode("utf-8", "surrogateescape")


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, copied), sorted within partitions so that the next document follows each one.

    The order is by descending doc_id, and the first document comes after the last. Each partition
    has a range of ids and ends with a copy of the row that begins the next one, so texts move only
    once. What the driver learns is one id or two for each partition.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"))
    cuts = np.unique(np.array(ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts) or [0.0]))

    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.float64), "right").astype(np.int32))

    def parts_of(ids: pd.Series) -> pd.Series:
        return pd.Series([[p, copy_to[i]] if i in copy_to else [p] for i, p in zip(ids.tolist(), part_of(ids).tolist())])

    firsts = sorted(map(tuple, ids.groupBy(F.pandas_udf(part_of, "int")("id").alias("part")).agg(F.max("id")).collect()))
    # the first row of a range follows the last one of the range above it
    copy_to = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}
    to = F.posexplode(F.pandas_udf(parts_of, "array<int>")("id")).alias("copied", "part")
    return (docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("id")).select("*", to)
            .repartitionById(parts, "part").sortWithinPartitions("copied", F.desc("id"), F.xxhash64("text"))
            .select("doc_id", F.col("text").cast("binary"), (F.col("copied") == 1).alias("copied")))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of what is left of them once their second half has changed.

    For each row of ``docs`` (doc_id, text): doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. The edited text ends with the start of the next
    document's, see :func:`with_next` and :func:`splice`. A null text counts as empty, a null id as
    the smallest one, and repeated rows follow each other.
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[list, list[bytes], np.ndarray] = [], [], np.empty((0, SLOTS), np.uint8)
        for batch in batches:
            for start, part in slices(batch.column(1).to_pylist(), max_rows=1000):
                rows = batch.slice(start, len(part))
                ids = last[0] + list(zip(rows.column(0).to_pylist(), rows.column(2).to_pylist()))
                texts, prints = last[1] + part, np.concatenate([last[2], fingerprints(part)])
                last = ids[-1:], texts[-1:], prints[-1:]
                edited = [splice(a, b) for a, b in zip(texts, texts[1:])]
                changed = fingerprints(edited)
                made = pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([i for i, _ in ids[:-1]], pa.int64()),
                    "n_chars": pa.array([len(t.decode("utf-8", "surrogateescape")) for t in texts[:-1]], pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in edited], pa.string()),
                    "fingerprint": pa.array([p.tobytes().hex() for p in prints[:-1]], pa.string()),
                    "edited_fingerprint": pa.array([p.tobytes().hex() for p in changed], pa.string()),
                    "near_edited": likeness(prints[:-1], changed), "near_next": likeness(prints[:-1], prints[1:])})
                yield made.filter(pa.array([not copied for _, copied in ids[:-1]], pa.bool_()))

    return with_next(docs).mapInArrow(run, schema)


def edited_prints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the fingerprints of each document, its edited text and the next document are."""
    return compare_edited(documents(spark, folder))
