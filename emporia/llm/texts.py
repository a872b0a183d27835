"""Shared text handling: reading tables, slicing Arrow batches and splitting words with numpy.

Texts travel to Python as UTF-8 bytes. Every slice handed to numpy is bounded in bytes and
rows, so a worker's memory does not depend on the batch size or on the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPACE = b" \t\n\x0b\f\r"
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(doc_id: str, parts: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``parts``; a null id has fold -1."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts, F.lit(-1))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(texts: list[bytes | None], max_bytes: int = SLICE_BYTES,
           max_rows: int = SLICE_ROWS) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of texts with the position of their first one; null counts as empty."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text or b"")
        if i > start and (size + length > max_bytes or i - start >= max_rows):
            yield start, [t or b"" for t in texts[start:i]]
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, [t or b"" for t in texts[start:]]


def map_texts(docs: DataFrame, outputs: T.StructType, work: Callable[[list[bytes]], list],
              keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """One output row per row: the ``keep`` columns, then what ``work`` makes of the texts.

    ``work`` gets a bounded list of texts and returns one sequence per output column.
    """
    keep = docs.columns if keep is None else keep
    body = free_name(docs, "body")
    types = [to_arrow_type(f.dataType) for f in outputs]
    names = [*keep, *outputs.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(len(keep)).to_pylist()):
                made = [pa.array(c, type=t) for c, t in zip(work(part), types)]
                kept = [batch.column(i).slice(start, len(part)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=names)

    schema = T.StructType([*(docs.schema[c] for c in keep), *outputs])
    return docs.select(*keep, F.col(text).cast("binary").alias(body)).mapInArrow(run, schema)


@dataclass
class Words:
    """Words of several texts: where they lie in ``data``, whose they are, and 64-bit hashes."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    hash: np.ndarray
    sums: np.ndarray


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


NOT_SPACE = ~byte_table(SPACE)
LETTERS = byte_table(bytes(range(97, 123)) + bytes(range(128, 256)))
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    def rising(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return rising(_BASE), rising(pow(_BASE, -1, 2**64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, (size - 1).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums s with s[j] - s[i] a polynomial of bytes i to j, shifted by i powers."""
    rise, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * rise[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges, equal for equal bytes anywhere."""
    _, fall = powers(len(sums))
    return mix((sums[end] - sums[start]) * fall[start])


def split_words(texts: list[bytes], members: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Maximal runs of the ``members`` bytes of each text, A-Z in lower case if asked."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_start = np.concatenate([[0], np.cumsum(lengths + 1)])
    edges = np.flatnonzero(np.diff(members[data].view(np.int8), prepend=np.int8(0)))
    start, end = edges[::2], edges[1::2]
    owner = np.searchsorted(text_start, start, "right") - 1
    sums = prefix_sums(data)
    return Words(data, text_start, start, end, owner, range_hashes(sums, start, end), sums)
