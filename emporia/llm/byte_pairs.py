"""Byte-level BPE encoding and decoding with a given rank file.

A text is split by a pattern into pieces; each distinct word is split and encoded once.
Pieces go into padded matrices by length; in every round each row merges its leftmost pair
of lowest rank, found through a hashed table of pairs, and is compacted. Long pieces merge
through a heap, in the same order, since a matrix row costs the square of its length.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.texts import documents, map_texts

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's white space. No match of it crosses from other characters into white space,
# and each starts anew there, so words with the blank before them can be split one by one.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
NO_RANK = np.int32(2**31 - 1)
MATRIX_LENGTH = 64
CACHED_WORDS = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks, from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


class BytePairs:
    """Encoder and decoder for one vocabulary, which must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        ids = np.fromiter(ranks.values(), np.int64, len(ranks))
        self.lengths = np.zeros(ids.max() + 1, np.int64)
        self.lengths[ids] = np.fromiter(map(len, ranks), np.int64, len(ranks))
        self.offsets = np.zeros(len(self.lengths), np.int64)
        self.offsets[ids] = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        self.bytes = np.frombuffer(b"".join(ranks), np.uint8)
        self.split = regex.compile(SPLIT)
        self.cache: dict[str, bytes] = {}
        self._hash_pairs()

    def _hash_pairs(self) -> None:
        """Open-addressing table of every pair of tokens whose bytes together are a token."""
        pairs = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        keys, ranks = (np.array(c, np.int64) for c in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2
        self.bits = max(8, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int32)
        slots, self.probes = self._slot(keys), 1
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], ranks[placed]
            left = np.ones(len(keys), bool)
            left[placed] = False
            keys, ranks, slots = keys[left], ranks[left], (slots[left] + 1) & ((1 << self.bits) - 1)
            self.probes += bool(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        out = np.full(keys.shape, NO_RANK, np.int32)
        open_ = np.arange(len(keys))
        for _ in range(self.probes):
            found = self.keys[slots]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[hit]]
            more = ~hit & (found != -1)
            open_, slots = open_[more], (slots[more] + 1) & ((1 << self.bits) - 1)
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces of one length, at least 2, as rows of a matrix."""
        n, width = len(pieces), len(pieces[0])
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)].reshape(n, width)
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, width - 1)
        rows, out = np.arange(n), [b""] * n
        length = width
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_RANK
            for i in np.flatnonzero(done):
                out[rows[i]] = ids[i].astype("<u4").tobytes()
            going = ~done
            rows, ids, ranks, at, best = rows[going], ids[going], ranks[going], at[going], best[going]
            if not len(rows):
                break
            # every row that goes on loses one token, so the rows stay equally long
            own, length = np.arange(len(rows)), length - 1
            keep = np.arange(length + 1) != at[:, None] + 1
            ids[own, at] = best
            ids = ids[keep].reshape(len(rows), length)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), length - 1) if length > 1 else np.full((len(rows), 1), NO_RANK)
            for beside, valid in ((at - 1, at > 0), (at, at < length - 1)):
                r, c = own[valid], beside[valid]
                ranks[r, c] = self.pair_ranks(ids[r, c], ids[r, c + 1])
        return out

    def _merge_heap(self, piece: bytes) -> bytes:
        """The same merges for one long piece, in time n log n."""
        ids = self.single[np.frombuffer(piece, np.uint8)]
        first = self.pair_ranks(ids[:-1], ids[1:])
        heap = [(int(r), i) for i, r in enumerate(first) if r != NO_RANK]
        heapq.heapify(heap)
        texts = [piece[i:i + 1] for i in range(len(piece))]
        before, after = list(range(-1, len(texts) - 1)), list(range(1, len(texts) + 1))
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if texts[i] is None or j >= len(texts) or self.ranks.get(texts[i] + texts[j]) != rank:
                continue
            texts[i], texts[j] = texts[i] + texts[j], None
            after[i] = after[j]
            if after[i] < len(texts):
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < len(texts):
                    rank = self.ranks.get(texts[a] + texts[after[a]])
                    if rank is not None:
                        heapq.heappush(heap, (rank, a))
        return np.array([self.ranks[t] for t in texts if t is not None], "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add words to the cache: split each into pieces, encode the distinct ones by length."""
        split = {word: self.split.findall(word) for word in words}
        by_length: dict[int, list[bytes]] = {}
        for piece in {p for pieces in split.values() for p in pieces}:
            raw = piece.encode()
            by_length.setdefault(len(raw), []).append(raw)
        made: dict[bytes, bytes] = {}
        for length, group in by_length.items():
            if length == 1:
                made.update((p, self.single[p[0]].astype("<u4").tobytes()) for p in group)
            elif length > MATRIX_LENGTH:
                made.update((p, self._merge_heap(p)) for p in group)
            else:
                made.update(zip(group, self._merge_matrix(group)))
        self.cache.update((w, b"".join([made[p.encode()] for p in pieces])) for w, pieces in split.items())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; broken UTF-8 is replaced first."""
        split = [WORDS.findall(t.decode("utf-8", "replace")) for t in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        self._learn(set().union(*split) - self.cache.keys())
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, encoded: bytes) -> bytes:
        ids = np.frombuffer(encoded, "<u4")
        lengths = self.lengths[ids]
        shift = self.offsets[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes()


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Each row's ids (``ids``, array of int) and the bytes they decode to (``decoded``).

    A null text counts as empty and has no ids. Repeated rows stay; ``keep`` names the
    columns that are carried along (by default all that do not clash with the two).
    The rank file is read where this is called and sent to the tasks.
    """
    keep = [c for c in docs.columns if c.lower() not in ("ids", "decoded")] if keep is None else keep
    work = _worker(docs.sparkSession, rank_file)
    outputs = T.StructType().add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.BinaryType())

    def run(texts: list[bytes]) -> list:
        pairs = work()
        encoded = pairs.encode(texts)
        return [[np.frombuffer(e, "<i4") for e in encoded], [pairs.decode(e) for e in encoded]]

    return map_texts(docs, outputs, run, keep, text)


def _worker(spark: SparkSession, rank_file: str):
    """A function that gives each Python worker its one encoder for the file's ranks."""
    ranks = read_ranks(rank_file)
    key, shared = hash(frozenset(ranks.items())), spark.sparkContext.broadcast(ranks)

    def pairs() -> BytePairs:
        if key not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[key] = BytePairs(shared.value)
        return _ENCODERS[key]

    return pairs


_ENCODERS: dict[int, BytePairs] = {}  # one for each Python worker


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Per document its number of tokens and digests of the ids and of the decoded bytes."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    work = _worker(spark, rank_file)
    outputs = (T.StructType().add("n_tokens", T.LongType()).add("ids_sha256", T.StringType())
               .add("decoded_sha256", T.StringType()))

    def run(texts: list[bytes]) -> list:
        pairs = work()
        encoded = pairs.encode(texts)
        return [[len(e) // 4 for e in encoded], [hashlib.sha256(e).hexdigest() for e in encoded],
                [hashlib.sha256(pairs.decode(e)).hexdigest() for e in encoded]]

    return map_texts(documents(spark, folder).select("doc_id", F.col("text")), outputs, run, ["doc_id"])
