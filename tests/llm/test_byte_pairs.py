"""Encoding equals the tiktoken library's, and decoding gives the text back."""

import os

import numpy as np
import pytest
import tiktoken

from emporia.llm import byte_pairs

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
# Made up for the test: odd white space, marks, several scripts, long runs and broken words.
TEXTS = ["", " ", "\n\n  a", "It's they'll WE'RE 12345 678", "naïve café — 東京 🙂🙂  x y", "a" * 3000,
         "ab" * 700 + "!" * 500, "-" * 200, "The  quick\tbrown\r\nfox   ", "<|endoftext|> ___ $$$ \x00\x01",
         "Ciónmenteueó. " * 30, "a\x1cb \x1d c\u2028\u2028d\u3000e\x85 \xa0f", "x \n y\n\n z \t'll 're", "antidisestablishmentarianism" * 5]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(RANKS),
                             special_tokens={})


def test_equals_library(library):
    pairs = byte_pairs.BytePairs(byte_pairs.read_ranks(RANKS))
    for text, got in zip(TEXTS, pairs.encode([t.encode() for t in TEXTS])):
        assert np.frombuffer(got, "<u4").tolist() == library.encode_ordinary(text)
        assert pairs.decode(got) == text.encode()


def test_rows_of_a_table(spark, library):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, None, None), (1, " ", "x"), (1, " ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = byte_pairs.encode_texts(docs, RANKS).collect()
    assert len(out) == len(rows)
    texts = dict((r[0], r[1]) for r in rows)
    for row in out:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert byte_pairs.encode_texts(docs.limit(0), RANKS).count() == 0
