"""Phrases equal a plain count of small made-up texts."""

import random
import re
from collections import Counter

import pytest

from emporia.llm.collocations import common_phrases, top_phrases


def plain(rows, k):
    """Count every phrase, score every cut, and drop what longer phrases hold."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        seen = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            seen.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= 30}
        held = {q[i:i + n] for q, b in candidates.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
                if 100 * b >= 80 * seen[q[i:i + n]]}
        scored = []
        for p, a in candidates.items():
            if p not in held:
                score, _, l, r = min((2_000_000 * a // (seen[p[:i]] + seen[p[i:]]), i, seen[p[:i]], seen[p[i:]]) for i in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:k], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -s))
    return sorted(out)


def made_up(seed, size):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(12)] + ["Été", "日本", "A-b", "'s"]
    fixed = ["in spite of the", "New York", "new york city hall opens", "日本 Été", "w1 w2 w3 w4 w5"]
    rows = []
    for _ in range(size):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randrange(60))]
        rows.append((draw.choice(["en", "fr", None]), "".join(p + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for p in parts)))
    return rows + [("en", None), ("de", ""), ("de", "one two three"), ("und", "w1 w2 " * 40), rows[0], rows[0]]


@pytest.mark.parametrize("k,batch", [(2000, 4), (12, 1), (3, 1)])
def test_equals_plain_count(spark, k, batch):
    rows = made_up(k, 400)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("lang", "text", "1 as key", "2 as phrase", "3 as a")
    assert sorted(map(tuple, top_phrases(docs, k, batch).collect())) == plain(rows, k)


def test_no_texts(spark):
    assert top_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_stored_documents(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, common_phrases(spark, sf_small).collect())) == plain(rows, 2000)
