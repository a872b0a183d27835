"""Personal data: fixed patterns find the first entities, their surroundings find more.

Email and IP addresses, card and phone numbers are matched by their form and checked. These
seeds induce lexical patterns: the words before a value, alone or with its shape, and its shape
with the word after it. Patterns and values form a graph, over which Spark passes scores: a
pattern is as good as the share of its distinct values that are trusted, and a value is trusted
if it is a seed or a good pattern holds it. Patterns that end up with high scores mark values that no fixed form had caught.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.llm.texts import documents, free_name, map_texts
from emporia.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "identifier")
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
VALUE = r"[^\s\"'(<\[{=:,;]*[0-9@][^\s\"')>\]},;]*"
# What a match begins with: if none begins at the first character of such a run, none does at a later one.
RUNS = {FORMS["email"]: r"[A-Za-z0-9._%+-]", FORMS["ip"]: "[0-9]", VALUE: r"[^\s\"'(<\[{=:,;]"}
MIN_SCORE = 0.8
MIN_VALUES = 5
ROUNDS = 3
CONTEXT = 60  # code points to either side in which neighbouring words are looked for

SPAN = T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType())
CANDIDATE = (T.StructType().add("start", T.LongType()).add("end", T.LongType()).add("seed", T.BooleanType())
             .add("value", T.LongType()).add("patterns", T.ArrayType(T.LongType())))


@lru_cache
def compiled(form: str) -> tuple[re.Pattern, re.Pattern]:
    """The form as it is, and for starts at the first character of a run only."""
    run = RUNS.get(form)
    return re.compile(form), re.compile(f"(?<!{run})(?={run}){form}" if run else form)


def matches(form: str, text: str) -> Iterator[re.Match]:
    """Leftmost matches that don't overlap, in time that grows with the text even in endless words.

    After a match the rest of its run may hold another one, so that place is tried as well.
    """
    here, later = compiled(form)
    end = 0
    while match := here.match(text, end) or later.search(text, end):
        yield match
        end = match.end()


def luhn(digits: str) -> bool:
    """Whether the digits, every second from the right doubled, sum to a multiple of ten."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in text.split("."))
    digits = "".join(c for c in text if "0" <= c <= "9")
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Checked matches of the fixed forms, by start and then kind."""
    forms = FORMS if "@" in text else {k: f for k, f in FORMS.items() if k != "email"}
    found = [(k, m.start(), m.end()) for k, form in forms.items() for m in matches(form, text) if valid(k, m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def number(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\x00".join(parts).encode(), digest_size=8).digest(), "big", signed=True)


def patterns(text: str, start: int, end: int) -> list[int]:
    """The lexical patterns around a value; without words before or after it there are fewer."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", text[start:end][:CONTEXT]))
    before = text[max(0, start - CONTEXT):start].lower().split()[-2:]
    after = text[end:end + CONTEXT].lower().split()[:1]
    out = [("shape", shape, *after)] if after else []
    if before:
        out += [("before and shape", before[-1], shape)]
    if len(before) == 2:
        out += [("before", *before)]
    return [number(*p) for p in [*out, ("shape alone", shape)]]


def candidates(text: str, spans: list[tuple[str, int, int]]) -> Iterator[dict]:
    """The fixed entities as seeds, then every other word with a digit or an at sign."""
    taken = 0
    ends = [(s, e) for _, s, e in spans]
    for start, end in ends:
        yield {"start": start, "end": end, "seed": True, "value": number(text[start:end]),
               "patterns": patterns(text, start, end)}
    for match in matches(VALUE, text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".!?*#$%&|"))
        while taken < len(ends) and max(e for _, e in ends[taken:taken + 1]) <= start:
            taken += 1
        if end > start and not any(s < end and e > start for s, e in ends[taken:taken + len(KINDS)]):
            yield {"start": start, "end": end, "seed": False, "value": number(text[start:end]),
                   "patterns": patterns(text, start, end)}


HAS_VALUE = re.compile(rb"[0-9@]")


def scan(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Each row's fixed ``spans`` and all its ``candidates``; a null text has none."""
    def work(texts: list[bytes]) -> list:
        spans, found = [], []
        for raw in texts:
            body = raw.decode("utf-8", "replace") if HAS_VALUE.search(raw) else ""
            fixed = fixed_spans(body)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in fixed])
            found.append(list(candidates(body, fixed)))
        return [spans, found]

    outputs = T.StructType().add("spans", T.ArrayType(SPAN)).add("candidates", T.ArrayType(CANDIDATE))
    return map_texts(docs, outputs, work, keep, text)


def trusted_patterns(found: DataFrame, rounds: int = ROUNDS, min_score: float = MIN_SCORE,
                     min_values: int = MIN_VALUES) -> DataFrame:
    """Patterns (``pattern``, ``score``) that mark personal data, from scanned rows.

    A pattern needs ``min_values`` distinct values, so that one repeated text proves nothing.
    """
    edges = (found.select(F.explode("candidates").alias("c"))
             .select(F.explode("c.patterns").alias("pattern"), "c.value", "c.seed")
             .groupBy("pattern", "value").agg(F.max("seed").alias("seed"))).checkpoint()
    scored = edges.withColumn("trusted", F.col("seed"))
    for turn in range(rounds):
        share = F.sum(F.col("trusted").cast("int")) / (F.count(F.lit(1)) + 0.5)
        good = (scored.groupBy("pattern").agg(share.alias("score"), F.count(F.lit(1)).alias("values"))
                .filter((F.col("values") >= min_values) & (F.col("score") >= min_score)))
        if turn + 1 < rounds:
            # a doubtful pattern lends its values nothing, so it can't talk itself up
            caught = edges.join(good, "pattern").select("value", F.lit(True).alias("caught")).distinct()
            scored = edges.join(caught, "value", "left").withColumn(
                "trusted", F.col("seed") | F.coalesce("caught", F.lit(False)))
    return good.select("pattern", "score")


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Every row's ``keep`` columns, ``base`` spans and all ``spans``, sorted by start and kind.

    Spans are code point offsets, end exclusive. Values found through patterns have the kind
    ``identifier``. Repeated rows each get their result.
    """
    checkpoint_dir(docs.sparkSession)
    found = scan(docs, keep, text).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    good = trusted_patterns(found)
    new = (found.select("_row", F.explode("candidates").alias("c")).filter(~F.col("c.seed"))
           .select("_row", "c.start", "c.end", F.explode("c.patterns").alias("pattern"))
           .join(good, "pattern").select("_row", "start", "end").distinct()
           .groupBy("_row").agg(F.collect_list(F.struct(
               F.lit("identifier").alias("kind"), "start", "end")).alias("new")))
    every = F.concat("spans", F.coalesce("new", F.array().cast(T.ArrayType(SPAN))))
    rank = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    ordered = F.transform(F.array_sort(F.transform(every, lambda s: F.struct(
        s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(new, "_row", "left").select(*keep, F.col("spans").alias("base"), ordered.alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the fixed kinds per document, with the places of all that was found."""
    def written(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(documents(spark, folder), ["doc_id"]).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with every found span replaced by its kind; ``folder`` isn't needed.

    The column n_chars, where there is one, follows the new text. Null texts stay null.
    """
    key, places = free_name(docs, "row_key"), free_name(docs, "places")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    spans = (find_personal_data(keyed, [key]).filter(F.size("spans") > 0)
             .groupBy(key).agg(F.first("spans").alias(places)))  # equal rows have equal spans
    cut = F.aggregate(places, F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at")), lambda a, s: F.when(
        s["start"] < a["at"], F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))).otherwise(F.struct(
            F.concat(a["out"], F.substring(F.col("text"), a["at"].cast("int") + 1, (s["start"] - a["at"]).cast("int")),
                     F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"), s["end"].alias("at"))),
        lambda a: F.concat(a["out"], F.substring(F.col("text"), a["at"].cast("int") + 1, F.lit(2**31 - 1))))
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(cut)
    out = keyed.join(spans, key, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
