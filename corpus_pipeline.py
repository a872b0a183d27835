"""From raw documents to token ids: five stages, each stored as Parquet before the next one.

1. ``quality``: a factorisation machine scores every document; rejected ones go.
2. ``near_duplicates``: one document of each group of similar word n-gram sets stays.
3. ``personal_data``: found entities are replaced by their kind.
4. ``mix``: sources are brought to their target weights.
5. ``tokens``: texts become byte-pair ids, whose decoded bytes equal the text.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import byte_pairs, factorisation, mixing, personal_data, shingle_join
from emporia.session import checkpoint_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return factorisation.keep_good(spark, docs, sf_dir)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shingle_join.keep_one_of_each(spark, docs, sf_dir)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.redact(spark, docs, sf_dir)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_texts(spark, docs, sf_dir)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each text (``ids``), with doc_id, lang and source, and whether they decode to it."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    return byte_pairs.encode_texts(texts, ranks).select(
        "doc_id", "lang", "source", "ids", (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip"))


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("personal_data", redact_personal_data),
          ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is kept under the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"

    def stage(docs: DataFrame, named: tuple) -> DataFrame:
        name, work = named
        work(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return reduce(stage, STAGES, spark.read.parquet(f"{sf_dir}/documents.parquet"))
