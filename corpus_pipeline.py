"""From raw documents to packed training sequences, one stage after another.

Each stage is written as a table before the next one reads it. What a stage wrote on the way is
removed when the next one starts, so the disk holds the work of one stage at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import block_naming, bottom_k, mixture, text_rules, vector_packing
from churnwise.llm.scratch import one_at_a_time, stored


@one_at_a_time
def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the fixed limits or the rules learned from ``labels``."""
    return text_rules.keep_good_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@one_at_a_time
def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return block_naming.drop_exact_copies(docs)


@one_at_a_time
def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return bottom_k.drop_near_copies(docs, bottom_k.Likeness(words=5, percent=80))


@one_at_a_time
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out sources until forms, languages and sources have their target weights."""
    levels = {"domain": mixture.document_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mixture.mix_sources(docs, levels).select("row.*")


@one_at_a_time
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048; ``ids`` are little-endian unsigned 32-bit."""
    capacity = vector_packing.Capacity(tokens=2048)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = vector_packing.token_pieces(docs, tokenizer, end_id=0, longest=capacity.tokens, with_ids=True)
    return vector_packing.pack_pieces(pieces, capacity)


STAGES = [
    ("quality rules", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mixture", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
