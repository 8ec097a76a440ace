"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept, and the
source folder (for labels), and returns documents with the same columns; the
last returns the packed pieces.  Stages are written and read again in between,
so a lost executor never repeats more than one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meridian.llm import exact_dedup, mixing, ngram_join, packing, quality
from meridian.llm.queries import quality_weights, table
from meridian.session import checkpoint_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.score(docs, quality_weights(spark, source_dir))
    return scored.filter("score >= 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group linked by similar wording."""
    return ngram_join.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_by_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of the tokenised documents with their places in training sequences."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``source_dir``; the result is the last stage's."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, source_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
