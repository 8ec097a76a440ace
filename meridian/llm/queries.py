"""The operators of this package applied to whole tables of a source folder.

Every function takes the session and the folder that holds ``documents.parquet``
and its neighbours, and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import (
    embedding_join,
    exact_dedup,
    mixing,
    ngram_join,
    packing,
    phrase_index,
    pii,
    quality,
    sharding,
    substring_dedup,
    url_filter,
    vector_codes,
)
from meridian.session import checkpoint_root

URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def text_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by near-equal wording: set size and smallest id reachable by links."""
    return ngram_join.near_duplicates(table(spark, source_dir, "documents"))


def equal_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with the one that stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, source_dir, "documents"))


def quality_weights(spark: SparkSession, source_dir: str):
    """The quality model of a source folder, trained on the labelled rows that are not held out."""
    labels = table(spark, source_dir, "labels").filter(~quality.held_out(F.col("doc_id")))
    return quality.train(table(spark, source_dir, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality from 0 to 1, and whether it was held out of training."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return quality.score(docs, quality_weights(spark, source_dir)).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_sources(table(spark, source_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1024 tokens; one row per piece."""
    return packing.pack(packing.token_pieces(table(spark, source_dir, "documents")))


def passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier document holds."""
    return substring_dedup.remove_repeated_passages(table(spark, source_dir, "documents")).drop("kept_text")


def vector_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors with the number of near-equal others and the smallest id reachable."""
    return embedding_join.near_vectors(table(spark, source_dir, "embeddings"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents written by shard, none above its byte limit: the shard of each and the file that holds it."""
    written = sharding.write_shards(table(spark, source_dir, "documents"), f"{checkpoint_root(spark)}/shards-{uuid.uuid4().hex}")
    return written.select("doc_id", "bytes", "shard", "shard_bytes", "shard_docs", F.col("_metadata.file_path").alias("file"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by its wording."""
    return url_filter.judge_urls(table(spark, source_dir, "pages"), URL_RULES)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of the exact spans, and a list of all spans."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = pii.find_personal_data(table(spark, source_dir, "documents"))
    counts = [count(kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("exact")).cast("binary"), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("exact", "added"))).alias("spans"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with the words that they share with benchmark items, in passages of ten or more."""
    index = phrase_index.build_index(table(spark, source_dir, "documents"), f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}")
    found = phrase_index.find_phrases(index, table(spark, source_dir, "benchmark"))
    return found.withColumn("n_hit", phrase_index.covered_words(F.col("spans"))).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def vector_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vector's code of 16 bytes with its squared error, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(table(spark, source_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
