"""Text quality: logistic regression on hashed word n-grams, trained by FTRL.

Features are the words and word pairs of the whole text, hashed into a fixed
number of slots and divided by their total, so long and short texts compare.
Training follows the regularised leader: each labelled text updates only the
slots it holds, with a learning rate of their own.  A score is one sparse dot
product, computed for all texts of a batch at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.words import hashed_words, window_hashes

BITS = 18
SCALE = 32.0


def hashed_ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, slots, slots per row)``: every word and every pair of neighbours."""
    shift = np.uint64(64 - BITS)
    for row, words, counts in hashed_words(texts):
        ends = np.cumsum(counts)
        pairs = np.zeros(len(words), dtype=np.uint64)
        pairs[:-1] = window_hashes(words, 2)
        pairs[:-1][words[1:] == words[:-1]] = 0  # any word said twice in a row is the same pair
        inside = np.ones(len(words), dtype=bool)
        inside[ends[counts > 0] - 1] = False  # a pair never spans two texts
        both = np.stack([words, pairs], axis=1)
        slots = (both >> shift).astype(np.uint32)[np.stack([np.ones_like(inside), inside], axis=1)]
        yield row, slots, np.maximum(2 * counts - 1, 0)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, slots, counts in hashed_ngrams(batch.column("text")):
            rows += [x.tobytes() for x in np.split(slots, np.cumsum(counts)[:-1])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "slots"])


def ftrl(examples: list[tuple[np.ndarray, int]], epochs: int, alpha: float = 0.5, beta: float = 1.0,
         l1: float = 0.0, l2: float = 1e-3, seed: int = 7) -> np.ndarray:
    """Weights of the hashed slots; the last one is the intercept."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    weight = lambda zi, ni: np.where(
        np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))
    # All examples share two arrays, which leave no holes in the worker's memory when they are dropped.
    room = np.cumsum([0, *(len(slots) + 1 for slots, _ in examples)])
    slot, value, used = np.empty(room[-1], np.int32), np.empty(room[-1], np.float32), []
    for (slots, _), start in zip(examples, room):
        at, times = np.unique(slots, return_counts=True)
        used.append(slice(start, start + len(at) + 1))
        slot[used[-1]] = np.append(at, 1 << BITS)
        value[used[-1]] = np.append(SCALE * times / max(len(slots), 1), 1.0)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            at, x, label = slot[used[k]], value[used[k]].astype(np.float64), examples[k][1]
            zi, ni = z[at], n[at]
            w = weight(zi, ni)
            g = (1.0 / (1.0 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] += g * g
    return weight(z, n)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, epochs: int = 4) -> np.ndarray:
    """Fit on ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most about ``max_rows`` labelled texts are used, chosen by a hash of the
    id: that bounds the list of labels sent to every task and the one training
    task.  Rows without an id or label are skipped; without any example every
    weight is zero, which scores 0.5.
    """
    labels = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    total = labels.count()
    if total > max_rows:
        limit = int(max_rows / total * (1 << 32))
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < limit)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(np.frombuffer(s.as_buffer(), np.uint32), y) for b in batches for s, y in
                    zip(b.column("slots"), b.column("label").to_pylist())]
        examples.sort(key=lambda e: (e[1], len(e[0]), hashlib.sha256(e[0]).digest()))  # the same order whatever the partitioning
        yield pa.RecordBatch.from_arrays([pa.array([ftrl(examples, epochs).astype("f4").tobytes()])], names=["w"])

    rows = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id") \
        .select(F.col("label").cast("int").alias("label"), "text") \
        .mapInArrow(_features, "label int, slots binary").repartition(1).mapInArrow(fit, "w binary").collect()
    return np.frombuffer(rows[0][0], "f4") if rows else np.zeros((1 << BITS) + 1, "f4")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score`` (0 to 1, higher for label 1) to the columns of ``docs``.

    Null and empty texts get the score of the intercept alone.  A column that
    is already called ``score`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in docs.columns if c != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = model.value
        for batch in batches:
            out = np.empty(len(batch))
            for row, slots, counts in hashed_ngrams(batch.column("text")):
                sums = np.concatenate([[0.0], np.cumsum(w[slots], dtype="f8")])
                ends = np.cumsum(counts)
                out[row:row + len(counts)] = SCALE * (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)
            values = 1.0 / (1.0 + np.exp(-np.clip(out + float(w[-1]), -35, 35)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(values)], names=[*kept, "score"])

    schema = docs.select(*kept).schema.add("score", "double")
    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A third of the ids, never used for training: crc32 of the id's digits leaves 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
