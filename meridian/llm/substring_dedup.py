"""Removing passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark counts
in which documents each hash occurs.  Windows that also start in a document with
a smaller id are merged into maximal intervals of words, which are removed.

Most windows occur once, so they are first told apart by a cheaper mark: the
smallest hash among a window's half-length windows.  Equal windows have equal
marks, and neighbouring windows mostly share theirs, so there are few marks to
shuffle.  Only windows whose mark occurs in more than one document are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.words import hashed_words, window_hashes
Batches = Iterator[pa.RecordBatch]


def _documents(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for _, words, counts in hashed_words(texts):
        yield from np.split(words, np.cumsum(counts)[:-1])


def window_marks(words: np.ndarray, width: int) -> np.ndarray:
    """For each window, the smallest hash of the half-length windows in it."""
    half = window_hashes(words, width // 2)
    span = width - width // 2 + 1
    if len(half) < span:
        return half[:0]
    # Minimum over a sliding span, by doubling: two overlapping powers of two cover it.
    least, reach = half, 1
    while reach * 2 <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    rest = span - reach
    return np.minimum(least[:len(least) - rest], least[rest:])


def _marks(width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            marks = [np.unique(window_marks(w, width)) for w in _documents(batch.column("text"))]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(m) for m in marks])
            flat = np.concatenate(marks).view(np.int64) if marks else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(flat)], names=["doc_id", "mark"])
    return run


def _windows(width: int) -> Callable[[Batches], Batches]:
    """Hashes of the windows with a shared mark.

    Where several documents of a batch hold a window, only the smallest has to
    be compared with other batches; for the others the question is settled.
    """
    def run(batches: Batches) -> Batches:
        for batch in batches:
            hashes, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for doc_id, words, marks in zip(batch.column("doc_id").to_numpy(), _documents(batch.column("text")),
                                            batch.column("marks")):
                shared = np.asarray(marks.values).view(np.uint64)
                found = np.unique(window_hashes(words, width)[np.isin(window_marks(words, width), shared)])
                hashes.append(found)
                ids.append(np.full(len(found), doc_id))
            h, d = np.concatenate(hashes), np.concatenate(ids)
            order = np.lexsort((d, h))
            h, d = h[order], d[order]
            first = np.flatnonzero(np.diff(h, prepend=~h[:1]))
            smallest = np.repeat(d[first], np.diff(first, append=len(h)))
            yield pa.RecordBatch.from_arrays([pa.array(d), pa.array(h.view(np.int64)), pa.array(smallest)],
                                             names=["doc_id", "window", "first"])
    return run


def _remove(width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            kept, words_in, removed = [], [], []
            texts = batch.column("text").fill_null("").cast(pa.large_binary())
            for text, words, repeated in zip(texts, _documents(batch.column("text")), batch.column("windows")):
                parts = text.as_py().split()
                if repeated.is_valid:
                    hit = np.isin(window_hashes(words, width), np.asarray(repeated.values).view(np.uint64))
                    # Overlapping windows merge: +1 where one starts, -1 after its last word.
                    cover = np.zeros(len(parts) + 1, np.int64)
                    cover[:len(hit)] += hit
                    cover[width:width + len(hit)] -= hit
                    stay = np.cumsum(cover)[:-1] == 0
                    parts_kept = [p for p, s in zip(parts, stay.tolist()) if s]
                else:
                    parts_kept = parts
                kept.append(b" ".join(parts_kept))
                words_in.append(len(parts))
                removed.append(len(parts) - len(parts_kept))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(words_in, pa.int64()), pa.array(removed, pa.int64()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut the words of ``docs`` (``doc_id`` long, ``text``) that a window of a smaller id's text covers.

    Returns a row per row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` and ``kept_text`` (the remaining words joined by one space).
    Windows are judged on the input, not on what is left.  Null text has no
    words, and texts shorter than a window are returned whole.  Rows that share
    an id never cut each other; a row without an id neither cuts nor is cut.
    """
    rows = docs.select("doc_id", "text")
    known = rows.filter("doc_id is not null")
    marks = known.mapInArrow(_marks(width), "doc_id long, mark long")
    group = Window.partitionBy("mark")
    shared = marks.withColumns({"lo": F.min("doc_id").over(group), "hi": F.max("doc_id").over(group)}) \
        .filter("lo < hi").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    windows = known.join(shared, "doc_id").select("doc_id", "text", "marks") \
        .mapInArrow(_windows(width), "doc_id long, window long, first long")
    # A settled row is a group of its own, so a very common window is spread over its documents.
    settled = F.when(F.col("first") < F.col("doc_id"), F.col("doc_id"))
    repeated = windows.withColumn("lowest", F.min("first").over(Window.partitionBy("window", settled))) \
        .filter(F.col("lowest") < F.col("doc_id")).groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    return rows.join(repeated, "doc_id", "left").select("doc_id", "text", "windows").mapInArrow(
        _remove(width), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
