"""Exact deduplication of texts by recursive hash partitioning.

Texts are equal when they are identical after removing ASCII white space.
Records are dealt into hash partitions by the shuffle, whose files are the
spill files.  Each task reads its partition as a stream into hash tables that
compare whole contents; a partition whose distinct contents outgrow the table
hands them on, and they are dealt again by other hash bits until every bucket
fits.

Equal contents are combined before each shuffle, so a text that makes up a
third of the corpus reaches a bucket as one record per input batch.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

BUCKET_BYTES = 64 << 20
_WHITE = b" \t\n\x0b\x0c\r"
_RECORD = pa.schema([("h", pa.int64()), ("content", pa.large_binary()), ("best_chars", pa.int64()),
                     ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())])
_RECORD_DDL = "h long, content binary, best_chars long, keep_id long, group_size long, text_sha256 string"
Batches = Iterator[pa.RecordBatch]


def _contents(batch: pa.RecordBatch) -> Iterator[tuple[int | None, int, bytes]]:
    texts = batch.column("text").fill_null("")
    chars = pc.utf8_length(texts).to_pylist()
    for doc_id, n, text in zip(batch.column("doc_id").to_pylist(), chars, texts.cast(pa.binary())):
        yield doc_id, n, text.as_py().translate(None, _WHITE)


def _fingerprints(batches: Batches) -> Batches:
    for batch in batches:
        rows = [(i, n, hashlib.sha256(c).hexdigest()) for i, n, c in _contents(batch)]
        ids, chars, digests = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(chars, pa.int64()), pa.array(digests, pa.string())],
            names=["doc_id", "n_chars", "text_sha256"])


def _better(a: tuple, b: tuple) -> tuple:
    """Most characters, then the smallest id; an absent id comes last."""
    rank = lambda x: (-x[0], x[1] is None, x[1] or 0)
    return a if rank(a) <= rank(b) else b


class _Table:
    """Distinct contents with their count and best record, compared in full on every probe."""

    def __init__(self) -> None:
        self.rows: dict[bytes, tuple[int, int | None, int]] = {}
        self.bytes = 0

    def add(self, content: bytes, chars: int, doc_id: int | None, count: int) -> None:
        old = self.rows.get(content)
        if old is None:
            self.bytes += len(content)
            self.rows[content] = (chars, doc_id, count)
        else:
            self.rows[content] = (*_better(old[:2], (chars, doc_id)), old[2] + count)

    def batches(self, level: int, finished: bool) -> Batches:
        """Finished groups carry their digest and no content; others are dealt on by the next level's hash."""
        rows: list[tuple] = []
        size = 0
        for content, (chars, doc_id, count) in self.rows.items():
            digest = hashlib.sha256(content)
            place = struct.unpack_from("<q", hashlib.blake2b(digest.digest(), digest_size=8, salt=b"%d" % level).digest())[0]
            rows.append((place, None if finished else content, chars, doc_id, count, digest.hexdigest() if finished else None))
            size += 0 if finished else len(content)
            if len(rows) >= 10_000 or size >= 16 << 20:
                yield _record_batch(rows)
                rows, size = [], 0
        if rows:
            yield _record_batch(rows)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORD)], schema=_RECORD)


def _combine(batches: Batches) -> Batches:
    for batch in batches:
        table = _Table()
        for doc_id, n, content in _contents(batch):
            table.add(content, n, doc_id, 1)
        yield from table.batches(0, finished=False)


def _fill(level: int, bucket_bytes: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        table, whole = _Table(), True
        for batch in batches:
            for chars, doc_id, count, content in zip(*(batch.column(c).to_pylist() for c in (
                    "best_chars", "keep_id", "group_size", "content"))):
                table.add(content, chars, doc_id, count)
                if table.bytes > bucket_bytes and len(table.rows) > 1:
                    yield from table.batches(level + 1, finished=False)
                    table, whole = _Table(), False
        # Once part of a partition was handed on, the rest must follow: equal contents may be among it.
        yield from table.batches(level + 1, finished=whole)
    return run


def equal_text_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per distinct text of ``docs`` (``doc_id`` long, ``text``):
    ``text_sha256``, ``keep_id``, ``group_size``.

    ``keep_id`` is the document with the most characters, then the smallest id.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/equal-texts-{uuid.uuid4().hex}"
    dealt = docs.select("doc_id", "text").mapInArrow(_combine, _RECORD_DDL).repartition("h")
    level, groups = 0, None
    while True:
        dealt.mapInArrow(_fill(level, bucket_bytes), _RECORD_DDL).write.parquet(f"{folder}/{level}")
        out = spark.read.schema(_RECORD_DDL).parquet(f"{folder}/{level}")
        done = out.filter("text_sha256 is not null").select("text_sha256", "keep_id", "group_size")
        groups = done if groups is None else groups.unionByName(done)
        pending = out.filter("text_sha256 is null")
        left = pending.agg(F.sum(F.length("content"))).first()[0]
        if left is None:
            return groups
        level += 1
        dealt = pending.repartition(2 * left // bucket_bytes + 2, "h")


def exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Null text counts as empty, and all empty texts are one group.  Of repeated
    rows with the same id and text, exactly one is kept.  An empty table gives
    an empty result; other columns of ``docs`` are ignored.
    """
    marks = docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, n_chars long, text_sha256 string")
    joined = marks.join(equal_text_groups(docs, bucket_bytes), "text_sha256")
    best = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    # Only rows with the kept id compete for being the one kept row; the others are spread by their own id.
    first = joined.filter(best).groupBy("doc_id", "keep_id", "group_size", "text_sha256").count() \
        .select("doc_id", "keep_id", "group_size", "text_sha256", F.explode(
            F.sequence(F.lit(1), F.col("count"))).alias("nth")) \
        .select("doc_id", "keep_id", "group_size", (F.col("nth") == 1).alias("kept"), "text_sha256")
    rest = joined.filter(~best).select("doc_id", "keep_id", "group_size", F.lit(False).alias("kept"), "text_sha256")
    return first.unionByName(rest)


def drop_exact_duplicates(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text no kept row repeats, with all their columns."""
    keep = equal_text_groups(docs, bucket_bytes).select("keep_id", "text_sha256")
    digest = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)
    kept = docs.select(F.struct("*").alias("doc"), digest.alias("sha")) \
        .join(keep, F.col("doc.doc_id").eqNullSafe(F.col("keep_id")) & (F.col("sha") == F.col("text_sha256")))
    return kept.dropDuplicates(["keep_id", "sha"]).select("doc.*")
