"""Finding benchmark passages in a corpus with a distributed positional index.

The index is stored in segments.  A segment holds the postings of some
consecutive documents: every term with the places where it occurs, in order.
A phrase is looked up in each segment from its rarest word there: that word's
places, moved back by its offset in the phrase, are the possible starts, and
the lists of the next rarest words strike out starts until none or all words
agree.  With some slack around each word's place, the same intersection finds
near matches.

Segments are searched where they lie, so no postings are shuffled.  The
phrases are sent to the tasks in blocks of limited size, one search per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from meridian.llm.words import hashed_words, window_hashes
from meridian.session import checkpoint_root

Batches = Iterator[pa.RecordBatch]

BLOCK_WORDS = 1 << 20
PIECE_WORDS = 1 << 16
STARTS_AT_ONCE = 1 << 20

#: Bytes that are no part of a word: all of ASCII but digits and small letters.
_APART = np.arange(256) < 0x80
_APART[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = False


def _segments(batches: Batches) -> Batches:
    nth = 0
    for batch in batches:
        for row, words, counts in hashed_words(batch.column("text"), lower=True, apart=_APART):
            # Term and place share 64 bits, so one sort of plain numbers orders the postings.
            bits = len(words).bit_length()
            keys = np.sort(words >> np.uint64(bits) << np.uint64(bits) | np.arange(len(words), dtype=np.uint64))
            terms = keys >> np.uint64(bits)
            first = np.flatnonzero(np.diff(terms, prepend=~terms[:1]))
            places = (keys & np.uint64((1 << bits) - 1)).astype(np.uint32)
            ids = batch.column("doc_id").slice(row, len(counts))
            yield pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId() << 32 | nth], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
                pa.array([bits], pa.int32()), pa.array([terms[first].tobytes()]),
                pa.array([np.diff(first, append=len(keys)).astype(np.uint32).tobytes()]), pa.array([places.tobytes()]),
            ], names=["segment", "doc_ids", "doc_words", "bits", "terms", "counts", "places"])
            nth += 1


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the positional index of ``docs`` (``doc_id``, ``text``) to a new folder, and return it.

    Words are runs of digits, small letters and characters outside ASCII, after
    A-Z are lower-cased.  A row of the index is a segment: its documents with
    their numbers of words, and its ``terms`` (word hashes) with the number of
    ``places`` of each, as packed little-endian numbers.  Null and empty texts
    are documents without words; repeated rows are documents of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", "text").mapInArrow(
        _segments, f"segment long, doc_ids array<{kind}>, doc_words array<int>, bits int, terms binary, counts binary, places binary") \
        .write.option("compression", "zstd").option("parquet.block.size", 32 << 20).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@dataclass
class Phrases:
    """Distinct phrases of a block of items: where each lies in ``words``, and the items that hold it."""

    terms: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: list[np.ndarray]
    items: list[str | None]


def _pieces(width: int):
    """Items as word hashes; long ones in pieces that share ``width - 1`` words, so no phrase is lost."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids, pieces = [], []
            for row, words, counts in hashed_words(batch.column("text"), lower=True, apart=_APART):
                for k, item in enumerate(np.split(words, np.cumsum(counts)[:-1]), row):
                    for at in range(0, max(len(item) - width + 1, min(len(item), 1)), PIECE_WORDS):
                        ids.append(batch.column("item_id")[k].as_py())
                        pieces.append(item[at:at + PIECE_WORDS + width - 1].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(pieces, pa.binary())], names=["item_id", "words"])
    return run


def phrases_of(rows: list[Row], width: int) -> Phrases:
    """The windows of ``width`` words of each item piece; a shorter item is one phrase."""
    items = sorted({r.item_id for r in rows}, key=lambda i: (i is None, i))
    number = {i: k for k, i in enumerate(items)}
    pieces = [np.frombuffer(r.words, np.uint64) for r in rows]
    starts, lengths, marks, owners, at = [], [], [], [], 0
    for row, piece in zip(rows, pieces):
        length = min(width, len(piece))
        marks.append(window_hashes(piece, length) + np.uint64(length))
        starts.append(at + np.arange(len(marks[-1])))
        lengths.append(np.full(len(marks[-1]), length))
        owners.append(np.full(len(marks[-1]), number[row.item_id]))
        at += len(piece)
    terms, words = np.unique(np.concatenate(pieces), return_inverse=True)
    _, first, which = np.unique(np.concatenate(marks), return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    held = np.split(np.concatenate(owners)[order], np.cumsum(np.bincount(which))[:-1])
    return Phrases(terms, words, np.concatenate(starts)[first], np.concatenate(lengths)[first], [np.unique(h) for h in held], items)


class Segment:
    """The postings of one row of the index, ready to be searched."""

    def __init__(self, bits: int, terms: bytes, counts: bytes, places: bytes, doc_words: np.ndarray):
        self.bits = np.uint64(bits)
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, np.uint32).astype(np.int64)
        self.places = np.frombuffer(places, np.uint32).astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        self.keys = np.repeat(self.terms, self.counts) << self.bits | self.places.astype(np.uint64)
        self.doc_end = np.cumsum(doc_words)
        self.doc_start = self.doc_end - doc_words
        self.doc = np.repeat(np.arange(len(doc_words)), doc_words)

    def _agree(self, term: np.ndarray, place: np.ndarray, slack: int, doc: np.ndarray) -> np.ndarray:
        """Whether each term occurs at most ``slack`` words from a place, in the same document."""
        low = np.maximum(place - slack, self.doc_start[doc])
        high = np.minimum(place + slack, self.doc_end[doc] - 1)
        term = term << self.bits
        at = np.searchsorted(self.keys, term | low.astype(np.uint64))
        return (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= term | high.astype(np.uint64)) & (low <= high)

    def find(self, asked: Phrases, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(phrases, starts, exact)``: where phrases occur, if each word may be ``slack`` words off."""
        if not len(self.terms):
            return
        terms = asked.terms >> self.bits
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        often = np.where(self.terms[at] == terms, self.counts[at], 0)[asked.words]
        absent = np.concatenate([[0], np.cumsum(often == 0)])
        live = np.flatnonzero(absent[asked.starts + asked.lengths] == absent[asked.starts])
        for length in np.unique(asked.lengths[live]).tolist():
            same = live[asked.lengths[live] == length]
            words = asked.starts[same][:, None] + np.arange(length)
            rarest = np.argsort(often[words], axis=1, kind="stable")
            starts = often[words[np.arange(len(same)), rarest[:, 0]]] * (2 * slack + 1)
            for part in np.split(np.arange(len(same)), np.flatnonzero(np.diff(np.cumsum(starts) // STARTS_AT_ONCE)) + 1):
                yield self._intersect(same[part], asked.words[words[part]], terms, at, rarest[part], slack)

    def _intersect(self, phrase, words, terms, at, rarest, slack) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lead = at[words[np.arange(len(words)), rarest[:, 0]]]
        n = self.counts[lead]
        row = np.repeat(np.arange(len(words)), n)
        place = self.places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + self.first[lead][row]]
        moves = np.arange(-slack, slack + 1)
        start = (place - rarest[row, 0])[:, None] + moves
        row, doc, start = np.repeat(row, len(moves)), np.repeat(self.doc[place], len(moves)), start.ravel()
        keep = (start >= self.doc_start[doc]) & (start < self.doc_end[doc])
        row, doc, start = row[keep], doc[keep], start[keep]
        for k in range(1, rarest.shape[1]):
            offset = rarest[row, k]
            keep = self._agree(terms[words[row, offset]], start + offset, slack, doc)
            row, doc, start = row[keep], doc[keep], start[keep]
        exact = np.ones(len(row), dtype=bool)
        for k in range(rarest.shape[1] if slack else 0):
            exact &= self._agree(terms[words[row, k]], start + k, 0, doc)
        return phrase[row], start, exact


def _names(asked: Phrases, doc: np.ndarray, phrase: np.ndarray, docs: int) -> list[list[str]]:
    """Per document the items that hold one of its phrases; an item without an id has no name."""
    pairs = np.unique(np.stack([doc, phrase], axis=1), axis=0)
    names: list[list[str]] = [[] for _ in range(docs)]
    for held in np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1):
        if len(held):
            found = np.unique(np.concatenate([asked.owners[p] for p in held[:, 1]]))
            names[held[0, 0]] = [asked.items[i] for i in found if asked.items[i] is not None]
    return names


def _search(block, slack: int):
    def run(batches: Batches) -> Batches:
        asked = block.value
        for batch in batches:
            for r in range(len(batch)):
                doc_words = np.asarray(batch.column("doc_words")[r].values, dtype=np.int64)
                segment = Segment(*(batch.column(c)[r].as_py() for c in ("bits", "terms", "counts", "places")), doc_words)
                found = [np.concatenate(x) for x in zip((np.empty(0, int), np.empty(0, int), np.empty(0, bool)), *segment.find(asked, slack))]
                phrase, start, exact = found
                doc = segment.doc[start]
                # Overlapping phrases merge: +1 where one starts, -1 after its last word.
                cover = np.zeros(len(segment.doc) + 1, np.int64)
                np.add.at(cover, start[exact], 1)
                np.add.at(cover, start[exact] + asked.lengths[phrase[exact]], -1)
                inside = np.flatnonzero(np.cumsum(cover)[:-1] > 0)
                opens = np.flatnonzero((np.diff(inside, prepend=-2) > 1) | (np.diff(segment.doc[inside], prepend=-1) > 0))
                first, last = inside[opens], inside[np.append(opens[1:], len(inside)) - 1] if len(opens) else inside
                of = segment.doc[first]
                spans = pa.StructArray.from_arrays([pa.array(first - segment.doc_start[of], pa.int32()),
                                                    pa.array(last - segment.doc_start[of], pa.int32())], names=["first", "last"])
                docs = len(doc_words)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(docs, batch.column("segment")[r].as_py())), pa.array(np.arange(docs), pa.int32()),
                    batch.column("doc_ids")[r].values, pa.array(doc_words),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(docs + 1)), pa.int32()), spans),
                    pa.array(_names(asked, doc[exact], phrase[exact], docs), pa.list_(pa.string())),
                    pa.array(_names(asked, doc, phrase, docs), pa.list_(pa.string())),
                ], names=["segment", "nth", "doc_id", "n_words", "spans", "items", "near_items"])
    return run


def find_phrases(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 2) -> DataFrame:
    """Where the phrases of ``items`` (``item_id``, ``text``) occur in an index: one row per indexed document.

    A phrase is ``width`` consecutive words of an item; an item with fewer, but
    not none, is one phrase.  Columns: ``doc_id``, ``n_words``, ``spans`` (first
    and last word, from 0, of the stretches that exact matches cover), ``items``
    (ids of the items with an exact match) and ``near_items`` (those with a near
    match: there is a start from which every word is found at most ``slack``
    words from its place; exact ones included).

    Null and empty item texts match nothing.  Items of equal id count once; an
    item without an id marks words but is not listed.  Empty tables match nothing.
    """
    spark = index.sparkSession
    checkpoint_root(spark)
    asked = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct() \
        .mapInArrow(_pieces(width), "item_id string, words binary").distinct().checkpoint()
    total = asked.agg(F.sum(F.length("words")) / 8).first()[0] or 0
    blocks = int(total // BLOCK_WORDS) + 1
    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"segment long, nth int, doc_id {kind}, n_words long, spans array<struct<first:int,last:int>>, items array<string>, near_items array<string>"
    found = None
    for k in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == k).collect()
        block = phrases_of(rows, width) if rows else Phrases(np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3, [], [])
        part = index.mapInArrow(_search(spark.sparkContext.broadcast(block), slack), schema)
        if blocks > 1:
            part = part.checkpoint()
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("segment", "nth").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            *(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items"))) \
            .withColumns({c: F.array_distinct(c) for c in ("items", "near_items")}).withColumn("spans", _merged("spans"))
    return found.drop("segment", "nth")


def _merged(spans: str) -> Column:
    """Spans in order, with those that overlap or touch made one."""
    def add(done, span):
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when(span["first"] <= last["last"] + 1, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))) \
            .otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.slice(F.col(spans), 1, 0), add)


def covered_words(spans: Column) -> Column:
    """How many words lie in spans that do not overlap."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
