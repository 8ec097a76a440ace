"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

A document is the set of its n-gram hashes.  Its sketch deals the hashes into
blocks and keeps one parity word per block: the XOR of the hashes in it.  Two
sets differ in at least as many elements as their sketches differ in blocks, so
similar documents agree in all but a known number of blocks.  By the pigeonhole
principle they then share one of any document's first ``d + 1`` blocks in an
order that both follow.  Those blocks are the join keys, one sketch layout per
band of set sizes; blocks with many elements come first, since chance
agreement in them is rarest.

Candidates that agree in a block are filtered by the Hamming distance of a finer
parity sketch and then verified on the complete sets.  Groups are not expanded
into all pairs: first every document is compared with the smallest one that
shares a block, and afterwards only documents that are still in different
components.  No candidate is skipped, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.components import connected_components
from meridian.llm.words import hashed_words, mix, window_hashes
from meridian.session import checkpoint_root

BAND = 4.0
TILE = 4096
BITMAP_BITS = 1 << 23
Batches = Iterator[pa.RecordBatch]


def ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words none."""
    for _, words, counts in hashed_words(texts, lower=True):
        windows = window_hashes(words, width)
        ends = np.cumsum(counts)
        for start, end in zip((ends - counts).tolist(), ends.tolist()):
            if end - start >= width:
                yield np.unique(windows[start:end - width + 1])
            elif end > start:
                yield window_hashes(words[start:end], end - start) ^ np.uint64(end - start)
            else:
                yield words[:0]


def _band_top(n: int) -> float:
    """Largest set size of the band that ``n`` belongs to."""
    top = 16.0
    while n > top:
        top *= BAND
    return top


def block_keys(shingles: np.ndarray, percent: int) -> list[np.ndarray]:
    """Join keys of one set, for its size band and, near a band's lower end, the band below.

    With similarity s, a partner has at most n / s elements, and the two sets
    differ in at most (1 - s) / s * n of them.
    """
    n = len(shingles)
    differ = n * (100 - percent) // percent
    out = []
    top = _band_top(n)
    bands = [top] + ([top / BAND] if top > 16 and n * percent <= 100 * top / BAND else [])
    for top in bands:
        differ = min(differ, int(top) * (100 - percent) // percent)  # one of the partners is within the band
        blocks = int(top) * (100 - percent) * 4 // (3 * percent) + 13
        at = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(at, prepend=np.uint64(blocks)))
        held = np.diff(first, append=n)
        parity = np.bitwise_xor.reduceat(mix(shingles), first)
        keys = mix(parity ^ mix(at[first] + np.uint64(blocks << 32)))
        if len(keys) <= differ:  # empty blocks agree too, and come last
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), at[first])[:differ + 1 - len(keys)]
            keys, held = np.append(keys, mix(mix(empty + np.uint64(blocks << 32)))), np.append(held, np.zeros(len(empty), int))
        out.append(keys[np.lexsort((keys, -held))[:differ + 1]])
    return out


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A sketch of one bit per place, 2 to 8 places per element: whether an odd number of hashes fall there.

    Sets of one band and its neighbours are compared on the shorter length, to
    which the longer sketch folds, as lengths are powers of 4 times 64 bits.
    """
    words = max(1, int(_band_top(len(shingles))) * 2 // 64)
    at, odd = np.unique((mix(shingles ^ np.uint64(0x5EED)) % np.uint64(64 * words)).astype(np.int64), return_counts=True)
    bits = np.zeros(64 * words, np.uint8)
    bits[at] = odd & 1
    return np.packbits(bits).view(np.uint64)


def _sketches(width: int, percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            sizes, marks, bits, keys, seen = [], [], [], [], set()
            for doc_id, shingles in zip(batch.column("doc_id").to_pylist(), ngram_sets(batch.column("text"), width)):
                spread = mix(shingles)
                mark = np.array([np.bitwise_xor.reduce(spread), spread.sum(dtype=np.uint64)], np.uint64).tobytes()
                sizes.append(len(shingles))
                marks.append(mark if len(shingles) else None)
                bits.append(parity_bits(shingles).tobytes() if len(shingles) else None)
                fresh = len(shingles) > 0 and doc_id is not None and mark not in seen  # equal sets of a batch take part once
                if fresh:
                    seen.add(mark)
                keys.append(np.concatenate(block_keys(shingles, percent)).view(np.int64) if fresh else np.empty(0, np.int64))
            flat = pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                 pa.array(bits, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), flat)],
                names=["doc_id", "n_shingles", "set_id", "bits", "keys"])
    return run


def _complete_sets(width: int, wanted: np.ndarray) -> Callable[[Batches], Batches]:
    """The n-gram sets of the documents whose place is marked in the bitmap."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((wanted[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)))
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([s.tobytes() for s in ngram_sets(part.column("text"), width)], pa.binary())],
                    names=["doc_id", "shingles"])
    return run


def _fold(bits: np.ndarray, words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0) if len(bits) > words else bits


def _allowed(percent: int, apart: np.ndarray | int, total: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets with so many elements in total, differing in at least ``apart``, can be similar."""
    return (100 + percent) * apart <= (100 - percent) * total


def _near_sketches(percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            keep = []
            for x, y, total in zip(batch.column("xa"), batch.column("xb"), batch.column("total").to_pylist()):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                words = min(len(x), len(y))
                keep.append(_allowed(percent, int(np.bitwise_count(_fold(x, words) ^ _fold(y, words)).sum()), total))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _similar_sets(percent: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("sa"), batch.column("sb")):  # read where they lie: a batch may hold many long sets
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _pairs_across(percent: int, rows: list[tuple]) -> Iterator[tuple[int, int]]:
    """Pairs of one tile that are in different components and near by size and sketch.

    ``rows`` are (document, set size, component, side, sketch).  A tile holds one
    side of a group against itself or against another side.
    """
    by_words: dict[int, list[tuple]] = {}
    for r in rows:
        by_words.setdefault(len(r[4]) // 8, []).append(r)
    two_sides = len({r[3] for r in rows}) > 1
    for short, left in by_words.items():
        for long, right in by_words.items():
            if not short <= long <= short * BAND:
                continue
            table = np.stack([_fold(np.frombuffer(r[4], np.uint64), short) for r in right])
            ids, size, component, side = (np.array([r[k] for r in right]) for k in range(4))
            for i, (doc, n, own, s, bits) in enumerate(left):
                ok = (component != own) & (100 * np.minimum(n, size) >= percent * np.maximum(n, size))
                if two_sides:
                    ok &= side != s
                if short == long:
                    ok[:i + 1] = False
                at = np.flatnonzero(ok)
                apart = np.bitwise_count(table[at] ^ np.frombuffer(bits, np.uint64)).sum(axis=1, dtype=np.int64)
                for other in ids[at[_allowed(percent, apart, n + size[at])]].tolist():
                    yield (doc, other) if doc < other else (other, doc)


def _tiles(percent: int) -> Callable[[Batches], Batches]:
    """Rows come sorted by key and tile; each run of equal ones is a tile."""
    def run(batches: Batches) -> Batches:
        tile, rows, found = None, [], set()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

        for batch in batches:
            for r in zip(*(batch.column(c).to_pylist() for c in (
                    "key", "tile", "doc_id", "n_shingles", "component_id", "side", "bits"))):
                if r[:2] != tile:
                    found.update(_pairs_across(percent, rows))
                    tile, rows = r[:2], []
                rows.append(r[2:])
            if len(found) > 100_000:
                yield out()
                found = set()
        found.update(_pairs_across(percent, rows))
        yield out()
    return run


def _place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(BITMAP_BITS))


class _Join:
    """The documents of one join and the steps that compare them."""

    def __init__(self, docs: DataFrame, width: int, percent: int) -> None:
        self.docs = docs.select("doc_id", "text")
        self.width, self.percent = width, percent
        sketches = self.docs.mapInArrow(_sketches(width, percent), (
            "doc_id long, n_shingles long, set_id binary, bits binary, keys array<long>")).checkpoint()
        self.light = sketches.select("doc_id", "n_shingles", "set_id", "bits").checkpoint()
        group = Window.partitionBy("block")
        # Blocks that the same documents share give the same pairs, so one of them is enough.  The new
        # key stands for that set of documents; sets that share a key by chance only add candidates.
        self.members = sketches.select("doc_id", F.explode("keys").alias("block")) \
            .withColumns({"first": F.min("doc_id").over(group), "last": F.max("doc_id").over(group),
                          "odd": F.bit_xor("doc_id").over(group), "mean": F.avg("doc_id").over(group)}) \
            .filter(F.col("first") < F.col("last")) \
            .select(F.xxhash64("first", "last", "odd", "mean").alias("key"), "doc_id", "first").distinct().checkpoint()

    def copies(self) -> DataFrame:
        """Links of documents with equal sets to the smallest one of them."""
        sets = self.light.filter("set_id is not null and doc_id is not null").select("set_id", "doc_id")
        first = sets.groupBy("set_id").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last")
        return sets.join(first, "set_id").filter("doc_id <> b").select(F.col("doc_id").alias("a"), "b")

    def similar(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` that link: near by sketch, then similar as complete sets."""
        side = lambda c: self.light.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n{c}"),
                                           F.col("set_id").alias(f"i{c}"), F.col("bits").alias(f"x{c}"))
        small, large = F.least("na", "nb"), F.greatest("na", "nb")
        near = pairs.join(side("a"), "a").join(side("b"), "b") \
            .filter((F.col("ia") != F.col("ib")) & (small * 100 >= large * self.percent)) \
            .select("a", "b", "xa", "xb", (F.col("na") + F.col("nb")).alias("total")) \
            .mapInArrow(_near_sketches(self.percent), "a long, b long").checkpoint()
        # The bitmap has a fixed size; documents it marks by chance only cost their set.
        place = near.select(F.explode(F.array("a", "b")).alias("d")).select(_place("d").alias("p"))
        wanted = np.zeros(BITMAP_BITS // 8, np.uint8)
        for k, bits in place.groupBy(F.shiftright("p", 15).alias("k")).agg(F.bitmap_construct_agg(F.col("p") % 32768)).collect():
            wanted[k * 4096:(k + 1) * 4096] = np.frombuffer(bits, np.uint8)
        sets = self.docs.select("doc_id", "text", _place("doc_id").alias("place")) \
            .mapInArrow(_complete_sets(self.width, wanted), "doc_id long, shingles binary").checkpoint()
        both = near.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a") \
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
        return both.select("a", "b", "sa", "sb").mapInArrow(_similar_sets(self.percent), "a long, b long")

    def across(self, components: DataFrame) -> DataFrame:
        """Candidate pairs that share a block and are still in different components.

        The smallest document of a block has been compared with all others, so only those others take part.
        """
        labels = components.select(F.col("node").alias("doc_id"), "component_id")
        rows = self.members.filter("doc_id <> first").select("key", "doc_id").join(labels, "doc_id", "left") \
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        split = rows.groupBy("key").agg(F.min("component_id").alias("lo"), F.max("component_id").alias("hi"), F.count("*").alias("n")) \
            .filter("lo < hi").select("key", F.ceil(F.col("n") / TILE).cast("int").alias("sides"))
        side = F.pmod(F.xxhash64("doc_id"), F.col("sides")).cast("int")
        return rows.join(split, "key").join(self.light.select("doc_id", "n_shingles", "bits"), "doc_id") \
            .withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))) \
            .withColumn("tile", F.least("side", "other") * F.col("sides") + F.greatest("side", "other")) \
            .select("key", "tile", "doc_id", "n_shingles", "component_id", "side", "bits") \
            .repartition("key", "tile").sortWithinPartitions("key", "tile") \
            .mapInArrow(_tiles(self.percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` long, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    Documents link when the Jaccard similarity of their sets of ``width``-word
    n-grams (A-Z lower-cased) is at least ``percent`` / 100; ``component_id`` is
    the smallest id reachable by links.  A text with fewer words is one n-gram.
    Null and empty texts link with nothing.  Rows without an id link with nothing either and have
    no component; rows that share an id are one document that links through any of its texts.
    """
    checkpoint_root(docs.sparkSession)
    join = _Join(docs, width, percent)
    stars = join.members.filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    links = join.copies().unionByName(join.similar(stars)).checkpoint()
    components = connected_components(links)
    rest = join.similar(join.across(components)).checkpoint()
    if not rest.isEmpty():
        components = connected_components(links.unionByName(rest))
    return join.light.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that are the first of their component or have no id, with all their columns."""
    later = near_duplicates(docs, width, percent).filter("doc_id <> component_id").select(F.col("doc_id").alias("_later")).distinct()
    return docs.join(later, F.col("doc_id") == F.col("_later"), "left_anti")
