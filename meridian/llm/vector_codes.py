"""Short codes for vectors: product quantisation with exact integer codebooks.

Vectors are scaled to integers and cut into equal parts.  Every part position
has a codebook of a few entries, improved by Lloyd's method: each part goes to
its nearest entry, and each entry moves to the mean of its parts.

The assignment walks two trees at once, one over a block of parts and one over
the entries.  Distance bounds between a node of either tree rule out most
combinations.  A node left with a single entry is assigned whole, from the sum
and count kept with it; parts of leaves that stay uncertain are compared one by
one.  All of it is integer arithmetic, so the result does not depend on how the
vectors are partitioned.  Only sums per entry leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

Batches = Iterator[pa.RecordBatch]

BLOCK = 1 << 15
LEAF = 16
LARGEST = float(1 << 18)


def integer_vectors(vectors: DataFrame, parts: int = 16, scale: int = 256) -> DataFrame:
    """The rows of ``vectors`` that can be coded, with ``values``: floor(scale * component).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Rows are left out
    if the vector is null or holds a null, infinite or undefined component, one
    of 2^18 or more (its squared distances would not fit 64 bits), or if its
    length is not the most frequent one that ``parts`` divides.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    sound = vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & fit)
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.filter(F.size("embedding") == (usual["n"] if usual else 0)).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("values"))


def _curve_order(points: np.ndarray) -> np.ndarray:
    """Order along a curve that halves one component after another, so every range of it is compact."""
    width = min(points.shape[1], 63)
    bits = max(1, min(12, 63 // width))
    low = points[:, :width] - points[:, :width].min(axis=0)
    low >>= max(0, int(low.max()).bit_length() - bits)
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for c in range(width):
            key = key << 1 | low[:, c] >> bit & 1
    return np.argsort(key, kind="stable")


class Tree:
    """A binary tree over ordered points; node k of a level covers an equal range of the order.

    ``low`` and ``high`` are the corners of each node's box, ``sums`` its
    points' sum, ``bounds`` the ends of its range, each a list by level.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.points, self.depth = points, depth
        self.bounds = [np.arange((1 << level) + 1) * len(points) >> level for level in range(depth + 1)]
        starts = self.bounds[depth][:-1]
        self.low, self.high, self.sums = ([f.reduceat(points, starts, axis=0)] for f in (np.minimum, np.maximum, np.add))
        for _ in range(depth):
            for levels, join in ((self.low, np.minimum), (self.high, np.maximum), (self.sums, np.add)):
                levels.insert(0, join(levels[0][::2], levels[0][1::2]))


@dataclass
class Assignment:
    """Ranges of ordered points with one entry each; ``sums`` are the points' sums by range."""

    start: np.ndarray
    end: np.ndarray
    entry: np.ndarray
    sums: np.ndarray


def _first_least(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where each group's smallest value stands, the first of equal ones; ``first`` is where groups start."""
    sizes = np.diff(first, append=len(values))
    at = np.flatnonzero(values == np.repeat(np.minimum.reduceat(values, first), sizes))
    group = np.repeat(np.arange(len(first)), sizes)[at]
    return at[np.flatnonzero(np.diff(group, prepend=-1))]


def assign(tree: Tree, entries: np.ndarray) -> Assignment:
    """The nearest entry of every point of a tree (squared distance, ties to the lower index)."""
    depth = int(len(entries) - 1).bit_length()
    number = _curve_order(entries)
    number = np.append(number, np.full((1 << depth) - len(number), number[-1]))  # the last once more fills the tree
    other = Tree(entries[number], depth)
    done = [Assignment(*(np.empty(0, np.int64) for _ in range(3)), tree.points[:0])]
    node, near, level, at = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        if at == depth:
            node, near = node[near < len(entries)], near[near < len(entries)]
        low, high, elow, ehigh = tree.low[level][node], tree.high[level][node], other.low[at][near], other.high[at][near]
        least = (np.maximum(np.maximum(low - ehigh, elow - high), 0) ** 2).sum(axis=1)
        most = (np.maximum(high - elow, ehigh - low) ** 2).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        sizes = np.diff(first, append=len(node))
        best = _first_least(most, first)
        keep = least <= np.repeat(most[best], sizes)
        if at == depth:
            # An entry that is nowhere in the box nearer than the best one can go as well.
            lead, index = np.repeat(elow[best], sizes, axis=0), number[near]
            away = elow - lead
            gain = (elow ** 2 - lead ** 2 - 2 * away * np.where(away > 0, high, low)).sum(axis=1)
            keep &= (gain < 0) | (gain == 0) & (index <= np.repeat(index[best], sizes))
        node, near = node[keep], near[keep]
        if at == depth:
            alone = np.bincount(node)[node] == 1
            whole, bounds = node[alone], tree.bounds[level]
            done.append(Assignment(bounds[whole], bounds[whole + 1], number[near[alone]], tree.sums[level][whole]))
            node, near = node[~alone], near[~alone]
            if level == tree.depth or not len(node):
                break
        if level < tree.depth:
            node, near, level = np.concatenate([2 * node, 2 * node + 1]), np.tile(near, 2), level + 1
        if at < depth:
            node, near, at = np.tile(node, 2), np.concatenate([2 * near, 2 * near + 1]), at + 1
        order = np.argsort(node, kind="stable")
        node, near = node[order], near[order]
    done += _one_by_one(tree, node, number[near], entries)
    return Assignment(*(np.concatenate([getattr(a, f) for a in done]) for f in ("start", "end", "entry", "sums")))


def _one_by_one(tree: Tree, node: np.ndarray, index: np.ndarray, entries: np.ndarray) -> Iterator[Assignment]:
    """Compare the points of uncertain leaves with each entry left to them, some leaves at a time."""
    start, end = tree.bounds[-1][node], tree.bounds[-1][node + 1]
    rows = np.cumsum(end - start) * entries.shape[1] // (1 << 22)
    cuts = np.flatnonzero((np.diff(rows) > 0) & (np.diff(node) > 0)) + 1
    for part in np.split(np.arange(len(node)), cuts):
        if len(part):
            n = (end - start)[part]
            point = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[part], n)
            entry = np.repeat(index[part], n)
            order = np.lexsort((entry, point))
            point, entry = point[order], entry[order]
            away = ((tree.points[point] - entries[entry]) ** 2).sum(axis=1)
            nearest = _first_least(away, np.flatnonzero(np.diff(point, prepend=-1)))
            yield Assignment(point[nearest], point[nearest] + 1, entry[nearest], tree.points[point[nearest]])


def _blocks(batches: Batches) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in blocks of about ``BLOCK``, with their values as one array."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= BLOCK:
            yield _block(waiting)
            waiting = []
    if sum(map(len, waiting)):
        yield _block(waiting)


def _block(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    values = np.concatenate([b.column("values").flatten().to_numpy() for b in batches]).astype(np.int64)
    return table, values.reshape(len(table), -1)


def _assigned(values: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, Assignment]]:
    """For each part position the order of a block's parts along the tree, and their entries."""
    for part, entries in zip(np.split(values, len(codebooks), axis=1), codebooks):
        order = _curve_order(part)
        depth = max(0, int(len(part) // LEAF).bit_length() - 1)
        yield order, assign(Tree(part[order], depth), entries)


def _sums(codebooks: np.ndarray):
    def run(batches: Batches) -> Batches:
        count, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for _, values in _blocks(batches):
            for k, (_, found) in enumerate(_assigned(values, codebooks)):
                np.add.at(count[k], found.entry, found.end - found.start)
                np.add.at(sums[k], found.entry, found.sums)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]),
                                          pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])
    return run


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for the rows of ``integer_vectors``, indexed by part, entry and component.

    They start as the parts of the vectors with the smallest ids (equal ids by
    their values); with fewer vectors there are fewer entries.  An entry moves
    to the mean of its parts, rounded down; one without parts stays.  Without
    vectors the result has no entries.
    """
    start = np.array([r["values"] for r in vectors.orderBy("vec_id", "values").select("values").limit(entries).collect()], np.int64)
    if not len(start):
        return np.empty((parts, 0, 0), np.int64)
    codebooks = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        found = vectors.select("values").mapInArrow(_sums(codebooks), "part int, entry int, n long, sums array<long>") \
            .groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[c]).alias(f"c{c}") for c in range(codebooks.shape[2])))
        for part, entry, n, *sums in found.collect():
            codebooks[part, entry] = np.array(sums) // n
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of the rows of ``integer_vectors``.

    ``code`` has two hex digits per part, the index of its nearest entry;
    ``error`` is the sum of the squared distances to these entries.
    """
    def run(batches: Batches) -> Batches:
        for table, values in _blocks(batches):
            codes, error = np.empty((len(values), len(codebooks)), np.uint8), np.zeros(len(values), np.int64)
            width = codebooks.shape[2]
            for k, (order, found) in enumerate(_assigned(values, codebooks)):
                by_place = np.argsort(found.start)
                codes[order, k] = np.repeat(found.entry[by_place], (found.end - found.start)[by_place])
                error += ((values[:, k * width:(k + 1) * width] - codebooks[k][codes[:, k]]) ** 2).sum(axis=1)
            yield from pa.table([table.column("vec_id"), table.column("label"), pa.array([c.tobytes().hex() for c in codes]),
                                 pa.array(error)], names=["vec_id", "label", "code", "error"]).to_batches()

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` and the codebooks that they point into.

    The first has ``vec_id``, ``label``, ``code``, ``error`` and ``label_error``,
    the error summed over all vectors of the label; null labels count as one.
    Repeated rows are coded like any others; ``entries`` is at most 256.
    """
    checkpoint_root(vectors.sparkSession)
    whole = integer_vectors(vectors, parts)
    codebooks = fit_codebooks(whole, parts, entries, rounds)
    coded = encode(whole, codebooks).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).drop("of"), codebooks
