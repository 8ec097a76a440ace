"""Grouping spelling variants: words that differ by one letter, by k-d trees over letter counts.

One edit changes a word's letter counts by at most two in total: a letter more,
and for a replacement another one less.  So the words near a given one lie in a
small box of letter-count space.  For every length, and for every length with
the next, a k-d tree is searched for the box of each word, with those branches
left out that the one letter gained and the one lost cannot reach.  The words
found are then compared letter by letter.

The upper levels of the trees cut the vocabulary into cells that Spark deals
out; each cell grows the lower levels for its own words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

Batches = Iterator[pa.RecordBatch]

CELL_WORDS = 8_000
SAMPLE_WORDS = 200_000
LEAF_WORDS = 24
PAIRS_AT_ONCE = 1 << 20

#: UTF-8 of a-z and of the characters U+00C0 to U+00FF, after A-Z are lower-cased.
_RUN = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF])+")
#: Where the counted groups of letters begin: one for each of a to z, a few for all later ones.
_STEPS = np.array([*range(ord("b"), ord("z") + 2), 0xE0, 0xE4, 0xE8, 0xEC, 0xF4])
GROUPS = len(_STEPS) + 1


def _count_words(batches: Batches) -> Batches:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
        batch = pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for text in batch.column("text").cast(pa.large_binary()):
            if text.is_valid:
                counts.update(_RUN.findall(text.as_py().lower()))
            if len(counts) > 1 << 19:
                yield flush()
    yield flush()


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """``word`` and ``n``: the words of all ``text``, A-Z lower-cased, and how often they occur.

    A word is a run of letters from A to Z and U+00C0 to U+00FF.  Those with
    fewer than ``shortest`` characters or ``fewest`` occurrences are left out.
    Null texts have no words.
    """
    return docs.select("text").mapInArrow(_count_words, "word string, n long") \
        .filter(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= fewest)


def letters(words: list[str]) -> np.ndarray:
    """One row of code points per word, zeros after its end."""
    table = np.array(words, dtype=str)
    return table.view(np.uint32).reshape(len(words), -1) if len(words) else np.empty((0, 1), np.uint32)


def letter_counts(table: np.ndarray) -> np.ndarray:
    """How many letters of each group a word has; more than 255 count as 255."""
    row, at = np.nonzero(table)
    found = np.bincount(row * GROUPS + np.searchsorted(_STEPS, table[row, at], side="right"), minlength=len(table) * GROUPS)
    return np.minimum(found, 255).reshape(-1, GROUPS).astype(np.int16)


@dataclass
class Tree:
    """Inner nodes test whether a letter group's count is above a limit; ``-1 - leaf`` stands for a leaf.

    ``sizes`` has the number of points that each leaf was built from.
    """

    group: list[int] = field(default_factory=list)
    limit: list[int] = field(default_factory=list)
    below: list[int] = field(default_factory=list)
    above: list[int] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)

    def grow(self, counts: np.ndarray, leaf_size: int) -> int:
        """Add the nodes for some points and return the topmost; points with equal counts share a leaf."""
        limits = counts.sum(axis=0) // max(len(counts), 1)
        low = (counts <= limits).sum(axis=0)
        group = int(np.argmax(np.minimum(low, len(counts) - low)))
        if len(counts) <= leaf_size or low[group] == len(counts):
            self.sizes.append(len(counts))
            return -len(self.sizes)
        node = len(self.group)
        self.group.append(group)
        self.limit.append(int(limits[group]))
        self.below.append(0)
        self.above.append(0)
        high = counts[:, group] > limits[group]
        self.below[node] = self.grow(counts[~high], leaf_size)
        self.above[node] = self.grow(counts[high], leaf_size)
        return node

    def search(self, counts: np.ndarray, gain: bool, lose: bool) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the rows of ``counts`` whose box reaches it.

        A box allows one letter more if ``gain``, and one less if ``lose``; with
        both, the letter gained must come after the one lost, so that of two
        words only one finds the other.
        """
        rows = np.arange(len(counts))
        free = np.full(len(counts), -1)
        stack = [(0 if self.group else -1, rows, free, free)]
        while stack:
            node, rows, gained, lost = stack.pop()
            if not len(rows):
                continue
            if node < 0:
                yield -1 - node, rows
                continue
            group, limit = self.group[node], self.limit[node]
            now = counts[rows, group] + (gained == group) - (lost == group)
            down = now <= limit
            if lose:
                step = (now == limit + 1) & (lost < 0) & (gained != group) & ((gained < 0) | (gained > group))
                to = down | step
                stack.append((self.below[node], rows[to], gained[to], np.where(step, group, lost)[to]))
            else:
                stack.append((self.below[node], rows[down], gained[down], lost[down]))
            up = ~down
            if gain:
                step = (now == limit) & (gained < 0) & (lost != group) & (lost < group)
                to = up | step
                stack.append((self.above[node], rows[to], np.where(step, group, gained)[to], lost[to]))
            else:
                stack.append((self.above[node], rows[up], gained[up], lost[up]))


def upper_trees(sample: list[str], total: int) -> dict[int, Tree]:
    """A tree for each word length, with leaves of about ``CELL_WORDS`` of ``total`` words."""
    leaf = max(8, CELL_WORDS * len(sample) // max(total, 1))
    trees = {}
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    for length, words in by_length.items():
        trees[length] = Tree()
        trees[length].grow(letter_counts(letters(words)), leaf)
        # Words of equal letter counts cannot be cut apart: their cell is dealt out in several blocks.
        trees[length].sizes = [-(-size // leaf) for size in trees[length].sizes]
    return trees


STORED, LONGER, REPLACED = 0, 1, 2


def _deal(shared) -> object:
    """Send each word to the cell that holds it, and to the cells that its box reaches."""
    def run(batches: Batches) -> Batches:
        trees, whole = shared.value, Tree(sizes=[1])
        for batch in batches:
            words, n = np.array(batch.column("word").to_pylist(), dtype=object), batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in words], dtype=int)
            for length in np.unique(lengths).tolist():
                same = np.flatnonzero(lengths == length)
                counts = letter_counts(letters(words[same].tolist()))
                for role, size, gain, lose in ((STORED, length, False, False), (LONGER, length + 1, True, False), (REPLACED, length, True, True)):
                    tree = trees.get(size, whole)
                    for leaf, rows in tree.search(counts, gain, lose):
                        at, blocks = same[rows], tree.sizes[leaf]
                        block = np.tile(np.arange(blocks), len(at)) if role else at % blocks
                        at = np.repeat(at, blocks) if role else at
                        yield pa.RecordBatch.from_arrays([
                            *(pa.array(np.full(len(at), x), pa.int32()) for x in (size, leaf)), pa.array(block, pa.int32()),
                            pa.array(np.full(len(at), role), pa.int32()), pa.array(words[at], pa.string()), pa.array(n[at]),
                        ], names=["size", "leaf", "block", "role", "word", "n"])
    return run


def _one_edit(short: np.ndarray, long: np.ndarray, replaced: bool) -> np.ndarray:
    """Which rows differ by one letter: replaced by a later one, or else added to ``short``."""
    differ = short != long
    first = np.argmax(differ, axis=1)
    rows = np.arange(len(short))
    if replaced:
        return (differ.sum(axis=1) == 1) & (long[rows, first] > short[rows, first])
    # ``short`` ends in a zero, so they differ somewhere; from there on, the longer word runs one letter ahead.
    after = np.arange(short.shape[1] - 1) >= first[:, None]
    return ~((short[:, :-1] != long[:, 1:]) & after).any(axis=1)


def _parities(table: np.ndarray) -> np.ndarray:
    """A bit per letter (some share one), set if the word holds it an odd number of times."""
    bits = np.where(table > 0, np.uint64(1) << (table % 64).astype(np.uint64), np.uint64(0))
    return np.bitwise_xor.reduce(bits, axis=1)


def near_pairs(table: np.ndarray, stored: np.ndarray, asking: np.ndarray, replaced: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(asking word, stored word)`` rows of ``table`` one edit apart, found through a tree of the stored ones."""
    counts, parity, tree = letter_counts(table), _parities(table), Tree()
    tree.grow(counts[stored], LEAF_WORDS)
    members = [np.empty(0, int)] * len(tree.sizes)
    for leaf, rows in tree.search(counts[stored], False, False):
        members[leaf] = stored[rows]
    waiting, size = [], 0

    def verified():
        a, b = (np.concatenate(x) for x in zip(*waiting))
        for part in np.array_split(np.arange(len(a)), 1 + len(a) * table.shape[1] // (PAIRS_AT_ONCE * 16)):
            edit = _one_edit(table[a[part]], table[b[part]], replaced)
            yield a[part][edit], b[part][edit]

    for leaf, rows in tree.search(counts[asking], True, replaced):
        held = members[leaf]
        for part in np.array_split(asking[rows], 1 + len(rows) * len(held) // PAIRS_AT_ONCE):
            x, y = np.nonzero(np.bitwise_count(parity[part][:, None] ^ parity[held]) <= 2)
            waiting.append((part[x], held[y]))
            size += len(x)
            if size > PAIRS_AT_ONCE:
                yield from verified()
                waiting, size = [], 0
    if waiting:
        yield from verified()


def _search_cell(cell: pa.Table) -> pa.Table:
    """For each word of a cell with near words in it: how many, and the most frequent of them."""
    words, n, role = cell.column("word").to_pylist(), cell.column("n").to_numpy(), cell.column("role").to_numpy()
    table = letters(words)
    stored = np.flatnonzero(role == STORED)
    pairs = [(np.empty(0, int), np.empty(0, int))]
    for asks in (LONGER, REPLACED) if len(stored) else ():
        pairs += near_pairs(table, stored, np.flatnonzero(role == asks), asks == REPLACED)
    a, b = (np.concatenate(x) for x in zip(*pairs))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    # A word asks in two roles and may be stored as well, so its rows are put together by its place in the order of words.
    names, place = np.unique(np.array(words, dtype=str), return_inverse=True)
    order = np.lexsort((place[b], -n[b], place[a]))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(place[a], prepend=-1))
    return pa.table({"word": pa.array(names[place[a[first]]], pa.string()), "n_near": pa.array(np.diff(first, append=len(a)), pa.int64()),
                     "near_n": pa.array(n[b[first]], pa.int64()), "near": pa.array(names[place[b[first]]], pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word ``near`` with its ``near_n``, for words that have one.

    ``words`` has distinct ``word`` and ``n``.  At most ``SAMPLE_WORDS`` words,
    by hash, shape the upper trees; that bears on the size of the cells only.
    """
    total = words.count()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).select("word")
    shared = words.sparkSession.sparkContext.broadcast(upper_trees([r.word for r in sample.collect()], total))
    found = words.select("word", "n").mapInArrow(_deal(shared), "size int, leaf int, block int, role int, word string, n long") \
        .groupBy("size", "leaf", "block").applyInArrow(_search_cell, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The word that each of ``words`` (``word``, ``n``) is a variant of.

    Two words are near if one inserted, deleted or replaced character makes them
    equal.  ``form`` is the near word with the largest ``n`` (then the first in
    code-point order) if that is at least ``times`` the word's own, else null;
    ``form_n`` is its count.  ``root`` is reached by following forms to the last
    one.  ``n_near`` counts near words.  Rows of equal words are added up; null
    and empty words are left out.
    """
    checkpoint_root(words.sparkSession)
    words = words.filter("word <> ''").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    larger = F.col("near_n") >= times * F.col("n")
    formed = words.join(near_words(words), "word", "left").select(
        "word", F.when(larger, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(larger, F.col("near_n")).alias("form_n")).checkpoint()
    # Each step doubles the number of forms followed; counts grow along them, so there are few.
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = step.drop("moved")
        if step.filter("moved").isEmpty():
            return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
