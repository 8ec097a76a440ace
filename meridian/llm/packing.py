"""Packing tokenised documents into sequences of a fixed length.

Documents become token ids; longer ones are cut into full pieces.  Pieces are
dealt into partitions of bounded size and packed best-fit decreasing.  Dual
feasible functions give a lower bound on the sequences any packing of a
partition needs: a partition that meets its bound is certified and final.  The
others exchange their pieces, dealt anew into larger common partitions, and are
packed again while that saves sequences.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

END_ID = 2
PARTITION_PIECES = 50_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters whose class is the same in every Unicode version; long white space costs the fast encoder its stack.
_UNUSUAL = re.compile("[^\x00-ɏ‐-‧€]|<\\|endoftext\\|>|\\s{500}")


def _encoder(folder: str) -> Callable[[str], list[int]]:
    """Ids as the ``tokenizers`` file gives them, by the same ranks in a faster library where both agree.

    Texts with rare scripts or the special token go through ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: exact.encode(text, add_special_tokens=False).ids if _UNUSUAL.search(text) \
        else fast.encode_ordinary(text)


def token_pieces(docs: DataFrame, length: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    ``docs`` has ``doc_id`` and ``text``; null text is empty.  Every document
    ends with one end-of-text id, so an empty one is a piece of one token.  A
    longer document is cut from its end, so only its first piece may be shorter.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(folder)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END_ID], dtype="<u4")
                starts = [0, *range(len(ids) % length or length, len(ids), length)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in
                         enumerate(zip(starts, [*starts[1:], len(ids)]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [()] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins of any packing, by dual feasible functions.

    For each threshold t up to half the capacity, items longer than capacity - t
    count as full and items shorter than t as nothing; the classic rounding
    functions count how often an item exceeds a k-th of the capacity.
    """
    count = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1].astype(float)
    size = np.arange(capacity + 1)
    weight = count * size
    filled = np.cumsum(weight)
    best = filled[-1] / capacity
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, filled[t - 1], 0.0)
    above = count[::-1].cumsum()[::-1]
    long_count = np.append(above, 0.0)[capacity - t + 1]
    best = max(best, ((filled[capacity - t] - below) / capacity + long_count).max())
    for k in range(1, 21):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size / capacity, scaled // capacity / k)
        best = max(best, float(count @ value))
    return int(np.ceil(best - 1e-9))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of every item, longest first, each into the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, 0  # bit r is set while a bin with r free places exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = open_rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        else:
            room, b, used = capacity, used, used + 1
        bins[i], offsets[i] = b, capacity - room
        if room > n:
            rooms[room - n].append(b)
            open_rooms |= 1 << (room - n)
    return bins, offsets, used


def _pack_partition(turn: int, capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(part: pd.DataFrame) -> pd.DataFrame:
        sizes = part["length"].to_numpy()
        bins, offsets, used = best_fit_decreasing(sizes, capacity)
        first = (turn << 56) + (int(part["part"].iloc[0]) << 24)
        return pd.DataFrame({"_row": part["_row"], "length": sizes, "sequence_id": first + bins, "offset": offsets,
                             "gap": used - least_bins(sizes, capacity)})
    return run


def pack(pieces: DataFrame, capacity: int = 1024, partition_pieces: int = PARTITION_PIECES, rounds: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (a ``length`` column of 1 to ``capacity``).

    Sequences have no gaps.  Repeated rows are packed each on its own; an empty
    table gives an empty result.  Columns of the same names are replaced.
    """
    checkpoint_root(pieces.sparkSession)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(*names, F.monotonically_increasing_id().alias("_row")).checkpoint()
    full = rows.filter(F.col("length") == capacity).withColumn("sequence_id", -1 - F.col("_row")).withColumn("offset", F.lit(0).cast("long"))
    light = rows.filter(F.col("length") < capacity).select("_row", "length")
    done, waiting, before, needed = [], light, None, 0
    for turn in range(rounds):
        total = waiting.count()
        parts = -(-total // partition_pieces)
        if total == 0:
            break

        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(parts)))
        packed = dealt.groupBy("part").applyInPandas(
            _pack_partition(turn, capacity), "_row long, length long, sequence_id long, offset long, gap long").checkpoint()
        used, open_bins = packed.agg(F.countDistinct("sequence_id"), F.countDistinct(F.when(F.col("gap") > 0, F.col("sequence_id")))).first()
        if before is not None and used >= needed:
            done.append(before)
            break
        if turn == rounds - 1 or parts == 1 or open_bins == 0:
            done.append(packed)
            break
        done.append(packed.filter("gap = 0"))
        before, needed = packed.filter("gap > 0"), open_bins
        waiting = before.select("_row", "length")
    placed = functools.reduce(DataFrame.unionByName, done).select("_row", "sequence_id", "offset") if done else None
    out = full if placed is None else full.unionByName(rows.join(placed, "_row"))
    return out.drop("_row")
