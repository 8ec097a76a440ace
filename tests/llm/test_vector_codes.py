"""Vector codes against plain Lloyd rounds over all pairs, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from meridian.llm import vector_codes

DDL = "vec_id long, embedding array<float>, label int, code string, values int"


def brute_force(values: np.ndarray, parts: int, entries: int, rounds: int):
    books, codes, errors = [], [], 0
    for part in np.split(values, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            away = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            code = away.argmin(axis=1)
            if step < rounds:
                for k in set(code.tolist()):
                    book[k] = part[code == k].sum(axis=0) // (code == k).sum()
        books.append(book)
        codes.append(code)
        errors = errors + away.min(axis=1)
    return np.array(books), np.array(codes).T, errors


def made_up_vectors(n: int):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(scale=0.15, size=(n, 64)), 2).astype("f4")  # rounded, so that distances tie
    vectors[n // 2:n // 2 + n // 5] = vectors[7]
    return vectors


@pytest.mark.parametrize("n", [9, 900])
def test_codes_equal_brute_force(spark, n):
    vectors = made_up_vectors(n)
    odd = [None, [], [math.nan] * 64, [None] * 64, [math.inf] + [0.0] * 63, [1e30] * 64, [0.5] * 32]
    rows = [(3 * k, v.tolist(), [None, 1, 2][k % 3], "x", k) for k, v in enumerate(vectors)]
    rows += [(-k, v, 1, "x", 0) for k, v in enumerate(odd)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, DDL).repartition(3))
    whole = np.floor(vectors.astype("f8") * 256).astype(int)
    want_books, want_codes, want_errors = brute_force(whole, 16, 64, 2)
    assert np.array_equal(books, want_books)
    found = sorted(coded.collect())
    assert [r.vec_id for r in found] == [3 * k for k in range(n)]
    assert [r.code for r in found] == ["".join(f"{c:02x}" for c in code) for code in want_codes]
    assert [r.error for r in found] == want_errors.tolist()
    for k, row in enumerate(found):
        assert row.label_error == want_errors[k % 3::3].sum()


def test_most_of_a_dense_cloud_is_assigned_whole():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 400, size=(20_000, 2))
    entries = rng.integers(0, 400, size=(8, 2))
    order = vector_codes._curve_order(points)
    found = vector_codes.assign(vector_codes.Tree(points[order], 10), entries)
    lengths = found.end - found.start
    assert lengths.sum() == len(points) and lengths[lengths > 1].sum() > len(points) / 2
    place = np.argsort(found.start)
    assert np.array_equal(np.repeat(found.entry[place], lengths[place]),
                          ((points[order][:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1))


def test_no_vectors(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, "", 1)], DDL))
    assert coded.count() == 0 and books.shape[1] == 0
