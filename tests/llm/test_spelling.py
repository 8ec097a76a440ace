"""Spelling variants against a comparison of all pairs of words, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from meridian.llm import spelling


def edits(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet} | {a + c + b for a, b in cuts for c in alphabet}
    return found - {word}


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    alphabet = "".join(sorted(set("".join(counts))))
    near = {w: edits(w, alphabet) & counts.keys() for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_words() -> dict[str, int]:
    rng = random.Random(2)
    words = {"".join(rng.choices(["ab", "ba", "é", "c", "lo", "ß", "zz", "ÿ"], k=rng.choice([2, 3, 4, 5]))) for _ in range(500)}
    for word in sorted(words)[::2]:
        words.add(rng.choice(sorted(edits(word, "aéz"))))
    words |= {"a" * 300, "a" * 301, "b" + "a" * 300, "ÿ" + "a" * 299, "abcde" * 3, "漢字漢字", "漢字漢"}
    return {w: int(rng.paretovariate(0.6)) for w in sorted(words - {""})}


@pytest.mark.parametrize("cell", [spelling.CELL_WORDS, 20])
def test_variants_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    counts = made_up_words()
    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 4, "x"), ("", 9, "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, near string").repartition(3)).collect()
    assert {r.word: tuple(r)[1:] for r in found} == brute_force(counts)
    assert len(found) == len(counts)


def test_words_are_counted(spark):
    texts = [None, "", "Zürich ZÜRICH zürich, naïve_naïve", "Straße7straße ĀbcdeĀ abcde×abcde", "one two"] * 2
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    lower = {c: c + 32 for c in range(65, 91)}
    want = Counter(w for t in texts if t for w in re.findall(r"[A-Za-zÀ-ÿ]+", t.translate(lower)) if len(w) >= 5)
    assert dict(spelling.word_counts(docs).collect()) == {w: n for w, n in want.items() if n >= 3}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
