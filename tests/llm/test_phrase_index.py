"""The positional index against a word-by-word search of small texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from meridian.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(UPPER))


def windows(item, width=10):
    ws = words(item)
    return [ws[k:k + width] for k in range(max(len(ws) - width + 1, 1))] if ws else []


def near(doc, window, slack):
    return any(all(w in doc[max(s + j - slack, 0):max(s + j + slack + 1, 0)] for j, w in enumerate(window)) for s in range(len(doc)))


def expected(text, items, slack=2):
    doc, hit, exact, loose = words(text), set(), set(), set()
    for item_id, item in items:
        for window in windows(item):
            for s in range(len(doc)):
                if doc[s:s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    exact.add(item_id)
            if near(doc, window, slack):
                loose.add(item_id)
    named = lambda ids: sorted({str(i) for i in ids if i is not None})
    return len(doc), sorted(hit), named(exact), named(loose)


def corpus():
    rng = random.Random(3)
    vocabulary = ["the", "of", "a", *(f"w{k}" for k in range(60)), "größe", "Él"]
    passage = rng.choices(vocabulary, k=26)
    items = [(1, " ".join(passage[:14])), (2, " ".join(passage[10:])), (2, "the the the"), (3, "Of A"), (4, None), (5, " .,; "),
             (6, "the " * 12), (None, " ".join(passage[5:17])), (7, "w1-w2 W3/w4")]
    items.append(items[0])
    texts = [None, "", "  ", "THE the, the", "of a", "w1 w2\nw3 w4"]
    for k in range(40):
        text = rng.choices(vocabulary, k=rng.choice([3, 12, 60, 300]))
        at = rng.randrange(len(text))
        changed = list(passage)
        if k % 3 == 0:  # one word more, one fewer: near, not exact
            changed.insert(7, "new")
            del changed[20]
        texts.append(rng.choice([" ", ", ", "\n"]).join([*text[:at], *(changed if k % 2 else []), *text[at:]]))
    texts += ["the " * 200, texts[-1], texts[-1]]
    return list(enumerate(texts)), items


@pytest.mark.parametrize("block_words", [phrase_index.BLOCK_WORDS, 20])
def test_index_equals_search_by_eye(spark, scratch, monkeypatch, block_words):
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(phrase_index, "PIECE_WORDS", 8 if block_words == 20 else phrase_index.PIECE_WORDS)
    docs, items = corpus()
    index = phrase_index.build_index(
        spark.createDataFrame([(k, t, "x", k) for k, t in docs], "doc_id long, text string, terms string, segment long").repartition(3),
        f"{scratch}/phrases-{block_words}")
    found = phrase_index.find_phrases(index, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(docs)
    for row in found:
        hit = [w for s in row.spans for w in range(s["first"], s["last"] + 1)]
        assert (row.n_words, hit, sorted(row["items"]), sorted(row.near_items)) == expected(dict(docs)[row.doc_id], items), row.doc_id


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    index = phrase_index.build_index(docs, f"{scratch}/phrases-one")
    assert phrase_index.find_phrases(index, items).select("n_words", "spans", "items").collect() == [(2, [], [])]
    nothing = phrase_index.build_index(docs.limit(0), f"{scratch}/phrases-none")
    assert phrase_index.find_phrases(nothing, docs.selectExpr("doc_id as item_id", "text")).count() == 0
